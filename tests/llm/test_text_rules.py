"""Repetition rules, decontamination and near duplicates against brute force."""

import random
import tracemalloc

import numpy as np
import pytest

from rowcraft.llm.near_duplicates import edit_distance, near_duplicate_classes
from rowcraft.llm.repetition import repetition_report, with_verdict
from rowcraft.llm.templates import benchmark_matches
from tests.llm.rows import ODD_TEXTS, documents, no_documents, odd_documents, prose


def repeated_words(words, size=5):
    """Words in runs of ``size`` found at least twice, and the longest repeated run."""
    runs, covered = {}, set()
    for i in range(len(words) - size + 1):
        runs.setdefault(tuple(words[i:i + size]), []).append(i)
    for places in runs.values():
        if len(places) > 1:
            covered.update(p + k for p in places for k in range(size))
    longest = 0
    for i in range(len(words)):
        for j in range(i):
            k = 0
            while i + k < len(words) and words[i + k] == words[j + k]:
                k += 1
            longest = max(longest, k)
    return len(covered), longest if longest >= size else 0


def test_repetition_equals_brute_force(spark):
    pick = random.Random(5)
    texts = [" ".join(pick.choice("abc") for _ in range(pick.randrange(0, 60))) for _ in range(60)] + ["a " * 40]
    for row in repetition_report(documents(spark, texts)).collect():
        words = texts[row.doc_id].split()
        assert (row.n_words, row.n_repeat_words, row.longest_repeat) == (len(words), *repeated_words(words))
        assert sum(r.n_words for r in row.repeats) == row.n_repeat_words


def test_repetition_counts_and_odd_rows(spark):
    rows = {r.doc_id: r for r in with_verdict(repetition_report(odd_documents(spark))).collect()}
    assert len(rows) == len(ODD_TEXTS)
    assert rows[0].n_words == rows[1].n_words == rows[2].n_words == 0 and not rows[0].kept
    assert (rows[3].n_symbols, rows[4].word_chars, rows[5].n_dup_lines) == (6, 50_000, 1)
    assert with_verdict(repetition_report(no_documents(spark))).count() == 0
    assert with_verdict(repetition_report(documents(spark, [prose(1, 200)]))).first().kept


QUESTION = ("A farmer named Tomas sells 12 crates of pears each morning and then drives 30 km to the mill, "
            "so how many crates does Tomas sell in 12 days?")


def test_reworded_questions_are_found(spark):
    changed = QUESTION.replace("Tomas", "Ilse").replace("12", "75").replace("30", "8").replace("pears", "pears")
    mixed_up = changed.replace("75", "76", 1).replace("Ilse", "Olaf", 1)
    texts = [prose(1, 60) + ". " + QUESTION, changed + " " + prose(2, 50), mixed_up, prose(3, 300), QUESTION[:40]]
    benchmark = spark.createDataFrame([(7, QUESTION), (8, None), (9, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.exact for r in benchmark_matches(documents(spark, texts), benchmark).collect()}
    assert found == {(0, 7): True, (1, 7): False}
    assert benchmark_matches(odd_documents(spark), benchmark).count() == 0
    assert benchmark_matches(no_documents(spark), benchmark.limit(0)).count() == 0


def leaks(spark, texts, items):
    """(document, item) pairs that are found, both numbered from 0."""
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in benchmark_matches(documents(spark, texts), benchmark).collect()}


def test_each_place_of_a_question_is_judged_alone(spark):
    repeating = " ".join(f"the shop on the corner sells one large box of {fruit} for {price} coins,"
                         for fruit, price in (("plums", 3), ("figs", 5), ("dates", 9)))
    changed = QUESTION.replace("Tomas", "Ilse").replace("12", "75")
    stray = "Yesterday a farmer named Olaf sells 99 crates of pears each morning. " + prose(5, 80) + ". "
    assert leaks(spark, [repeating, f"{QUESTION} {changed}", stray + QUESTION], [repeating, QUESTION]) == {
        (0, 0), (1, 1), (2, 1)}


def test_questions_full_of_numbers_and_names_are_found(spark):
    sums = "Add 12 + 7 km, 30 - 4 km and 9 * 8 km for Tomas, Ilse, Olaf Berg and Mia Lund: 3 5 8 13 21"
    assert leaks(spark, [prose(1, 30) + ". " + sums, prose(2, 90)], [sums]) == {(0, 0)}


def test_lightly_edited_questions_are_found(spark):
    item = prose(8, 16).split()
    edited = [" ".join([*item[:i], "edited", *item[i + 1:]]) for i in range(16)]
    longer = " ".join([*item[:5], "put", "in", *item[5:]])
    texts = [prose(9, 40) + " " + t + " " + prose(10, 40) for t in [*edited, longer]]
    assert leaks(spark, texts, [" ".join(item)]) == {(i, 0) for i in range(17)}


def test_short_items_are_found_by_their_exact_words(spark):
    texts = [f"{prose(1, 20)}. Who wrote it? {prose(2, 9)}", "who   wrote\nIT", "Who wrote that?", "wrote it", "Really?"]
    items = ["Who wrote it?", "Really", "", None, prose(4, 30), "who wrote it"]
    assert leaks(spark, texts, items) == {(0, 0), (1, 0), (0, 5), (1, 5), (4, 1)}


def test_large_benchmarks_are_searched_for_in_parts(spark, monkeypatch):
    monkeypatch.setattr("rowcraft.llm.templates.PART_CHARS", 150)
    items = [prose(i, 15) for i in range(12)]
    assert leaks(spark, [f"{prose(50 + i, 40)} {item}" for i, item in enumerate(items)], items) == {
        (i, i) for i in range(12)}


def test_edit_distance_equals_full_table():
    pick = random.Random(3)
    for _ in range(300):
        x = [pick.randrange(4) for _ in range(pick.randrange(12))]
        y = [pick.randrange(4) for _ in range(pick.randrange(12))]
        row = list(range(len(y) + 1))
        for i, a in enumerate(x):
            row, last = [i + 1], row
            for j, b in enumerate(y):
                row.append(min(last[j] + (a != b), last[j + 1] + 1, row[j] + 1))
        assert edit_distance(np.array(x), np.array(y), 12) == row[-1]
        assert edit_distance(np.array(x), np.array(y), row[-1] - 1) is None


def test_near_duplicates(spark):
    base = prose(1, 300).split()
    near = [" ".join([*base[:k * 20], "edited", *base[k * 20 + 1:]]) for k in range(1, 13)]
    moved = " ".join(base[150:] + base[:150])
    texts = [" ".join(base), *near, " ".join(base), moved, *[prose(s, 250) for s in range(50, 60)]]
    classes = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(spark, texts)).collect()}
    assert [classes[i] for i in range(14)] == [0] * 14
    assert all(classes[i] == i for i in range(14, len(texts)))


def test_similar_letters_among_thousands_from_one_form_are_found(spark):
    # Made-up letters: all share a form; each odd one also takes most of its own part from the one before.
    form, texts, pick = prose(1, 240).split(), [], random.Random(9)
    for i in range(3000):
        own = prose(1000 + i, 40).split()
        if i % 2:
            own = [*texts[-1].split()[120:160][:26], *own[26:]]
        texts.append(" ".join([*form[:120], *own, *form[120:]]))

    def shingles(text):
        words = text.split()
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    sets = [shingles(t) for t in texts]
    common = {s for s in sets[0] if s in sets[2] and s in sets[4]}
    assert all(len(a & b) / len(a | b) >= 0.8 for a, b in zip(sets[::2], sets[1::2]))
    strangers = [len(sets[i] & sets[j]) / len(sets[i] | sets[j]) for i, j in
                 (pick.sample(range(0, 3000, 2), 2) for _ in range(500))]
    assert max(strangers) < 0.8 and len(common) > 200
    classes = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(spark, texts)).collect()}
    assert all(classes[i] == i - i % 2 for i in range(3000))


def test_long_near_copies_are_aligned_in_little_memory():
    x = np.random.default_rng(1).integers(0, 5000, 100_000)
    y = np.delete(x, np.arange(500, 100_000, 1000))
    tracemalloc.start()
    assert edit_distance(x, y, 20_000) == 100
    assert tracemalloc.get_traced_memory()[1] < 50_000_000
    tracemalloc.stop()


def test_near_duplicates_of_odd_rows(spark):
    classes = {r.doc_id: r.class_id for r in near_duplicate_classes(odd_documents(spark)).collect()}
    assert classes == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 5, 6: 6, 7: 6}
    assert near_duplicate_classes(no_documents(spark)).count() == 0


@pytest.mark.parametrize("size", [1, 40])
def test_short_copies_form_one_class(spark, size):
    classes = near_duplicate_classes(documents(spark, ["two words"] * size)).collect()
    assert len(classes) == size and {r.class_id for r in classes} == {0}
