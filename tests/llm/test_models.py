"""Learned operators: held-out accuracy on made-up texts, and odd rows."""

import random
import re

from rowcraft.llm.language import fit_language_model, predict_language
from rowcraft.llm.personal_data import find_personal_data, fit_field, marked_words, pattern_spans
from rowcraft.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.rows import documents, no_documents, odd_documents, prose

SYLLABLES = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "er"], "cc": ["ção", "nh", "ei"]}


def test_language(spark):
    pick = random.Random(2)
    langs = [pick.choice(list(SYLLABLES)) for _ in range(300)]
    texts = [" ".join("".join(pick.choices(SYLLABLES[lang], k=3)) for _ in range(15)) for lang in langs]
    docs = documents(spark, texts, langs)
    model = fit_language_model(docs.filter("doc_id < 200"))
    rows = predict_language(docs.filter("doc_id >= 200"), model).collect()
    assert sum(r.lang_pred == langs[r.doc_id] for r in rows) >= 98
    assert all(0 <= r.score <= 1 for r in rows)
    odd = {r.doc_id: (r.lang_pred, r.score) for r in predict_language(odd_documents(spark), model).collect()}
    assert odd[0] == odd[1] == odd[3] == ("und", 0.0) and odd[6][0] in SYLLABLES
    nothing = fit_language_model(no_documents(spark))
    assert {r.lang_pred for r in predict_language(docs, nothing).collect()} == {"und"}


def test_rare_language_is_learned(spark):
    pick = random.Random(3)
    langs = ["cc" if i % 100 == 0 else "aa" if i % 2 else "bb" for i in range(2000)]
    texts = [" ".join("".join(pick.choices(SYLLABLES[lang], k=3)) for _ in range(15)) for lang in langs]
    docs = documents(spark, texts, langs)
    rows = predict_language(docs, fit_language_model(docs, sample=40)).collect()
    assert all(r.lang_pred == "cc" for r in rows if langs[r.doc_id] == "cc")


def test_toxicity_learns_pairs(spark):
    # Made-up terms: a text is toxic if it has both or neither, which no sum of single weights can tell.
    pick = random.Random(4)
    marks = [(pick.random() < 0.5, pick.random() < 0.5) for _ in range(4000)]
    docs = documents(spark, [f"{'grumph ' * a}{prose(i, 4, 12)}{' wozzle' * b}" for i, (a, b) in enumerate(marks)])
    labels = spark.createDataFrame([(i, int(a == b)) for i, (a, b) in enumerate(marks)], "doc_id long, toxic int")
    model = fit_toxicity_model(docs, labels.filter("doc_id < 3200"))
    scores = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert sum((scores[i] >= 0.5) == (a == b) for i, (a, b) in enumerate(marks) if i >= 3200) >= 780
    odd = score_toxicity(odd_documents(spark), model).collect()
    assert len(odd) == 8 and all(0 <= r.score <= 1 for r in odd)
    untrained = fit_toxicity_model(docs, labels.limit(0))
    assert {r.score for r in score_toxicity(docs, untrained).collect()} == {0.0}


def test_patterns():
    # Made-up addresses and numbers.
    text = "a@b.c_d@e.f x@y 1.2.3.4.5.6.7.8 300.1.1.1, 4111 1111 1111 1111, 4111111111111112, +1 (555) 010-0199, +12"
    assert [(k, text[a:b]) for k, a, b in pattern_spans(text)] == [
        (0, "a@b.c"), (0, "_d@e.f"), (1, "1.2.3.4"), (1, "5.6.7.8"), (2, "4111 1111 1111 1111"),
        (3, "+1 (555) 010-0199")]


def test_patterns_equal_plain_readings():
    pick = random.Random(8)
    parts = ["@", ".", "-", "+", " ", "(", ")", "a", "Zoë", "_", "%", "\n", *"0123456789", "255", "4111 1111 1111 1111",
             "000", "+1 229 555 0199", "a@b.c"]

    def by_pattern(text, pattern, passes):
        return [m.span() for m in re.finditer(pattern, text) if passes(m[0], re.sub("[^0-9]", "", m[0]))]

    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    plain = (
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m, d: 16 <= len(d) <= 19 and luhn(d)),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 8 <= len(d) <= 15))
    for _ in range(20_000):
        text = "".join(pick.choices(parts, k=pick.randrange(25)))
        assert sorted(pattern_spans(text)) == sorted(
            (kind, *span) for kind, (pattern, passes) in enumerate(plain) for span in by_pattern(text, pattern, passes))


def test_texts_without_blanks_and_long_zeros_are_read_quickly():
    text = "漢" * 1_000_000 + " 1.2.3." + "0" * 5000
    assert pattern_spans(text) == [(1, 1_000_001, len(text))] and marked_words(text) == [(1_000_001, len(text))]


def test_numbers_in_groups_are_linked_however_often_they_come_back(spark):
    # Made-up numbers; only the first form has a plus sign.
    texts = [f"call +1 229 555 {i:04d} {prose(i, 12)}" for i in range(150)]
    texts.append("call +1 229 555 0199. " + " ".join(f"{prose(i, 9)} or 229 555 0199" for i in range(40)))
    docs = documents(spark, texts)
    last = find_personal_data(docs, fit_field(docs)).filter("doc_id = 150").first()
    assert last.n_phone == 1 and last.spans.count("phone") == 41


def test_repeated_number_in_another_form_is_found(spark):
    # Made-up phone numbers; the second form has no plus sign.
    def number(i):
        return f"555-{i % 10000:04d}"

    texts = [f"{prose(i, 20)} call +1 (229) {number(i)} now {prose(i + 1, 10)}" for i in range(200)]
    texts.append(f"call +1 (229) {number(77)} or (229) {number(77)} today")
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in find_personal_data(docs, fit_field(docs)).collect()}
    assert all(r.n_phone == 1 for r in rows.values())
    assert rows[3].spans.count(":") == 2 and rows[200].spans.count("phone") == 2
    odd = find_personal_data(odd_documents(spark), fit_field(no_documents(spark))).collect()
    assert {r.spans for r in odd} == {""}
