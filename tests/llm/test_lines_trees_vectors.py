"""Shared lines, Merkle proofs and whitening against brute force."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowcraft.llm.line_bitmaps import keep_bitmaps, without_lines
from rowcraft.llm.merkle import BLOCK, row_proofs
from rowcraft.llm.whitening import embedding_components, fit_whitening, leading_eigenpairs, whiten
from tests.llm.rows import ODD_TEXTS, documents, no_documents, odd_documents


def shared_lines_removed(texts, min_docs, keep_first):
    """What is left of each text, line by line."""
    keys = [[line.strip(" \t\n\x0b\x0c\r").encode().lower() for line in (t or "").split("\n")] for t in texts]
    holders = {}
    for doc, lines in enumerate(keys):
        for line in lines:
            holders.setdefault(line, set()).add(doc)
    seen, out = set(), []
    for text, lines in zip(texts, keys):
        kept = []
        for line, key in zip((text or "").split("\n"), lines):
            if not key or len(holders[key]) < min_docs or (keep_first and key not in seen):
                kept.append(line)
            seen.add(key)
        out.append("\n".join(kept))
    return out


@pytest.mark.parametrize("min_docs,keep_first", [(2, True), (10, False), (3, False)])
def test_shared_lines_equal_brute_force(spark, min_docs, keep_first):
    pick = random.Random(min_docs)
    lines = ["Menu", " menu\t", "MENU", "", "Zoë", "zoë", "ZOË", *[f"line {i}" for i in range(60)]]
    # One line is in nearly every document, so it spans several tasks.
    texts = [*ODD_TEXTS[:6], *["\n".join(pick.choices(lines, k=pick.randrange(12)) + ["All rights reserved."] * (i % 9 > 0))
                               for i in range(600)]]
    docs = documents(spark, texts).repartition(5)
    left = without_lines(docs, keep_bitmaps(docs, min_docs=min_docs, keep_first=keep_first)).collect()
    expected = shared_lines_removed(texts, min_docs, keep_first)
    assert len(left) == len(texts)
    for row in left:
        assert row.text == expected[row.doc_id]
        assert row.n_lines == (texts[row.doc_id] or "").count("\n") + 1
        if row.text:
            assert row.n_lines - row.n_dropped == row.text.count("\n") + 1


def test_shared_lines_of_odd_rows(spark):
    docs = odd_documents(spark).union(odd_documents(spark)).withColumn("doc_id", F.lit(None).cast("long"))
    left = without_lines(docs, keep_bitmaps(docs, keep_first=False)).collect()
    # Rows without a key that repeat a text are one document, so no line is shared.
    assert sorted(r.text for r in left) == sorted(2 * [t or "" for t in ODD_TEXTS])
    assert without_lines(no_documents(spark), keep_bitmaps(no_documents(spark))).count() == 0


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def proofs_by_hand(leaves):
    """Root and each leaf's siblings, from the leaf upwards."""
    paths, owners = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [slice(i, i + 3) for i in range(0, len(leaves), 3)]
        for run in runs:
            for i, members in enumerate(owners[run]):
                for leaf in members:
                    paths[leaf] += [d for k, d in enumerate(leaves[run]) if k != i]
        owners = [sum(owners[run], []) for run in runs]
        leaves = [digest(*leaves[run]) for run in runs]
    return leaves[0], paths


def test_manifest_equals_a_tree_built_by_hand(spark):
    # One group is longer than a block, one has a single row, one has no name.
    sizes = {None: 5, "a": BLOCK + 1, "b": 1, "z": 4, "é": 30}
    rows = [(i, group, None if i % 50 == 0 else f"é{i}") for i, group in
            enumerate(g for g, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(7)
    docs = docs.withColumn("copy", F.when(F.col("doc_id") % 7 == 0, "changed").otherwise(F.col("text")))
    found = {r.doc_id: r for r in row_proofs(docs, ["doc_id", "text"], received={"text": "copy"}).collect()}
    leaves = {i: digest(*[f"{len(str(v).encode())}:{v}" if v is not None else "-" for v in (i, t)]) for i, _, t in rows}
    subroots, inner = {}, {}
    for group in sizes:
        members = [i for i, g, _ in rows if g == group]
        subroots[group], paths = proofs_by_hand([leaves[i] for i in members])
        inner.update(zip(members, paths))
    root, outer = proofs_by_hand(list(subroots.values()))
    upper = dict(zip(subroots, outer))
    assert len(found) == len(rows)
    for i, group, _ in rows:
        row = found[i]
        assert (row.leaf, row.subroot, row.root) == (leaves[i], subroots[group], root)
        assert row.proof_sha256 == digest(*inner[i], *upper[group])
        assert row.verified == (i % 7 != 0) == (row.folded_root == root)


def test_manifest_of_odd_rows(spark):
    rows = row_proofs(odd_documents(spark), ["doc_id", "text", "lang"]).collect()
    assert len(rows) == len(ODD_TEXTS) and all(r.verified for r in rows)
    repeated = odd_documents(spark).withColumn("doc_id", F.lit(None).cast("long"))
    assert len({r.root for r in row_proofs(repeated, ["text"]).collect()}) == 1
    assert row_proofs(no_documents(spark), ["doc_id", "text"]).count() == 0


@pytest.mark.parametrize("width,wanted,rows", [(40, 8, 500), (6, 32, 100), (50, 12, 20)])
def test_eigenpairs_equal_a_dense_solution(width, wanted, rows):
    data = np.random.default_rng(width).normal(size=(rows, width)) * np.linspace(1, 3, width)
    matrix = data.T @ data / rows
    values, vectors = leading_eigenpairs(lambda v: matrix @ v, width, wanted)
    exact = np.linalg.eigvalsh(matrix)[::-1][:wanted]
    assert np.abs(values - exact).max() < 1e-12 * exact[0]
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * exact[0]


def test_whitened_vectors_are_uncorrelated(spark):
    # Whole numbers far from 0 that depend on each other.
    made = np.random.default_rng(1).normal(size=(400, 5)) @ np.random.default_rng(2).normal(size=(5, 8)) * 50
    vectors = np.floor(made).astype(int) + 1_000_000
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
    model = fit_whitening(rows, components=4)
    white = np.array([r.whitened for r in whiten(rows, model).orderBy("vec_id").collect()])
    assert np.abs(np.cov(white.T, bias=True) - np.eye(4)).max() < 1e-9 and model.identity_error < 1e-9
    share = np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[::-1][:4] / np.cov(vectors.T, bias=True).trace()
    assert np.allclose(model.explained, share, rtol=1e-9)


def test_whitening_leaves_out_unusable_rows(spark, tmp_path):
    made = np.random.default_rng(3).normal(size=(30, 3)).tolist()
    rows = [*made, made[0], None, [], [1.0, None, 2.0], [float("nan"), 0.0, 0.0], [float("inf"), 0.0, 0.0], [1.0]]
    (spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "vec_id long, embedding array<float>")
     .write.parquet(str(tmp_path / "embeddings.parquet")))
    found = embedding_components(spark, str(tmp_path)).collect()
    assert {r.vec_id for r in found} == set(range(31)) and len(found) == 31 * 3 and {r.n for r in found} == {31}
    whole = [[int(np.floor(np.float32(c) * 64.0)) + 1_000_000 for c in r] for r in rows[:31]]
    sums = [sum(column) for column in zip(*whole)]
    assert all(r.deviation == sum((31 * x - s) ** 2 for x, s in zip(whole[r.vec_id], sums)) for r in found)
    same = spark.createDataFrame([(1, [1, 2]), (2, [1, 2])], "vec_id long, vector array<long>")
    assert fit_whitening(same) is None and fit_whitening(same.limit(0)) is None
