"""The corpus pipeline on small tables with odd rows; all texts are made up."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import documents, no_documents, odd_documents, prose

QUESTION = "How many crates of ripe pears does the old farmer carry to the market before noon on a cold day?"
# Names that the stages use themselves.
CLASHING = ["whole", "shard", "cut", "copy", "key", "tokens", "kept", "class_id", "window", "leaf_mix_source", "mix_tokens"]


def run(spark, folder, docs):
    docs = docs.withColumns({name: F.lit("own") for name in CLASHING})
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string").write.parquet(
        os.path.join(folder, "benchmark.parquet"))
    result = corpus_pipeline.run(spark, str(folder))
    assert result.columns == [*docs.columns, "shard_1"]
    return result


def test_pipeline_drops_what_each_stage_finds(spark, tmp_path):
    clean = [prose(i, 120) for i in range(30)]
    copy, leak = clean[3] + " end", prose(90, 60) + ". " + QUESTION
    docs = documents(spark, [*clean, copy, leak]).union(odd_documents(spark).withColumn("doc_id", F.col("doc_id") + 100))
    again = docs.filter("doc_id = 5").union(docs.filter("doc_id = 6").withColumn("doc_id", F.lit(None).cast("long")))
    rows = run(spark, tmp_path, docs.union(again)).collect()
    assert {r.doc_id for r in rows} <= {None, *range(30)} and len({r.doc_id for r in rows}) > 20
    assert all(0 <= r.shard_1 < 24 and r.shard == r.whole == r.copy == r.mix_tokens == "own" for r in rows)


def test_quality_judges_every_row_by_its_own_text(spark, tmp_path):
    docs = documents(spark, [prose(1, 50), prose(2, 50), "too short"]).withColumn("kept", F.lit("own"))
    unnamed = docs.withColumn("doc_id", F.lit(None).cast("long"))
    same_key = docs.withColumn("doc_id", F.lit(1).cast("long"))
    kept = corpus_pipeline.keep_quality(spark, docs.union(unnamed).union(same_key), str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in kept.collect()) == sorted(
        (key is None, key or 0, prose(seed, 50)) for key, seed in [(0, 1), (1, 2), (None, 1), (None, 2), (1, 1), (1, 2)])


def test_repeated_rows_are_one_document(spark, tmp_path):
    docs = documents(spark, [prose(1, 50), prose(2, 50)])
    kept = corpus_pipeline.keep_one_copy(spark, docs.union(docs.filter("doc_id = 1")), str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1]


def test_pipeline_of_no_documents(spark, tmp_path):
    assert run(spark, tmp_path, no_documents(spark)).count() == 0
