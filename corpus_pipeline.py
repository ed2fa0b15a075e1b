"""From raw documents to a sharded training corpus, stage by stage.

Each stage takes the rows that the one before it kept and writes its result as
Parquet, so a stage that fails is repeated from its own input. Run it with
``run(spark, data_dir)``, where ``data_dir`` holds the tables ``documents``
and ``benchmark``.

Defined results for odd rows: null and empty texts are rejected by the quality
rules; rows that repeat an id and its text are one document; a document
without an id cannot be matched with what later stages find, so those remove
it only if its text is repeated. Further columns of ``documents`` are passed on unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcraft.llm import mixture, near_duplicates, repetition, sharding, templates
from rowcraft.llm.block_files import new_folder, written
from rowcraft.sources.tables import load_table


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the repetition rules reject."""
    # The whole row is the report's key, so that the verdict needs no join.
    rows = docs.select(F.struct("*").alias("document"), "text")
    report = repetition.with_verdict(repetition.repetition_report(rows, key="document"))
    return report.filter("kept").select("document.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    classes = near_duplicates.near_duplicate_classes(docs)
    others = classes.filter("doc_id != class_id").select("doc_id")
    # Rows that repeat an id and its text meet in one task through the join already.
    return docs.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = templates.benchmark_matches(docs, load_table(spark, data_dir, "benchmark"))
    return docs.join(written(leaks.select("doc_id"), "leaks"), "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take every document as often as the target mixture asks for."""
    mixed = mixture.mix_documents(docs.select(F.struct("*").alias("row"), "doc_id", "text", "lang", "source"))
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col("mix_epochs")))
    return mixed.select("row", copies.alias("copy")).select("row.*")


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the number of the shard that each document belongs to, as ``shard`` or the first free name like it."""
    taken = {name.lower() for name in docs.columns}
    name = next(n for n in ("shard", *(f"shard_{i}" for i in range(1, len(taken) + 2))) if n not in taken)
    return docs.withColumn(name, sharding.rendezvous_shard(F.col("doc_id"), [1.0] * sharding.N_SHARDS))


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's result is written to the shared work folder."""
    docs, folder = load_table(spark, data_dir, "documents"), new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{number + 1}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
