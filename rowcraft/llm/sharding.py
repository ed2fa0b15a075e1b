"""Assigning records to weighted shards by rendezvous hashing.

Every (record key, shard) pair has a pseudo-random score, and a record goes to
the shard with the highest one. A record's shard depends on its key and the
shard list only, so adding a shard moves records only into the new shard, and
each shard gets rows in proportion to its weight. All of it is column
expressions: no Python runs on the executors.

Defined results for odd rows: rows with a null key all share one shard; rows
with equal keys share a shard and have different slots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowcraft.sources.tables import load_table

# Parts of a shard that are numbered in separate tasks.
SLOT_PARTS = 4096
N_SHARDS = 24


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard with the highest score for ``key``; ``weights`` has one positive number per shard."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")

    def score(shard: int, weight: float) -> Column:
        # 52 bits of the hash as a number strictly between 0 and 1.
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12) + F.lit(0.5)) / F.lit(2.0 ** 52)
        return F.struct((F.lit(-float(weight)) / F.log(uniform)).alias("score"), F.lit(shard).alias("shard"))

    return F.array_max(F.array(*[score(i, w) for i, w in enumerate(weights)]))["shard"]


def with_slots(rows: DataFrame, shard: str, key: str, slot: str = "slot") -> DataFrame:
    """Number the rows of every shard from 0 without gaps, in a column ``slot``.

    A shard's rows are dealt by key hash into parts that separate tasks number;
    the rows of the parts before a part give its first number.
    """
    dealt = rows.withColumn("slot_part", F.pmod(F.xxhash64(F.lit("part"), F.col(key)), F.lit(SLOT_PARTS)))
    earlier = Window.partitionBy(shard).orderBy("slot_part").rowsBetween(Window.unboundedPreceding, -1)
    first = (dealt.groupBy(shard, "slot_part").agg(F.count(F.lit(1)).alias("part_rows"))
             .select(shard, "slot_part", F.coalesce(F.sum("part_rows").over(earlier), F.lit(0)).alias("part_start")))
    inside = Window.partitionBy(shard, "slot_part").orderBy(key)
    return (dealt.join(first, [shard, "slot_part"])
            .withColumn(slot, F.col("part_start") + F.row_number().over(inside) - 1)
            .drop("slot_part", "part_start"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every row of ``documents``, and its shard once one more shard is added.

    ``size`` is the text's UTF-8 length plus 8 bytes (a null text has none) and
    ``text_crc32`` its checksum, so a copied shard can be verified.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = load_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * N_SHARDS).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (N_SHARDS + 1)).alias("grown_shard"))
    return with_slots(rows, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
