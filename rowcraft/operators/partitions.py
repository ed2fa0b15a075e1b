"""Spreading rows over partitions and reporting where they lie."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def spread_evenly(df: DataFrame, n: int) -> DataFrame:
    """Exactly ``n`` partitions filled round-robin, independent of any column value.

    A hot key does not make a hot partition, because rows are dealt out in turn.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    return df.repartition(n)


def partition_profile(spark: SparkSession, df: DataFrame, n: int) -> DataFrame:
    """Row count of each of the ``n`` partitions after spreading, empty ones included.

    Each partition reports its own count (one row per partition reaches the
    final aggregate), and the ``n`` indexes come from ``spark.range`` so empty
    partitions show a zero.
    """
    counts = (spread_evenly(df, n)
              .select(F.spark_partition_id().alias("partition_index"))
              .groupBy("partition_index").agg(F.count(F.lit(1)).alias("row_count")))
    indexes = spark.range(n).select(F.col("id").cast("int").alias("partition_index"))
    return (indexes.join(counts, "partition_index", "left")
            .select("partition_index", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
            .orderBy("partition_index"))
