"""Streaming jobs over order lines arriving as Parquet files.

Running customer totals
    A stateful streaming aggregate keeps, per customer, the exact decimal sum
    of quantity * price seen so far. Each micro-batch emits the customers it
    changed (update mode) and ``foreachBatch`` writes them to the result table
    under the batch's id, replacing any earlier attempt of the same batch, so a
    replayed batch after a failure writes the same rows again instead of adding
    to them. The state and the source offsets live in the checkpoint folder:
    after a restart the job resumes with the next unread file and neither loses
    nor double-counts a line. The table's current value of a customer is its
    row from the latest batch; ``read_customer_totals`` rounds it half-up.

Daily revenue with a lateness allowance
    Lines are grouped into calendar days of ``ordered_at`` under a watermark:
    a day is closed, written once and never changed, when the watermark (latest
    order time seen minus the allowance) passes its end. Lines for a day that
    is already closed are dropped by the watermark. The per-day state is
    removed when the day closes, so state stays bounded by the allowance.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (DateType, DecimalType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

from rowcraft.functions.numbers import line_amount_exact, whole_amount_as_double

# Record of an order line file.
ORDER_LINE_SCHEMA = StructType([
    StructField("order_id", LongType()),
    StructField("customer_id", LongType()),
    StructField("product", StringType()),
    StructField("quantity", IntegerType()),
    StructField("price_each", DoubleType()),
    StructField("ordered_at", TimestampNTZType()),
    StructField("loaded_at", TimestampNTZType()),
])

_UPDATES = "updates"


def order_line_stream(spark: SparkSession, source: str, *, files_per_batch: int = 1) -> DataFrame:
    """Order lines of the Parquet files arriving under ``source``, a few files per batch."""
    return (spark.readStream.schema(ORDER_LINE_SCHEMA)
            .option("maxFilesPerTrigger", str(files_per_batch))
            .parquet(source))


def _writer(lines: DataFrame, checkpoint: str, available_now: bool):
    writer = lines.writeStream.option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def start_customer_totals(lines: DataFrame, result: str, checkpoint: str, *,
                          available_now: bool = True) -> StreamingQuery:
    """Keep exact running money totals per customer in the result table at ``result``."""
    running = (lines.groupBy("customer_id")
               .agg(F.sum(line_amount_exact("quantity", "price_each")).alias("exact_total")))
    updates = os.path.join(result, _UPDATES)

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(os.path.join(updates, f"batch_id={batch_id}"))

    return _writer(running, checkpoint, available_now).outputMode("update").foreachBatch(write_batch).start()


_SNAPSHOTS = "snapshots"
_CHANGE_SCHEMA = StructType([StructField("customer_id", LongType()),
                             StructField("exact_total", DecimalType(38, 2)),
                             StructField("batch_id", LongType())])


def _read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # Only a path that does not exist yet stands for an empty table.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _latest_exact(spark: SparkSession, result: str) -> DataFrame:
    """(customer_id, exact_total, batch_id): each customer's newest exact total.

    Reads the newest snapshot (if any) and only the batches after it; the
    batch filter prunes partitions, and the snapshot id is a scalar subquery.
    """
    snapshots = _read_or_empty(spark, os.path.join(result, _SNAPSHOTS),
                               StructType(_CHANGE_SCHEMA.fields + [StructField("upto", LongType())]))
    newest = snapshots.select(F.coalesce(F.max("upto"), F.lit(-1))).scalar()
    base = snapshots.where(F.col("upto") == newest).select("customer_id", "exact_total", "batch_id")
    changes = _read_or_empty(spark, os.path.join(result, _UPDATES), _CHANGE_SCHEMA)
    later = changes.where(F.col("batch_id") > newest).select("customer_id", "exact_total", "batch_id")
    return (base.unionByName(later).groupBy("customer_id")
            .agg(F.max_by(F.col("exact_total"), F.col("batch_id")).alias("exact_total"),
                 F.max("batch_id").alias("batch_id")))


def read_customer_totals(spark: SparkSession, result: str) -> DataFrame:
    """Current rounded total per customer: each customer's row from its latest batch."""
    return _latest_exact(spark, result).select(
        "customer_id", whole_amount_as_double(F.col("exact_total")).alias("price_total"))


def compact_customer_totals(spark: SparkSession, result: str) -> int | None:
    """Write a snapshot of every customer's current exact total; returns its batch id.

    Later reads start from the newest snapshot and skip the batches it covers,
    so reading stays proportional to the customers plus the batches since the
    last compaction. With no batch since the newest snapshot nothing is
    written. Older batches and snapshots are left in place for the table's
    retention policy to remove.
    """
    latest = _latest_exact(spark, result)
    upto = latest.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    target = os.path.join(result, _SNAPSHOTS, f"upto={upto}")
    snapshots = _read_or_empty(spark, os.path.join(result, _SNAPSHOTS),
                               StructType(_CHANGE_SCHEMA.fields + [StructField("upto", LongType())]))
    if snapshots.where(F.col("upto") == upto).limit(1).count() == 0:
        latest.write.mode("overwrite").parquet(target)
    return upto


_MICROS_PER_DAY = 86_400_000_000


def wall_clock_instant(local_time: Column) -> Column:
    """A time-zone-free timestamp as the instant with the same wall clock in UTC.

    Watermarks need an instant; converting through the session time zone would
    shift day boundaries (and skip or repeat hours at daylight-saving changes),
    so the instant is built from the microseconds since 1970-01-01 00:00.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, local_time))


def is_too_late(allowance: str) -> Column:
    """True for a line loaded ``allowance`` or more after the end of the day it was ordered on."""
    day_end = F.date_add(F.to_date("ordered_at"), 1).cast("timestamp_ntz")
    return F.coalesce(F.col("loaded_at") >= day_end + F.expr(f"INTERVAL {allowance}"), F.lit(False))


def start_late_lines(lines: DataFrame, output: str, checkpoint: str, *,
                     allowance: str = "21 days", available_now: bool = True) -> StreamingQuery:
    """Append the lines that come too late for their day, unchanged, to a table of their own."""
    return (_writer(lines.where(is_too_late(allowance)), checkpoint, available_now).outputMode("append")
            .format("parquet").option("path", output).start())


def start_daily_revenue(lines: DataFrame, output: str, checkpoint: str, *,
                        allowance: str = "21 days", available_now: bool = True) -> StreamingQuery:
    """Append one row per closed day: day, revenue (exact, as double) and line count.

    A day closes once a line ordered ``allowance`` after its end has arrived.
    Lines loaded later than that count in no day; ``start_late_lines`` keeps
    them. Both rules look at the lines alone, so the size of the batches does
    not matter for lines that arrive in loading order.
    """
    day_start = F.unix_micros(F.col("day_window.start"))
    in_time = ~is_too_late(allowance)
    # Lines that come too late still tell how far the orders have got, so only the sums leave them out.
    daily = (lines.withColumn("event_time", wall_clock_instant(F.col("ordered_at")))
             .withWatermark("event_time", allowance)
             .groupBy(F.window("event_time", "1 day").alias("day_window"))
             .agg(F.sum(F.when(in_time, line_amount_exact("quantity", "price_each"))).cast("double").alias("revenue"),
                  F.count_if(in_time).alias("lines"))
             .where("lines > 0")
             .select(F.date_from_unix_date(F.floor(day_start / F.lit(_MICROS_PER_DAY)).cast("int"))
                     .alias("day"),
                     "revenue", "lines"))
    return (_writer(daily, checkpoint, available_now).outputMode("append")
            .format("parquet").option("path", output).start())


def read_daily_revenue(spark: SparkSession, output: str) -> DataFrame:
    """Closed days committed so far."""
    schema = StructType([StructField("day", DateType()), StructField("revenue", DoubleType()),
                         StructField("lines", LongType())])
    return spark.read.schema(schema).parquet(output)
