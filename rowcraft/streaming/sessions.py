"""User sessions from a stream of events: a session closes after a pause and is written once.

Spark keeps the open sessions in the checkpoint folder together with the
stream's progress, and the Parquet sink commits each batch once, so a restart
neither loses nor repeats a session. Events must arrive in the order of their
times. Sessions of a user with very many events are merged inside each task
before they move.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

EVENT_SCHEMA = "event_id long, ts timestamp_ntz, user_id long, event_type string"
SESSION_SCHEMA = "user_id long, session_start timestamp_ntz, session_end timestamp_ntz, n_events long"
MERGE_EARLY = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def event_stream(spark: SparkSession, source: str, *, files_per_batch: int = 1) -> DataFrame:
    """Events of the Parquet files arriving under ``source``."""
    return spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", str(files_per_batch)).parquet(source)


def stretched(time: Column) -> Column:
    """A timestamp with two milliseconds for every microsecond of ``time``.

    Spark rounds watermarks to milliseconds, which would close some sessions
    late; on this scale nothing is lost. Its windows also hold an event that
    comes exactly at their end. A window of one millisecond less than the gap
    does not, and no other event falls into that millisecond.
    """
    return F.timestamp_millis(2 * F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), time))


def start_user_sessions(events: DataFrame, output: str, checkpoint: str, *, gap: timedelta = timedelta(hours=12),
                        available_now: bool = True) -> StreamingQuery:
    """Append every session to the table at ``output`` once it has closed.

    An event ``gap`` or more after its user's last one opens a new session. A
    session is closed when any user's event comes ``gap`` or more after its end.
    Events without a user or a time are left out.
    """
    spark = events.sparkSession
    length = f"{2 * (gap // timedelta(microseconds=1)) - 1} milliseconds"
    sessions = (events.where("user_id is not null and ts is not null")
                .withColumn("at", stretched(F.col("ts"))).withWatermark("at", "0 seconds")
                .groupBy("user_id", F.session_window("at", length).alias("session"))
                .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
                     F.count(F.lit(1)).alias("n_events"))
                .select("user_id", "session_start", "session_end", "n_events"))
    writer = sessions.writeStream.outputMode("append").format("parquet").option("path", output).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    before = spark.conf.get(MERGE_EARLY)
    # A query keeps the settings it was started with.
    spark.conf.set(MERGE_EARLY, "true")
    try:
        return writer.start()
    finally:
        spark.conf.set(MERGE_EARLY, before)


def read_sessions(spark: SparkSession, output: str) -> DataFrame:
    """The sessions closed so far."""
    return spark.read.schema(SESSION_SCHEMA).parquet(output)
