"""Jobs over the stream of user events: what led to an event, and how many users were active."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcraft.operators.ranges import latest_of_another_kind
from rowcraft.sources.tables import load_table, replace_table, result_path

# Every event with its user's latest earlier event of another type.
EVENT_LEAD_INS_SQL = """
SELECT e.event_id, e.user_id, e.event_type, e.ts, l.event_id AS lead_in_id, l.event_type AS lead_in_type,
       l.ts AS lead_in_ts
FROM events e LEFT JOIN LATERAL (
  SELECT event_id, event_type, ts FROM events p
  WHERE p.user_id = e.user_id AND p.event_type <> e.event_type AND p.ts < e.ts
  ORDER BY p.ts DESC, p.event_id DESC NULLS LAST, p.event_type DESC LIMIT 1) l ON true
"""

# Exact users of every day and type, day, type, and the whole table.
EVENT_USER_COUNTS_SQL = """
WITH days AS (SELECT *, CAST(ts AS DATE) AS day FROM events)
SELECT CASE GROUPING(day, event_type) WHEN 0 THEN 'day and type' WHEN 1 THEN 'day' WHEN 2 THEN 'type' ELSE 'all' END
           AS level, day, event_type, CAST(count(*) AS BIGINT) AS n_events,
       CAST(count(DISTINCT user_id) AS DOUBLE) AS users
FROM days GROUP BY GROUPING SETS ((day, event_type), (day), (event_type), ())
"""


def event_lead_ins(events: DataFrame) -> DataFrame:
    """Every event with what else its user did last before it."""
    found = latest_of_another_kind(events.select("event_id", "user_id", "event_type", "ts"), "user_id", "ts",
                                   "event_type", "event_id", "lead_in")
    return found.select("event_id", "user_id", "event_type", "ts", F.col("lead_in.event_id").alias("lead_in_id"),
                        F.col("lead_in.event_type").alias("lead_in_type"), F.col("lead_in.ts").alias("lead_in_ts"))


def event_lead_ins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead-in of every row of ``events``."""
    return event_lead_ins(load_table(spark, data_dir, "events"))


def user_summaries(events: DataFrame, precision: int = 14) -> DataFrame:
    """(day, event_type, n_events, sketch): a small mergeable summary of the users of each day and type.

    ``sketch`` is a HyperLogLog sketch with 2 to the power ``precision``
    registers; at 14 its standard error is below one percent.
    """
    return events.groupBy(F.to_date("ts").alias("day"), "event_type").agg(
        F.count(F.lit(1)).alias("n_events"), F.hll_sketch_agg("user_id", precision).alias("sketch"))


def users_by_level(summaries: DataFrame) -> DataFrame:
    """Events and estimated users per day and type, per day, per type and overall, from summaries alone."""
    levels = F.array(*[F.struct(F.lit(name).alias("level"), *[
        F.when(F.lit(part in name.split(" and ")), F.col(column)).alias(column)
        for part, column in (("day", "day"), ("type", "event_type"))])
        for name in ("day and type", "day", "type", "all")])
    return (summaries.select(F.explode(levels).alias("at"), "n_events", "sketch")
            .groupBy("at.level", "at.day", "at.event_type")
            .agg(F.sum("n_events").alias("n_events"),
                 F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("users")))


def event_user_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of ``events`` by level, from the summaries that this job writes as a table."""
    summaries = user_summaries(load_table(spark, data_dir, "events"))
    return users_by_level(replace_table(summaries, result_path(spark, "event_users", data_dir)))
