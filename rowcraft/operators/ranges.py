"""Work on the sorted rows of each key where a key may be too large for one task.

Rows are range-partitioned on the key and the sort columns, so a large key
spans several tasks in order. What the later rows of a key need to know about
the earlier tasks is kept in a table with a few rows for each key and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowcraft.sources.tables import work_dir

TASK = "_task"


def spread_in_order(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows, range-partitioned by ``columns`` and written once, with the number of their task.

    Rows that are equal in all of ``columns`` are in one task.
    """
    work_dir(rows.sparkSession)
    return rows.repartitionByRange(*columns).withColumn(TASK, F.spark_partition_id()).checkpoint()


def exact_quantiles(rows: DataFrame, key: str, value: str, percents: dict[str, int], count: str) -> DataFrame:
    """Per key, its number of rows and for each name in ``percents`` the smallest value that
    at least so many percent of the key's rows do not exceed.

    Equal values are counted before they move, and a key with very many
    different values is ranked in several tasks. Null keys and values are left out.
    """
    counts = rows.where(F.col(key).isNotNull() & F.col(value).isNotNull()).groupBy(key, value).agg(
        F.count(F.lit(1)).alias("n"))
    spread = spread_in_order(counts, [key, value])
    whole = Window.partitionBy(key)
    earlier = whole.orderBy(TASK).rowsBetween(Window.unboundedPreceding, -1)
    tasks = spread.groupBy(key, TASK).agg(F.sum("n").alias("n")).select(
        key, TASK, F.sum("n").over(whole).alias("total"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy(key, TASK).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = spread.withColumn("upto", F.sum("n").over(inside)).join(tasks, [key, TASK])
    reached = (F.col("upto") + F.col("before")) * 100
    return ranked.groupBy(key).agg(
        F.max("total").alias(count),
        *[F.min(F.when(reached >= F.col("total") * percent, F.col(value))).alias(name)
          for name, percent in percents.items()])


def latest_of_another_kind(rows: DataFrame, key: str, time: str, kind: str, tie: str, out: str) -> DataFrame:
    """Add ``out``, the key's latest earlier row of another kind, as a record (time, tie, kind), or null.

    Earlier means a smaller ``time``, a timestamp. Of several rows at that
    time, the one with the largest ``tie``, then the greatest kind counts.
    Rows without a key, time or kind have none and are none.

    The latest earlier row of any kind is enough if each row also knows the
    last one before it of another kind than its own; a long run of one kind
    hands that on from row to row. Between tasks the same two rows are handed on.
    """
    complete = F.col(key).isNotNull() & F.col(time).isNotNull() & F.col(kind).isNotNull()
    event = F.struct(time, tie, kind)
    empty = rows.schema
    record = rows.select(event.alias("e")).schema["e"].dataType.simpleString()
    spread = spread_in_order(rows.where(complete), [key, time]).withColumn("_event", event)

    def with_other(table: DataFrame, group: Sequence[str]) -> DataFrame:
        """Add ``_other``: the last row before this one, in the order of ``_event``, of another kind."""
        order = Window.partitionBy(*group).orderBy("_event")
        before = F.lag("_event").over(order)
        return (table.withColumn("_before", before)
                .withColumn("_turn", F.when(F.col("_before")[kind] != F.col("_event")[kind], F.col("_before")))
                .withColumn("_other", F.last("_turn", ignorenulls=True).over(
                    order.rowsBetween(Window.unboundedPreceding, 0)))
                .drop("_before", "_turn"))

    inner = with_other(spread, [key, TASK]).withColumn("_pair", F.struct("_event", "_other")).withColumn(
        "_micros", F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(time)))
    past = Window.partitionBy(key, TASK).orderBy("_micros").rangeBetween(Window.unboundedPreceding, -1)
    inner = inner.withColumn("_near", F.max("_pair").over(past))

    # The last two rows of different kinds of every key and task, then of all tasks before.
    ends = inner.groupBy(key, TASK).agg(F.max("_pair").alias("_last"))
    ends = with_other(ends.select(key, TASK, F.explode(F.array("_last._other", "_last._event")).alias("_event"))
                      .where("_event is not null"), [key])
    ends = ends.groupBy(key, TASK).agg(F.max(F.struct("_event", "_other")).alias("_pair"))
    handed = Window.partitionBy(key).orderBy(TASK)
    carried = ends.select(key, TASK, F.lag("_pair").over(handed).alias("_far"))

    def pick(pair: str) -> F.Column:
        last = F.col(f"{pair}._event")
        return F.when(last[kind] != F.col(kind), last).otherwise(F.col(f"{pair}._other"))

    found = inner.join(carried, [key, TASK]).select(
        *empty.names, F.coalesce(pick("_near"), pick("_far")).alias(out))
    return found.unionByName(rows.where(~complete).withColumn(out, F.lit(None).cast(record)))
