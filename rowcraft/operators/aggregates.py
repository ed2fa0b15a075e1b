"""Grouped and global aggregates.

All of these are declared with ``groupBy().agg()`` so Spark plans a partial
(map-side) aggregate before the shuffle: a key that holds a large share of the
rows is combined inside each input partition and reaches the exchange as one
row per partition, so hot keys cost no more than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowcraft.functions.numbers import line_amount_exact, whole_amount_as_double


def money_totals(lines: DataFrame, quantity: str = "quantity", price: str = "price_each",
                 scale: int = 2) -> DataFrame:
    """One row: exact total of quantity * price (as double) and total units (as bigint).

    Rows with a null quantity or price add nothing to the money total; a null
    quantity adds nothing to the unit total. On an empty input the single row
    holds two nulls.
    """
    return lines.agg(
        F.sum(line_amount_exact(quantity, price, scale)).cast("double").alias("total_price"),
        F.sum(F.col(quantity).cast("bigint")).alias("total_quantity"),
    )


def rounded_totals_by_key(lines: DataFrame, key: str, quantity: str = "quantity",
                          price: str = "price_each", out: str = "price_total",
                          scale: int = 2) -> DataFrame:
    """Per key, the exact sum of quantity * price rounded half-up, as double.

    A null key forms its own group. The total is null when no row of the key has
    both values.
    """
    return (lines.groupBy(key)
            .agg(F.sum(line_amount_exact(quantity, price, scale)).alias("_exact"))
            .select(F.col(key), whole_amount_as_double(F.col("_exact")).alias(out)))


def sum_by_key(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Sum of ``value`` per key as a 64-bit integer; null keys form a group."""
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("bigint")).alias(out))


def count_distinct_with_null(df: DataFrame, column: str) -> Column:
    """Aggregate expression: distinct values of ``column``, a null counting as one value."""
    return (F.count_distinct(F.col(column))
            + F.coalesce(F.max(F.when(F.col(column).isNull(), 1).otherwise(0)), F.lit(0))).cast("bigint")


def approx_distinct(df: DataFrame, column: str, out: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values, as double.

    Each partition builds a fixed-size sketch and sketches merge by register-wise
    maximum, so memory stays constant and the estimate does not depend on row order.
    """
    return df.agg(F.approx_count_distinct(F.col(column), rsd).cast("double").alias(out))


def collect_sorted(df: DataFrame, key: str, fields: Sequence[str], out: str,
                   count_out: str) -> DataFrame:
    """Gather every row of each key as a sorted array of records.

    The records are sorted by ``fields`` in order, nulls first. The array is
    built with a partial aggregate (each partition collects its share of a key),
    so only the final merge of one key happens in one task; a key's whole list is
    the required output, so that task necessarily holds it.
    """
    record = F.struct(*[F.col(f) for f in fields])
    return (df.groupBy(key)
            .agg(F.sort_array(F.collect_list(record)).alias(out))
            .select(F.col(key), F.size(out).cast("bigint").alias(count_out), F.col(out)))


def arg_max(df: DataFrame, rank: Column, ties: Sequence[Column]) -> DataFrame:
    """The single row with the greatest ``rank``; ties go to the smallest ``ties`` values.

    Rows whose rank is null never win. Planned as a top-1 (TakeOrderedAndProject):
    each partition keeps its best row and one task merges one row per partition.
    """
    return (df.where(rank.isNotNull())
            .orderBy(rank.desc(), *[t.asc_nulls_first() for t in ties])
            .limit(1))


def collect_sorted_pages(df: DataFrame, key: str, fields: Sequence[str], page_size: int,
                         out: str, count_out: str, partitions: int | None = None) -> DataFrame:
    """Every row of each key in sort order, cut into pages of at most ``page_size`` rows.

    Output: ``key``, ``page`` (0, 1, ... per key), ``count_out`` (rows on the
    page) and ``out`` (the page's rows as sorted records; sort by ``fields``,
    nulls first). Concatenating a key's pages in page order gives the key's
    whole sorted list.

    No key is gathered in one task. The rows are range-partitioned on the key
    and the sort fields, so a key with a large share of the rows spans many
    partitions in order; that layout is checkpointed (written once to the
    session's checkpoint folder) so every later step sees the same partition
    of every row. Each row's rank within its key is its position inside its
    partition plus the number of rows of the key in earlier partitions, taken
    from a table of counts per (key, partition) that is small (about one row
    per key and partition). Pages are then collected in parallel.
    """
    from pyspark.sql import Window

    from rowcraft.sources.tables import work_dir

    work_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_fields = [F.col(f).asc_nulls_first() for f in fields]
    spread = (df.select(key, *fields)
              .repartitionByRange(n, F.col(key).asc_nulls_first(), *sort_fields)
              .select("*", F.spark_partition_id().alias("_part"),
                      F.col(key).isNull().alias("_knull"),
                      _null_free(F.col(key), df.schema[key].dataType).alias("_kval"))
              .checkpoint())
    # (_knull, _kval) tells every key apart, nulls included, with plain equality, so the
    # ranking window and the join below share one partitioning of the rows.
    group = ["_knull", "_kval", "_part"]
    local = spread.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*group).orderBy(*sort_fields)) - 1)
    counts = spread.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    earlier = (Window.partitionBy("_knull", "_kval").orderBy("_part")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*group, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    ranked = local.join(offsets, group).select(
        key, *fields,
        F.floor((F.col("_offset") + F.col("_local")) / F.lit(page_size)).cast("int").alias("page"))
    record = F.struct(*[F.col(f) for f in fields])
    return (ranked.groupBy(key, "page")
            .agg(F.sort_array(F.collect_list(record)).alias(out))
            .select(key, "page", F.size(out).cast("bigint").alias(count_out), out))


def _null_free(column: Column, data_type) -> Column:
    """The column with nulls replaced by a fixed value of its type (paired with an is-null flag)."""
    from pyspark.sql.types import BooleanType, NumericType, StringType
    if isinstance(data_type, NumericType):
        return F.coalesce(column, F.lit(0).cast(data_type))
    if isinstance(data_type, StringType):
        return F.coalesce(column, F.lit(""))
    if isinstance(data_type, BooleanType):
        return F.coalesce(column, F.lit(False))
    return F.coalesce(column.cast("string"), F.lit(""))
