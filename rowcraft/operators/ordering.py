"""Global sorts and top-k.

A global ``orderBy`` is planned as a range-partitioning exchange (sampled
boundaries) followed by per-partition sorts, so it scales with the cluster; a
sort followed by a limit becomes a top-k in which every partition keeps only k
rows. Text sorts by code point (Spark compares UTF-8 bytes).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_desc(df: DataFrame, column: str, nulls_first: bool, ties: Sequence[str] = ()) -> DataFrame:
    """Descending sort on ``column`` with nulls first or last; equal values ordered by ``ties``
    ascending (nulls first), which also lets the range partitioner split long runs of equal
    values over several tasks."""
    c = F.col(column)
    return df.orderBy(c.desc_nulls_first() if nulls_first else c.desc_nulls_last(),
                      *[F.col(t).asc_nulls_first() for t in ties])


def sort_asc(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Ascending sort, nulls first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in columns])


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (all rows if there are fewer)."""
    return df.orderBy(*order).limit(k)
