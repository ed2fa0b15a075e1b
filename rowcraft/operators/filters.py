"""Row filters with record-style semantics.

A comparison written on a record in a host language behaves differently from
SQL: ``name != "Bob"`` keeps rows whose name is missing, and NaN is not greater
than anything. These predicates spell that out so the filter stays a plain
Column expression that Spark pushes into the Parquet scan.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def not_equal_keep_nulls(column: str, value: Any) -> Column:
    """True unless the value equals ``value``; a null value is kept."""
    return ~F.col(column).eqNullSafe(F.lit(value))


def above_with_default(column: str, default: float, threshold: float) -> Column:
    """The value, or ``default`` when null, is strictly above ``threshold``; NaN never passes."""
    c = F.col(column)
    if default <= threshold:
        # A missing value never passes, so the plain comparison can reach the scan.
        return (c > F.lit(threshold)) & ~F.isnan(c)
    return F.coalesce(F.when(F.isnan(c), F.lit(False)).otherwise(
        F.coalesce(c, F.lit(default)) > F.lit(threshold)), F.lit(False))


def is_null(column: str) -> Column:
    """True when the value is null (an empty or blank text is a value)."""
    return F.col(column).isNull()


def has_elements(column: str) -> Column:
    """True when the array holds at least one element (a null element counts)."""
    return F.coalesce(F.size(F.col(column)) > 0, F.lit(False)) & F.col(column).isNotNull()
