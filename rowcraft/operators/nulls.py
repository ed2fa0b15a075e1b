"""Null handling: dropping incomplete rows, filling, and the coalesce family.

NaN in a floating column is treated as missing wherever a job says so; Spark's
``isnull`` does not see NaN, so the expressions here test both explicitly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, FloatType, NumericType, StringType

_FLOATING = (DoubleType, FloatType)


def is_missing(df: DataFrame, column: str) -> Column:
    """True when the value is null, or NaN in a floating column."""
    c = F.col(column)
    if isinstance(df.schema[column].dataType, _FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Keep rows with no null in any column and no NaN in a floating column."""
    keep = F.lit(True)
    for name in df.columns:
        keep = keep & ~is_missing(df, name)
    return df.where(keep)


def _fits(value: Any, data_type) -> bool:
    if isinstance(value, bool):
        return isinstance(data_type, BooleanType)
    if isinstance(value, str):
        return isinstance(data_type, StringType)
    if isinstance(value, (int, float)):
        return isinstance(data_type, NumericType)
    return False


def _filled(df: DataFrame, column: str, value: Any) -> Column:
    data_type = df.schema[column].dataType
    c = F.col(column)
    if isinstance(data_type, _FLOATING):
        c = F.nanvl(c, F.lit(None).cast(data_type))
    return F.coalesce(c, F.lit(value).cast(data_type)).alias(column)


def fill_nulls(df: DataFrame, value: Any, columns: Sequence[str]) -> DataFrame:
    """Fill missing values of the listed columns with one value.

    A listed column whose type cannot hold the value (a number column for a text
    value, say) is left as it is. In floating columns NaN is filled too.
    """
    targets = {c for c in columns if c in df.columns and _fits(value, df.schema[c].dataType)}
    return df.select(*[_filled(df, c, value) if c in targets else F.col(c) for c in df.columns])


def fill_nulls_by_column(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Fill missing values with a separate value per column (NaN too in floating columns)."""
    return df.select(*[_filled(df, c, values[c]) if c in values else F.col(c) for c in df.columns])


def first_present(*columns: Column) -> Column:
    """The first non-null argument, else null."""
    return F.coalesce(*columns)


def first_present_or(default: Any, *columns: Column) -> Column:
    """The first non-null argument, else the constant ``default``."""
    return F.coalesce(*columns, F.lit(default))
