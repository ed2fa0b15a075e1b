"""Array predicates with explicit three-valued results."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def holds(array: Column, value: Any) -> Column:
    """True if some element equals ``value``; otherwise null when the array is null or
    holds a null element; otherwise false."""
    return F.array_contains(array, F.lit(value))


def is_empty(array: Column) -> Column:
    """True for an array without elements, false with any, null for a null array."""
    return F.when(array.isNotNull(), F.size(array) == 0)
