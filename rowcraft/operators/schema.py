"""Binding a table to a declared record type by column name.

Binding checks names and types against the declaration before any data is
read, and guards required fields with a filter that raises on a null. The guard
is a filter, not a projection, so it runs whichever columns a later step reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DataType, DoubleType, FloatType, IntegerType,
                               LongType, ShortType, StructType)

# Integral widths, narrowest first; a value may move to a wider type, never a narrower one.
_INTEGRAL_ORDER = [ByteType, ShortType, IntegerType, LongType]


def _widens(source: DataType, target: DataType) -> bool:
    if source == target:
        return True
    s_int = next((i for i, t in enumerate(_INTEGRAL_ORDER) if isinstance(source, t)), None)
    t_int = next((i for i, t in enumerate(_INTEGRAL_ORDER) if isinstance(target, t)), None)
    if s_int is not None and t_int is not None:
        return s_int <= t_int
    if isinstance(target, DoubleType):
        # A double holds every 32-bit integer, but not every bigint or decimal.
        return (s_int is not None and s_int <= 2) or isinstance(source, FloatType)
    if isinstance(target, FloatType):
        return s_int is not None and s_int <= 1
    return False


class SchemaMismatch(ValueError):
    """A table cannot be bound to the declared record type."""


def conform(df: DataFrame, record: StructType) -> DataFrame:
    """Select the declared fields by name, in declared order, widening types where needed.

    Raises ``SchemaMismatch`` at once when a declared column is missing or would
    have to narrow. A required (non-nullable) field that holds a null makes the
    job fail when it runs. Extra input columns are left out.
    """
    by_name = {f.name: f for f in df.schema.fields}
    columns = []
    for field in record.fields:
        if field.name not in by_name:
            raise SchemaMismatch(f"column {field.name!r} is missing; input has {sorted(by_name)}")
        source = by_name[field.name].dataType
        if not _widens(source, field.dataType):
            raise SchemaMismatch(
                f"column {field.name!r} is {source.simpleString()}, which cannot be read as "
                f"{field.dataType.simpleString()} without loss")
        c = F.col(field.name)
        columns.append((c if source == field.dataType else c.cast(field.dataType)).alias(field.name))
    required = [f.name for f in record.fields if not f.nullable]
    bound = df
    if required:
        any_null = F.lit(False)
        for name in required:
            any_null = any_null | F.col(name).isNull()
        bound = df.where(F.when(any_null, F.raise_error(F.lit(
            f"a required field among {required} holds a null"))).otherwise(F.lit(True)))
    return bound.select(*columns)
