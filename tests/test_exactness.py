"""Cases in which a value would silently change or a bad line would pass."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from rowcraft.functions.numbers import whole_amount_as_double
from rowcraft.operators.aggregates import count_distinct_with_null
from rowcraft.operators.filters import above_with_default
from rowcraft.operators.schema import SchemaMismatch, conform

GOOD = '{"name": "x", "inner": {"votes": "1"}}'
SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": "name", "type": "string", "nullable": True, "metadata": {}},
    {"name": "inner", "nullable": True, "metadata": {}, "type": {"type": "struct", "fields": [
        {"name": "votes", "type": "string", "nullable": True, "metadata": {}}]}}]})


def test_large_totals_round_exactly(spark):
    rows = spark.createDataFrame([(Decimal("400000000000000.49"),), (Decimal("2.50"),), (Decimal("-2.50"),)],
                                 "total decimal(38,2)")
    assert [r[0] for r in rows.select(whole_amount_as_double(F.col("total"))).collect()] == [4e14, 3.0, -2.0]


def test_bigint_is_not_read_as_double(spark):
    with pytest.raises(SchemaMismatch):
        conform(spark.range(1), StructType([StructField("id", DoubleType())]))


def test_no_rows_have_no_distinct_values(spark):
    rows = spark.range(0)
    assert rows.agg(count_distinct_with_null(rows, "id")).first()[0] == 0


def test_threshold_filter(spark):
    rows = spark.createDataFrame([(5.0,), (1.0,), (None,), (float("nan"),)], "v double")
    assert [r.v for r in rows.filter(above_with_default("v", 0.0, 4.0)).collect()] == [5.0]
    assert [r.v for r in rows.filter(above_with_default("v", 9.0, 4.0)).collect()] == [5.0, None]
