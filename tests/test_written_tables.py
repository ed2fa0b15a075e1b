"""Replacing written tables, and CSV files read without a declared schema."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from rowcraft.sources.csv_lines import parse_csv_lines
from rowcraft.sources.files import read_csv_files_inferred
from rowcraft.sources.tables import read_table, replace_table


def test_a_failed_write_leaves_the_table_as_it_was(spark, tmp_path):
    path = os.path.join(tmp_path, "table")
    assert replace_table(spark.range(3), path).count() == 3
    with pytest.raises(Exception, match="broken on purpose"):
        replace_table(spark.range(5).select(F.raise_error(F.lit("broken on purpose")).cast("long").alias("id")), path)
    assert read_table(spark, path).count() == 3
    replace_table(spark.range(7), path)
    assert read_table(spark, path).count() == 7


def test_inferred_csv_takes_names_from_the_header_and_a_null_token(spark, tmp_path):
    for number, lines in enumerate((["town,height,code", "Ash,1.5,1", "Elm,n/a,2"], ["town,height,code", "Oak,2,12d"])):
        (tmp_path / f"{number}.csv").write_text("\n".join(lines) + "\n")
    rows = read_csv_files_inferred(spark, str(tmp_path), null_value="n/a")
    assert rows.dtypes == [("town", "string"), ("height", "double"), ("code", "string")]
    assert sorted(map(tuple, rows.collect())) == [("Ash", 1.5, "1"), ("Elm", None, "2"), ("Oak", 2.0, "12d")]


def test_only_plain_decimals_are_numbers(spark):
    lines = spark.createDataFrame([(t,) for t in ("1.5", "-2e3", "12d", "0x1p3", "NaN", "Infinity", '""')], "line string")
    schema = StructType([StructField("x", DoubleType())])
    assert [r.x for r in parse_csv_lines(lines, schema, mode="drop_malformed").collect()] == [1.5, -2000.0, None]
    bad = parse_csv_lines(lines, schema, keep_corrupt=True).where("_corrupt_record is not null")
    assert [tuple(r) for r in bad.collect()] == [(None, t) for t in ("12d", "0x1p3", "NaN", "Infinity")]
