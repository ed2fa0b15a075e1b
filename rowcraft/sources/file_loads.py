"""Loading delimited files into a table of clean records and a table of rejected lines.

One load writes both tables and a report for each file in folders of its own.
The load counts once its name stands in the list of loads, which is written
last, so readers see both tables change together or not at all. A file that is
loaded again replaces its rows: readers take each file from its latest load.

    report = load_files(lines, path, schema, header)
    clean = loaded_records(spark, path)
    rejected = rejected_lines(spark, path)
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowcraft.sources.csv_lines import CORRUPT, is_blank, is_header, line_text, parse_csv_lines

FILE, LINE_ID, LINE = "source_file", "line_id", "line"


def load_files(lines: DataFrame, path: str, schema: StructType, header: Sequence[str]) -> DataFrame:
    """Load the files whose lines are given and return the report of this load.

    ``lines`` holds whole files as (source_file, line_id, line). The report has
    one row per file: source_file, lines, headers, blanks, records, malformed.
    """
    spark = lines.sparkSession
    load = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    bad = F.col(CORRUPT).isNotNull()
    # One pass over the lines writes both tables.
    (parse_csv_lines(lines, schema, header=header, keep=[FILE, LINE_ID, LINE], keep_corrupt=True)
     .select("*", F.when(bad, "rejected").otherwise("records").alias("outcome"))
     .withColumn(LINE, F.when(bad, F.col(LINE))).withColumn("load", F.lit(load)).drop(CORRUPT)
     .write.partitionBy("load", "outcome").mode("append").parquet(os.path.join(path, "rows")))
    text = line_text(F.col(LINE))
    sizes = lines.groupBy(FILE).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~is_blank(text) & is_header(text, header)).alias("headers"),
        F.count_if(is_blank(text)).alias("blanks"))
    outcomes = _rows(spark, path, schema).where(F.col("load") == load).groupBy(FILE).agg(
        F.count_if(F.col("outcome") == "records").alias("records"),
        F.count_if(F.col("outcome") == "rejected").alias("malformed"))
    report = sizes.join(outcomes, FILE, "left").fillna(0, ["records", "malformed"]).withColumn("load", F.lit(load))
    report.write.partitionBy("load").mode("append").parquet(os.path.join(path, "files"))
    (spark.range(1, numPartitions=1).select(F.lit(load).alias("load"))
     .write.mode("append").json(os.path.join(path, "loads")))
    return spark.read.parquet(os.path.join(path, "files")).where(F.col("load") == load).select(
        FILE, "lines", "headers", "blanks", "records", "malformed")


def _rows(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Rows of all loads; the schema is read from the files unless its record fields are given."""
    if schema is None:
        return spark.read.parquet(os.path.join(path, "rows"))
    full = StructType.fromDDL(f"{FILE} string, {LINE_ID} long, {LINE} string")
    return spark.read.schema(StructType([*full.fields, *schema.fields, *StructType.fromDDL(
        "load string, outcome string").fields])).parquet(os.path.join(path, "rows"))


def loaded_files(spark: SparkSession, path: str) -> DataFrame:
    """(source_file, load) of every loaded file with its latest complete load."""
    loads = spark.read.schema("load string").json(os.path.join(path, "loads"))
    return (spark.read.parquet(os.path.join(path, "files")).join(F.broadcast(loads), "load", "left_semi")
            .groupBy(FILE).agg(F.max("load").alias("load")))


def _current(spark: SparkSession, path: str, outcome: str) -> DataFrame:
    return _rows(spark, path).where(F.col("outcome") == outcome).join(
        loaded_files(spark, path), [FILE, "load"], "left_semi")


def loaded_records(spark: SparkSession, path: str) -> DataFrame:
    """The clean records of all files, as (source_file, line_id, record fields)."""
    return _current(spark, path, "records").drop(LINE, "load", "outcome")


def rejected_lines(spark: SparkSession, path: str) -> DataFrame:
    """The malformed lines of all files, unchanged, as (source_file, line_id, line)."""
    return _current(spark, path, "rejected").select(FILE, LINE_ID, LINE)
