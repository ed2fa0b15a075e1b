"""Jobs that take whole rental files in: loading with a quarantine, and files without a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcraft.plans.bikes import BIKE_HEADER, BIKE_RECORDS_CLEAN_SQL, BIKE_SCHEMA
from rowcraft.sources.discovery import column_report, header_fields, typed_records, undeclared_records
from rowcraft.sources.file_loads import load_files, loaded_records
from rowcraft.sources.tables import load_table, replace_table, result_path

# What became of every line of each file.
BIKE_FEED_LOAD_SQL = f"""
WITH texts AS (SELECT source_file, regexp_replace(line, '^\\x{{FEFF}}|\\r$', '', 'g') AS t FROM bike_feed),
sizes AS (
  SELECT source_file, count(*) AS lines, count(*) FILTER (t = '{",".join(BIKE_HEADER)}') AS headers,
         count(*) FILTER (regexp_full_match(t, '\\s*')) AS blanks
  FROM texts GROUP BY 1),
clean AS (
  SELECT source_file, count(*) AS records, sum("RENTED_BIKE_COUNT") AS bikes_total
  FROM ({BIKE_RECORDS_CLEAN_SQL.replace('AS t FROM bike_feed', 'AS t, source_file FROM bike_feed')
         .replace("AS p FROM lines", "AS p, source_file FROM lines")
         .replace('AS "FUNCTIONING_DAY"', 'AS "FUNCTIONING_DAY", source_file')}) GROUP BY 1)
SELECT source_file, CAST(lines AS BIGINT) AS lines, CAST(headers AS BIGINT) AS headers,
       CAST(blanks AS BIGINT) AS blanks, CAST(coalesce(records, 0) AS BIGINT) AS records,
       CAST(lines - headers - blanks - coalesce(records, 0) AS BIGINT) AS malformed,
       CAST(bikes_total AS BIGINT) AS bikes_total
FROM sizes LEFT JOIN clean USING (source_file)
"""


def load_rental_files(lines: DataFrame, path: str) -> DataFrame:
    """Load rental files into the tables under ``path`` and report what became of every line.

    ``bikes_total`` sums the counts of a file's clean records, null without any.
    """
    report = load_files(lines, path, BIKE_SCHEMA, BIKE_HEADER)
    totals = loaded_records(lines.sparkSession, path).groupBy("source_file").agg(
        F.sum(F.col("RENTED_BIKE_COUNT").cast("long")).alias("bikes_total"))
    return report.join(totals, "source_file", "left")


def bike_feed_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``bike_feed`` into a clean table and a quarantine table; one report row per file."""
    return load_rental_files(load_table(spark, data_dir, "bike_feed"), result_path(spark, "bike_files", data_dir))


def discover_files(lines: DataFrame, path: str, null_value: str = "n/a") -> DataFrame:
    """Find names and types of delimited files, write their records as a table and report its columns."""
    names = header_fields(lines)
    records = undeclared_records(lines, names, null_value)
    report = column_report(records, names).collect()
    if names:
        replace_table(typed_records(records, report), path)
    return lines.sparkSession.createDataFrame(
        report, "position int, column_name string, column_type string, filled long, missing long")


def bike_feed_discover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of ``bike_feed`` as found in the files themselves."""
    return discover_files(load_table(spark, data_dir, "bike_feed"), result_path(spark, "bike_discovered", data_dir))
