"""Jobs over hourly bike-rental CSV files delivered as the line table ``bike_feed``.

Each source file starts with a header; records are typed by position under a
declared schema, and a malformed record (wrong field count, or a non-empty
field that does not parse as its type) is dropped. All later jobs start from
these clean records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StringType, StructField, StructType

from rowcraft.functions.labels import two_label_flag
from rowcraft.operators import ordering
from rowcraft.operators.aggregates import count_distinct_with_null, sum_by_key
from rowcraft.sources.csv_lines import parse_csv_lines
from rowcraft.sources.tables import load_table

# Declared record of a rental file, in file column order.
BIKE_SCHEMA = StructType([
    StructField("Date", StringType()),
    StructField("Hour", IntegerType()),
    StructField("STATION", StringType()),
    StructField("RENTED_BIKE_COUNT", IntegerType()),
    StructField("TEMPERATURE", DoubleType()),
    StructField("HUMIDITY", IntegerType()),
    StructField("WIND_SPEED", DoubleType()),
    StructField("SEASONS", StringType()),
    StructField("HOLIDAY", StringType()),
    StructField("FUNCTIONING_DAY", StringType()),
])
BIKE_HEADER = [f.name for f in BIKE_SCHEMA.fields]

# The two holiday labels of the rental files: not a holiday, and a holiday.
NO_HOLIDAY_LABEL = "No Holiday"
HOLIDAY_LABEL = "Holiday"

_INT = "regexp_full_match({f}, '[+-]?[0-9]+') AND TRY_CAST({f} AS INTEGER) IS NOT NULL"
_DBL = ("regexp_full_match({f}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        "AND TRY_CAST({f} AS DOUBLE) IS NOT NULL")

# Clean rental records: ten fields, every non-empty number field readable.
BIKE_RECORDS_CLEAN_SQL = f"""
WITH lines AS (
  SELECT regexp_replace(line, '^\\x{{FEFF}}|\\r$', '', 'g') AS t FROM bike_feed),
fields AS (
  SELECT string_split(t, ',') AS p FROM lines
  WHERE NOT regexp_full_match(t, '\\s*') AND t <> '{",".join(BIKE_HEADER)}')
SELECT nullif(p[1], '') AS "Date", CAST(nullif(p[2], '') AS INTEGER) AS "Hour",
       nullif(p[3], '') AS "STATION", CAST(nullif(p[4], '') AS INTEGER) AS "RENTED_BIKE_COUNT",
       CAST(nullif(p[5], '') AS DOUBLE) AS "TEMPERATURE", CAST(nullif(p[6], '') AS INTEGER) AS "HUMIDITY",
       CAST(nullif(p[7], '') AS DOUBLE) AS "WIND_SPEED", nullif(p[8], '') AS "SEASONS",
       nullif(p[9], '') AS "HOLIDAY", nullif(p[10], '') AS "FUNCTIONING_DAY"
FROM fields
WHERE len(p) = 10
  AND (p[2] = '' OR ({_INT.format(f="p[2]")}))
  AND (p[4] = '' OR ({_INT.format(f="p[4]")}))
  AND (p[5] = '' OR ({_DBL.format(f="p[5]")}))
  AND (p[6] = '' OR ({_INT.format(f="p[6]")}))
  AND (p[7] = '' OR ({_DBL.format(f="p[7]")}))
"""

BIKE_FEED_PROFILE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS records,
       CAST(count(DISTINCT "HOLIDAY") + max(CASE WHEN "HOLIDAY" IS NULL THEN 1 ELSE 0 END) AS BIGINT)
           AS holiday_values
FROM ({BIKE_RECORDS_CLEAN_SQL})
"""

BIKE_DAILY_TOTALS_SQL = f"""
SELECT "Date", CAST(sum("RENTED_BIKE_COUNT") AS BIGINT) AS bikes_total
FROM ({BIKE_RECORDS_CLEAN_SQL})
GROUP BY "Date" ORDER BY "Date" ASC NULLS FIRST
"""

BIKE_FIRST_DAYS_SQL = f"SELECT * FROM ({BIKE_DAILY_TOTALS_SQL}) LIMIT 3"

_FLAG_SQL = ("CASE WHEN \"HOLIDAY\" = 'No Holiday' THEN false "
             "WHEN \"HOLIDAY\" = 'Holiday' THEN true END")

BIKE_HOLIDAY_FLAGS_SQL = f"""
SELECT "Date", "Hour", "STATION", "HOLIDAY", {_FLAG_SQL} AS is_holiday
FROM ({BIKE_RECORDS_CLEAN_SQL})
"""

BIKE_COLUMN_SHAPING_SQL = f"""
SELECT "STATION", "RENTED_BIKE_COUNT", "TEMPERATURE" AS "Temp", "HUMIDITY", "WIND_SPEED",
       "SEASONS", "HOLIDAY", "FUNCTIONING_DAY"
FROM ({BIKE_RECORDS_CLEAN_SQL})
"""

BIKE_HOLIDAY_DAILY_TOTALS_SQL = f"""
SELECT "Date", {_FLAG_SQL} AS is_holiday, CAST(count(*) AS BIGINT) AS records,
       CAST(sum("RENTED_BIKE_COUNT") AS BIGINT) AS bikes_total
FROM ({BIKE_RECORDS_CLEAN_SQL})
GROUP BY 1, 2
"""


def clean_records(feed: DataFrame) -> DataFrame:
    """Typed rental records; blank lines, headers and malformed records give no row."""
    return parse_csv_lines(feed, BIKE_SCHEMA, header=BIKE_HEADER, mode="drop_malformed")


def bike_records_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rental records of ``bike_feed`` with malformed records dropped."""
    return clean_records(load_table(spark, data_dir, "bike_feed"))


def feed_profile(records: DataFrame) -> DataFrame:
    """Number of records and of distinct HOLIDAY values (exact text; null counts once)."""
    return records.agg(F.count(F.lit(1)).alias("records"),
                       count_distinct_with_null(records, "HOLIDAY").alias("holiday_values"))


def bike_feed_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of clean rental records and of their distinct HOLIDAY values."""
    return feed_profile(bike_records_clean_job(spark, data_dir))


def daily_totals(records: DataFrame) -> DataFrame:
    """Bikes rented per Date text, in ascending text order with a null Date first."""
    totals = sum_by_key(records, ["Date"], "RENTED_BIKE_COUNT", "bikes_total")
    return ordering.sort_asc(totals, ["Date"])


def bike_daily_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes rented per Date text of ``bike_feed``, in Date text order."""
    return daily_totals(bike_records_clean_job(spark, data_dir))


def first_days(records: DataFrame, k: int = 3) -> DataFrame:
    """The first ``k`` days of the daily totals (a top-k: each partition keeps k rows)."""
    totals = sum_by_key(records, ["Date"], "RENTED_BIKE_COUNT", "bikes_total")
    return ordering.top_k(totals, [F.col("Date").asc_nulls_first()], k)


def bike_first_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first three days of the daily rental totals."""
    return first_days(bike_records_clean_job(spark, data_dir), 3)


def holiday_flag() -> F.Column:
    """The HOLIDAY label as a flag: false for no holiday, true for a holiday, else null."""
    return two_label_flag(F.col("HOLIDAY"), NO_HOLIDAY_LABEL, HOLIDAY_LABEL)


def holiday_flags(records: DataFrame) -> DataFrame:
    """Date, Hour, STATION and HOLIDAY of each record with its holiday flag."""
    return records.select("Date", "Hour", "STATION", "HOLIDAY", holiday_flag().alias("is_holiday"))


def bike_holiday_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday flag of every clean rental record of ``bike_feed``."""
    return holiday_flags(bike_records_clean_job(spark, data_dir))


def column_shaping(records: DataFrame) -> DataFrame:
    """TEMPERATURE renamed Temp, Date and Hour dropped; missing names change nothing."""
    return records.withColumnRenamed("TEMPERATURE", "Temp").drop("Date", "Hour")


def bike_column_shaping_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rental records with TEMPERATURE renamed Temp and Date and Hour dropped."""
    return column_shaping(bike_records_clean_job(spark, data_dir))


def holiday_daily_totals(records: DataFrame) -> DataFrame:
    """Records and bikes per (Date, is_holiday); nulls are values of their own."""
    return (records.withColumn("is_holiday", holiday_flag())
            .groupBy("Date", "is_holiday")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum(F.col("RENTED_BIKE_COUNT").cast("bigint")).alias("bikes_total")))


def bike_holiday_daily_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and bikes per Date and holiday flag of ``bike_feed``."""
    return holiday_daily_totals(bike_records_clean_job(spark, data_dir))


# Holiday labels as a two-row lookup table: label text and its flag.
HOLIDAY_LABELS = [(NO_HOLIDAY_LABEL, False), (HOLIDAY_LABEL, True)]
HOLIDAY_LABEL_SCHEMA = StructType([StructField("HOLIDAY", StringType(), False),
                                   StructField("is_holiday", BooleanType(), False)])

BIKE_HOLIDAY_LOOKUP_SQL = f"""
SELECT r."Date", r."Hour", r."STATION", r."HOLIDAY", l.is_holiday
FROM ({BIKE_RECORDS_CLEAN_SQL}) r
LEFT JOIN (VALUES ('No Holiday', false), ('Holiday', true)) AS l("HOLIDAY", is_holiday)
  ON r."HOLIDAY" = l."HOLIDAY"
"""

BIKE_COLUMN_REFS_SQL = f"""
SELECT "Date" AS day_text, "Hour" AS hour, "STATION" AS station, "STATION" AS station_again,
       "RENTED_BIKE_COUNT" AS bikes, "TEMPERATURE" AS temperature,
       "STATION" || '@' || CAST("Hour" AS VARCHAR) AS station_hour,
       CAST("RENTED_BIKE_COUNT" AS BIGINT) * 2 AS bikes_doubled
FROM ({BIKE_RECORDS_CLEAN_SQL})
"""


def holiday_lookup(records: DataFrame) -> DataFrame:
    """Holiday flags from a lookup table of labels instead of a CASE expression.

    The lookup is built from literal rows under a declared schema; it has a
    fixed two rows, so broadcasting it is bounded and the records are not
    shuffled. Labels outside the table get a null flag.
    """
    spark = records.sparkSession
    labels = spark.createDataFrame(HOLIDAY_LABELS, HOLIDAY_LABEL_SCHEMA)
    return (records.join(F.broadcast(labels), "HOLIDAY", "left")
            .select("Date", "Hour", "STATION", "HOLIDAY", "is_holiday"))


def bike_holiday_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday flags of ``bike_feed`` records from the literal label table."""
    return holiday_lookup(bike_records_clean_job(spark, data_dir))


def column_refs(records: DataFrame) -> DataFrame:
    """The same columns named through each way of referring to a column.

    DataFrame item access, ``col``, ``column`` and SQL expression text all
    resolve to the same column; a column may be selected twice under two
    names. A SQL expression string (``selectExpr``) adds a doubled count, and
    text is joined with a number for a station-hour code.
    """
    projected = records.select(
        records["Date"].alias("day_text"),
        F.col("Hour").alias("hour"),
        F.column("STATION").alias("station"),
        F.expr("STATION").alias("station_again"),
        records.RENTED_BIKE_COUNT.alias("bikes"),
        F.col("TEMPERATURE").alias("temperature"),
        F.concat(F.col("STATION"), F.lit("@"), F.col("Hour").cast("string")).alias("station_hour"),
    )
    return projected.selectExpr("*", "CAST(bikes AS BIGINT) * 2 AS bikes_doubled")


def bike_column_refs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rental records projected through each column-reference spelling."""
    return column_refs(bike_records_clean_job(spark, data_dir))
