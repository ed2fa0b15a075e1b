"""Jobs over the chat channel table ``channels`` (channel_name, city, country, created).

``created`` is text in 'yyyy MMM dd' form; ages are calendar days to an as-of
date that is a parameter of the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcraft.functions.dates import age_in_days, date_from_us_text, parse_year_month_day
from rowcraft.sources.tables import load_table

CHANNEL_COLUMNS = ["channel_name", "city", "country", "created"]

# As-of date of the channel ages, as MM/dd/yyyy text.
DEFAULT_AS_OF = "04/19/2022"

# Full case mapping: the sharp s becomes two letters, as Unicode upper-casing requires.
CHANNEL_CITIES_UPPER_SQL = "SELECT upper(replace(city, 'ß', 'SS')) AS city FROM channels"

_PARSED_CREATED = """
CASE WHEN regexp_full_match(created, '[0-9]{4} [A-Za-z]{3} [0-9]{2}')
     THEN CAST(try_strptime(substr(created, 1, 5) || upper(substr(created, 6, 1))
                            || lower(substr(created, 7, 2)) || substr(created, 9), '%Y %b %d') AS DATE)
END"""

CHANNEL_AGES_SQL = f"""
SELECT channel_name, city, country, created, DATE '2022-04-19' AS today,
       {_PARSED_CREATED} AS actual_date,
       CAST(date_diff('day', {_PARSED_CREATED}, DATE '2022-04-19') AS INTEGER) AS channel_age
FROM channels
"""

CHANNEL_RECORDS_WITH_AGE_SQL = f"""
WITH ages AS (
  SELECT channel_name,
         CAST(CAST(date_diff('day', {_PARSED_CREATED}, DATE '2022-04-19') AS INTEGER) AS VARCHAR) AS age
  FROM channels)
SELECT {{'channel_name': c.channel_name, 'city': c.city, 'country': c.country, 'created': c.created}} AS _1,
       {{'channel_name': a.channel_name, 'age': a.age}} AS _2
FROM channels c JOIN ages a ON c.channel_name = a.channel_name
"""


def _channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "channels")


def cities_upper(channels: DataFrame) -> DataFrame:
    """City upper-cased by full Unicode case mapping ('ß' becomes 'SS')."""
    return channels.select(F.upper(F.col("city")).alias("city"))


def channel_cities_upper_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-cased city of every row of ``channels``."""
    return cities_upper(_channels(spark, data_dir))


def channel_ages(channels: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every channel row with the as-of date, its parsed creation date and its age in days."""
    today = date_from_us_text(as_of)
    actual = parse_year_month_day(F.col("created"))
    return channels.select(
        *[F.col(c) for c in CHANNEL_COLUMNS],
        today.alias("today"),
        actual.alias("actual_date"),
        age_in_days(today, actual).alias("channel_age"),
    )


def channel_ages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation date and age in days of every row of ``channels``."""
    return channel_ages(_channels(spark, data_dir))


def records_with_age(channels: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each channel row paired with the age records of every row of the same name.

    Ages are channel ages written as decimal text (null when the date does not
    parse). Both sides come from one scan; the pairing is an equi-join on the
    name, so a name on k rows gives k * k pairs.
    """
    rows = channels.select(F.col("channel_name").alias("_k1"),
                           F.struct(*[F.col(c) for c in CHANNEL_COLUMNS]).alias("_1"))
    aged = channel_ages(channels, as_of).select(
        F.col("channel_name").alias("_k2"),
        F.struct(F.col("channel_name"), F.col("channel_age").cast("string").alias("age")).alias("_2"))
    return rows.join(aged, rows["_k1"] == aged["_k2"], "inner").select("_1", "_2")


def channel_records_with_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ``channels`` row paired with the age records of its name."""
    return records_with_age(_channels(spark, data_dir))
