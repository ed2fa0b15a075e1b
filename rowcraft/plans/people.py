"""Jobs over the customer survey table ``people``.

Columns: person_id, name, surname, age, occupation, customer_rating (may be
NaN), birthday and date_of_birth (free-form text). They show filters with
record-style null semantics, null filling, the coalesce family, schema binding
and sorts with explicit null placement.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from rowcraft.functions.dates import parse_birth_date
from rowcraft.operators import filters, nulls, ordering, schema, user_functions
from rowcraft.sources.tables import load_table

PEOPLE_COLUMNS = ["person_id", "name", "surname", "age", "occupation", "customer_rating",
                  "birthday", "date_of_birth"]

# The survey record: person_id is required, every other field optional.
SURVEY_RECORD = StructType([
    StructField("person_id", LongType(), nullable=False),
    StructField("name", StringType()),
    StructField("surname", StringType()),
    StructField("age", IntegerType()),
    StructField("occupation", StringType()),
    StructField("customer_rating", DoubleType()),
])

NAMES_NOT_BOB_SQL = "SELECT name FROM people WHERE name IS DISTINCT FROM 'Bob'"

PEOPLE_CONFORM_SQL = "SELECT person_id, name, surname, age, occupation, customer_rating FROM people"

PEOPLE_RATING_ABOVE_DEFAULT_SQL = """
SELECT * FROM people
WHERE CASE WHEN isnan(customer_rating) THEN false ELSE coalesce(customer_rating, 0.0) > 4.0 END
"""

PEOPLE_MISSING_BIRTHDAY_SQL = "SELECT * FROM people WHERE birthday IS NULL"

_TIE_BREAK = ("person_id ASC NULLS FIRST, name ASC NULLS FIRST, surname ASC NULLS FIRST, "
              "age ASC NULLS FIRST, occupation ASC NULLS FIRST, customer_rating ASC NULLS FIRST, "
              "birthday ASC NULLS FIRST")

PEOPLE_BY_BIRTH_DESC_NULLS_FIRST_SQL = (
    f"SELECT * FROM people ORDER BY date_of_birth DESC NULLS FIRST, {_TIE_BREAK}")

PEOPLE_BY_BIRTH_DESC_NULLS_LAST_SQL = (
    f"SELECT * FROM people ORDER BY date_of_birth DESC NULLS LAST, {_TIE_BREAK}")

PEOPLE_COMPLETE_ROWS_SQL = """
SELECT * FROM people
WHERE person_id IS NOT NULL AND name IS NOT NULL AND surname IS NOT NULL AND age IS NOT NULL
  AND occupation IS NOT NULL AND customer_rating IS NOT NULL AND NOT isnan(customer_rating)
  AND birthday IS NOT NULL AND date_of_birth IS NOT NULL
"""

PEOPLE_FILL_NULLS_SQL = """
SELECT person_id, name, surname, age, occupation, customer_rating,
       coalesce(birthday, 'n/a') AS birthday, coalesce(date_of_birth, 'n/a') AS date_of_birth
FROM people
"""

PEOPLE_FILL_BY_COLUMN_SQL = """
SELECT person_id, name, surname, CAST(coalesce(age, 0) AS INTEGER) AS age, occupation,
       CASE WHEN customer_rating IS NULL OR isnan(customer_rating) THEN 0.0
            ELSE customer_rating END AS customer_rating,
       coalesce(birthday, 'n/a') AS birthday, coalesce(date_of_birth, 'Unknown') AS date_of_birth
FROM people
"""

PEOPLE_NULL_FUNCTIONS_SQL = """
SELECT name, birthday, date_of_birth,
       coalesce(birthday, date_of_birth) AS first_date,
       coalesce(birthday, date_of_birth, 'n/a') AS first_date_or_na,
       coalesce(birthday, date_of_birth) AS "ifnull",
       coalesce(birthday, date_of_birth) AS nvl,
       CASE WHEN birthday IS NOT NULL THEN date_of_birth ELSE 'Unknown' END AS nvl2
FROM people
"""


def _people(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "people")


def names_not(people: DataFrame, excluded: str = "Bob") -> DataFrame:
    """Names other than ``excluded`` (exact comparison), missing names kept."""
    return people.where(filters.not_equal_keep_nulls("name", excluded)).select("name")


def names_not_bob_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey names other than 'Bob', missing names kept."""
    return names_not(_people(spark, data_dir), "Bob")


def people_conform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey table bound to its declared record type."""
    return schema.conform(_people(spark, data_dir), SURVEY_RECORD)


def rating_above_default(people: DataFrame, default: float = 0.0, threshold: float = 4.0) -> DataFrame:
    """Rows whose rating, or ``default`` when missing, is above ``threshold`` (never NaN)."""
    return people.where(filters.above_with_default("customer_rating", default, threshold))


def people_rating_above_default_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey rows whose rating (0.0 when missing) is above 4.0."""
    return rating_above_default(_people(spark, data_dir), 0.0, 4.0)


def people_missing_birthday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey rows without a birthday."""
    return _people(spark, data_dir).where(filters.is_null("birthday"))


def by_birth_desc(people: DataFrame, nulls_first: bool) -> DataFrame:
    """All rows by date_of_birth text descending; equal texts in a fixed order of the other columns.

    The global sort range-partitions on the whole key. A large run of equal
    values (missing dates are a large share) is split over tasks by the other
    columns instead of landing in one range partition, and the order of equal
    dates is the same on every run.
    """
    ties = [c for c in PEOPLE_COLUMNS if c != "date_of_birth"]
    return ordering.sort_desc(people, "date_of_birth", nulls_first, ties)


def people_by_birth_desc_nulls_first_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey rows by date_of_birth text descending, missing first."""
    return by_birth_desc(_people(spark, data_dir), nulls_first=True)


def people_by_birth_desc_nulls_last_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey rows by date_of_birth text descending, missing last."""
    return by_birth_desc(_people(spark, data_dir), nulls_first=False)


def people_complete_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey rows without a missing value (null or NaN) in any column."""
    return nulls.drop_incomplete_rows(_people(spark, data_dir))


def people_fill_nulls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey rows with missing birthday and date_of_birth texts set to 'n/a'."""
    return nulls.fill_nulls(_people(spark, data_dir), "n/a", ["birthday", "date_of_birth", "age"])


# Per-column fill values of the survey table.
SURVEY_FILL_VALUES = {"birthday": "n/a", "date_of_birth": "Unknown", "age": 0, "customer_rating": 0.0}


def people_fill_by_column_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey rows with missing values filled per column."""
    return nulls.fill_nulls_by_column(_people(spark, data_dir), SURVEY_FILL_VALUES)


def null_functions(people: DataFrame) -> DataFrame:
    """First present date text per row with coalesce, a default, ifnull, nvl and nvl2."""
    b, d = F.col("birthday"), F.col("date_of_birth")
    return people.select(
        "name", "birthday", "date_of_birth",
        nulls.first_present(b, d).alias("first_date"),
        nulls.first_present_or("n/a", b, d).alias("first_date_or_na"),
        F.ifnull(b, d).alias("ifnull"),
        F.nvl(b, d).alias("nvl"),
        F.nvl2(b, d, F.lit("Unknown")).alias("nvl2"),
    )


def people_null_functions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First present date text per survey row, by the coalesce family."""
    return null_functions(_people(spark, data_dir))



def rating_predicate(rows: pa.StructArray, default: float = 0.0, threshold: float = 4.0) -> pa.Array:
    """Caller-style row predicate: rating (default when missing) above threshold; NaN never passes.

    Works on a batch of rows as Arrow data, where a missing rating stays null
    and is distinguishable from NaN.
    """
    rating = rows.field("customer_rating")
    filled = pc.fill_null(rating, default)
    return pc.and_(pc.greater(filled, threshold), pc.invert(pc.is_nan(filled)))


def rating_filter_user_function_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating filter run as a caller's Arrow predicate."""
    return user_functions.filter_rows(_people(spark, data_dir), rating_predicate, ["customer_rating"])


_BIRTH_SQL = """COALESCE(
    CASE WHEN regexp_full_match(trim({c}), '[A-Za-z]{{3}} [0-9]{{1,2}} [0-9]{{4}}') THEN try_strptime(trim({c}), '%b %d %Y') END,
    CASE WHEN regexp_full_match(trim({c}), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime(trim({c}), '%d/%m/%Y') END,
    CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(trim({c}), '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(trim({c}), '[0-9]{{1,2}}[.][0-9]{{1,2}}[.][0-9]{{4}}')
         THEN try_strptime(trim({c}), '%d.%m.%Y') END)"""

# One record per person: every field's smallest value, and the date of birth from either text.
PEOPLE_MERGED_SQL = f"""
WITH merged AS (
  SELECT person_id, min(name) AS name, min(surname) AS surname, min(age) AS age, min(occupation) AS occupation,
         min(customer_rating) FILTER (NOT isnan(customer_rating)) AS customer_rating,
         min(birthday) AS birthday, min(date_of_birth) AS date_of_birth
  FROM people GROUP BY person_id)
SELECT person_id, name, surname, age, occupation, customer_rating,
       CAST(COALESCE({_BIRTH_SQL.format(c='birthday')}, {_BIRTH_SQL.format(c='date_of_birth')}) AS DATE) AS birth_date
FROM merged
"""


def merged_people(people: DataFrame) -> DataFrame:
    """One record per person from repeated, partly filled ones.

    Each field takes its smallest value that is not missing, so the result
    does not depend on the order of rows. The birth date comes from the merged
    ``birthday``, or from ``date_of_birth`` where that names no date.
    """
    texts = ["name", "surname", "age", "occupation"]
    rating = F.col("customer_rating")
    merged = people.groupBy("person_id").agg(
        *[F.min(c).alias(c) for c in texts],
        F.min(F.when(~F.isnan(rating), rating)).alias("customer_rating"),
        F.min("birthday").alias("birthday"), F.min("date_of_birth").alias("date_of_birth"))
    born = F.coalesce(parse_birth_date(F.col("birthday")), parse_birth_date(F.col("date_of_birth")))
    return merged.select("person_id", *texts, "customer_rating", born.alias("birth_date"))


def people_merged_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One merged record per person of ``people``."""
    return merged_people(load_table(spark, data_dir, "people"))
