import datetime
import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from rowcraft.functions.numbers import round_half_up
from rowcraft.operators import aggregates, filters, nulls, schema
from rowcraft.plans import channels, people

PEOPLE_SCHEMA = ("person_id bigint, name string, surname string, age int, occupation string, "
                 "customer_rating double, birthday string, date_of_birth string")


def people_rows(spark):
    # made-up survey rows covering every null combination used by the jobs
    return spark.createDataFrame([
        (1, "Bob", "A", 30, "x", 4.5, "May 20 1938", "1938-05-20"),
        (2, "bob", None, None, "y", None, None, " 20/05/1938"),
        (3, None, "C", 41, None, float("nan"), "Jan 1 1990", None),
        (4, " Bob", "D", 22, "z", 3.9, None, None),
        (5, "Eve", "E", 50, "w", 4.0, "", "1970-01-01"),
    ], PEOPLE_SCHEMA)


def test_not_equal_keeps_nulls_and_is_exact(spark):
    got = sorted((r.name for r in people.names_not(people_rows(spark), "Bob").collect()), key=str)
    assert got == sorted([" Bob", "Eve", "bob", None], key=str)


def test_rating_above_default_nan_and_null(spark):
    df = people_rows(spark)
    assert sorted(r.person_id for r in people.rating_above_default(df, 0.0, 4.0).collect()) == [1]
    # a default above the threshold lets missing ratings through, never NaN
    assert sorted(r.person_id for r in people.rating_above_default(df, 5.0, 4.0).collect()) == [1, 2]


def test_drop_incomplete_rows_counts_nan_as_missing(spark):
    assert [r.person_id for r in nulls.drop_incomplete_rows(people_rows(spark)).collect()] == [1, 5]


def test_fill_nulls_skips_other_types_and_fills_nan(spark):
    filled = {r.person_id: r for r in nulls.fill_nulls(people_rows(spark), "n/a",
                                                       ["birthday", "date_of_birth", "age"]).collect()}
    assert filled[2].birthday == "n/a" and filled[2].age is None and filled[5].birthday == ""
    by_col = {r.person_id: r for r in nulls.fill_nulls_by_column(people_rows(spark), people.SURVEY_FILL_VALUES).collect()}
    assert by_col[3].customer_rating == 0.0 and by_col[2].age == 0 and by_col[3].date_of_birth == "Unknown"


def test_null_functions(spark):
    rows = {r.name: r for r in people.null_functions(people_rows(spark)).collect() if r.name}
    assert rows["Bob"].nvl2 == "1938-05-20" and rows["bob"].nvl2 == "Unknown"
    assert rows[" Bob"].first_date is None and rows[" Bob"].first_date_or_na == "n/a"
    assert rows["bob"].ifnull == " 20/05/1938" == rows["bob"].nvl
    assert rows["Eve"].first_date == ""


def test_sort_desc_nulls_first_and_last(spark):
    first = [r.date_of_birth for r in people.by_birth_desc(people_rows(spark), nulls_first=True).collect()]
    assert first == [None, None, "1970-01-01", "1938-05-20", " 20/05/1938"]
    last = [r.date_of_birth for r in people.by_birth_desc(people_rows(spark), nulls_first=False).collect()]
    assert last == ["1970-01-01", "1938-05-20", " 20/05/1938", None, None]


def test_count_distinct_with_null(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("A",)], "h string")
    assert df.agg(aggregates.count_distinct_with_null(df, "h")).first()[0] == 3


def test_round_half_up(spark):
    df = spark.createDataFrame([("2.5",), ("-2.5",), ("2.49",), ("-0.5",), ("0",)], "x string")
    got = [r[0] for r in df.select(round_half_up(F.col("x").cast("decimal(10,2)"))).collect()]
    assert [int(v) for v in got] == [3, -2, 2, 0, 0]


SURVEY = StructType([StructField("person_id", LongType(), False), StructField("name", StringType()),
                     StructField("age", IntegerType()), StructField("customer_rating", DoubleType())])


def test_conform_binds_by_name_and_widens(spark):
    df = spark.createDataFrame([(3.5, 7, "x", 1, "extra")],
                               "customer_rating double, age int, name string, person_id int, other string")
    bound = schema.conform(df, SURVEY)
    assert bound.columns == ["person_id", "name", "age", "customer_rating"]
    assert bound.schema["person_id"].dataType == LongType()
    assert bound.first().asDict() == {"person_id": 1, "name": "x", "age": 7, "customer_rating": 3.5}


def test_conform_rejects_missing_narrowing_and_required_null(spark):
    with pytest.raises(schema.SchemaMismatch):
        schema.conform(spark.createDataFrame([(1, "x", 3.0)], "person_id bigint, name string, customer_rating double"), SURVEY)
    with pytest.raises(schema.SchemaMismatch):
        schema.conform(spark.createDataFrame([(1, "x", 3.7, 1.0)],
                                             "person_id bigint, name string, age double, customer_rating double"), SURVEY)
    nulled = schema.conform(spark.createDataFrame([(None, "x", 3, 1.0)],
                                                  "person_id bigint, name string, age int, customer_rating double"), SURVEY)
    with pytest.raises(Exception):
        nulled.select("name").collect()


def test_conform_keeps_nan(spark):
    df = spark.createDataFrame([(1, "x", 3, float("nan"))], "person_id bigint, name string, age int, customer_rating double")
    assert math.isnan(schema.conform(df, SURVEY).first().customer_rating)


def test_channel_ages_strict_dates(spark):
    rows = spark.createDataFrame([
        Row(channel_name="a", city="x", country="c", created="2020 Feb 29"),
        Row(channel_name="b", city="x", country="c", created="2020 Feb 30"),
        Row(channel_name="c", city="x", country="c", created="2020 Feb 3"),
        Row(channel_name="d", city="x", country="c", created="2020 February 03"),
        Row(channel_name="e", city="x", country="c", created="2019 DEC 31"),
        Row(channel_name="f", city="x", country="c", created="2024 jan 01"),
        Row(channel_name="g", city="x", country="c", created=None),
    ])
    got = {r.channel_name: (r.actual_date, r.channel_age, r.today) for r in channels.channel_ages(rows).collect()}
    today = datetime.date(2022, 4, 19)
    assert got["a"] == (datetime.date(2020, 2, 29), (today - datetime.date(2020, 2, 29)).days, today)
    assert got["b"][0] is None and got["c"][0] is None and got["d"][0] is None and got["g"][1] is None
    assert got["e"][1] == (today - datetime.date(2019, 12, 31)).days
    assert got["f"][1] < 0


def test_channel_ages_independent_of_session_time_zone(spark):
    rows = spark.createDataFrame([Row(channel_name="a", city="x", country="c", created="2021 Mar 14")])
    before = channels.channel_ages(rows).first().channel_age
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        assert channels.channel_ages(rows).first().channel_age == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_upper_full_case_mapping(spark):
    df = spark.createDataFrame([("Straße",), (" lyon",), (None,), ("Łódź",)], "city string")
    got = [r.city for r in channels.cities_upper(df).collect()]
    assert got == ["STRASSE", " LYON", None, "ŁÓDŹ"]


def test_filters_has_elements(spark):
    df = spark.createDataFrame([([1],), ([],), (None,), ([None],)], "a array<bigint>")
    assert df.where(filters.has_elements("a")).count() == 2


def test_fill_nulls_by_value_type(spark):
    df = spark.createDataFrame([(None, None, None)], "flag boolean, n int, t string")
    assert nulls.fill_nulls(df, True, ["flag", "n", "t"]).first().asDict() == {"flag": True, "n": None, "t": None}
    assert nulls.fill_nulls(df, 7, ["flag", "n", "t"]).first().asDict() == {"flag": None, "n": 7, "t": None}
