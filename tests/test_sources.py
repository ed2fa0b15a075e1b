import pytest
from pyspark.sql import functions as F

from rowcraft.plans import bikes
from rowcraft.sources.csv_lines import infer_types
from tests.oracle import rows_of_df

BIKE_HEADER_LINE = ",".join(bikes.BIKE_HEADER)


def feed(spark, lines, source="f1.csv"):
    return spark.createDataFrame([(i + 1, source, line) for i, line in enumerate(lines)],
                                 "line_id bigint, source_file string, line string")


def test_bike_records_drop_malformed(spark):
    # made-up rental lines, some deliberately damaged
    rows = feed(spark, [
        BIKE_HEADER_LINE,
        "01/02/2023,5,ST-1,100,-1.5,40,1.2,Winter,No Holiday,Yes",
        "",
        "01/02/2023,6,ST-1,,2.0,40,1.2,Winter,Holiday,Yes",         # empty count is null, kept
        "01/02/2023,7,ST-1,n/a,2.0,40,1.2,Winter,Holiday,Yes",      # text count: malformed
        "01/02/2023,8,ST-1,100,2.0,40,1.2",                         # short record
        "01/02/2023,9,ST-1,100,2.0,40,1.2,Winter,Holiday,Yes,",     # eleven fields
        BIKE_HEADER_LINE,
        "02/02/2023,1,ST-2,7,0.5,10,0.1,Winter,holiday,No",
    ])
    clean = bikes.clean_records(rows)
    got = rows_of_df(clean.select("Hour", "RENTED_BIKE_COUNT", "HOLIDAY"))
    assert sorted(got, key=lambda r: r[0]) == [(1, 7, "holiday"), (5, 100, "No Holiday"), (6, None, "Holiday")]
    # the same rows whichever columns a later step reads
    assert clean.count() == 3
    assert clean.select("STATION").count() == 3
    assert clean.select(F.lit(1)).count() == 3


def test_store_infer_types(spark):
    rows = spark.createDataFrame([("1", "2.5", "9000000000", "x", None), ("-3", "4", "1", "7", None)],
                                 "a string, b string, c string, d string, e string")
    inferred = infer_types(rows, ["a", "b", "c", "d", "e"])
    assert [f.dataType.simpleString() for f in inferred.fields] == ["int", "double", "bigint", "string", "string"]


# made-up listings: a good one, a quoted number, a cut-off line and an undeclared nested field
LISTINGS = [
    '{"res_id": 1, "average_cost_for_two": 500, "name": "A\\u00e9", "has_online_delivery": 1, '
    '"user_rating": {"aggregate_rating": "4.1", "rating_color": "x", "rating_text": "Good", "votes": "12"}}',
    '{"res_id": 2, "average_cost_for_two": "450", "name": "B", "user_rating": null}',
    '{"res_id": 3, "name": "C", "promo": {"code": "Z"}}',
    '{"res_id": 4, "name": "D", "average_cost',
    "",
]


def json_feed(spark):
    return spark.createDataFrame([(i, line) for i, line in enumerate(LISTINGS)], "line_id bigint, line string")
