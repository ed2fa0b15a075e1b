"""Loading, discovering and forecasting rental files; all lines are made up."""

import pytest
from pyspark.sql import functions as F

from rowcraft.plans import bike_forecast
from rowcraft.plans.bike_files import discover_files, load_rental_files
from rowcraft.plans.bikes import BIKE_HEADER
from rowcraft.sources.discovery import column_report, header_fields, undeclared_records
from rowcraft.sources.file_loads import loaded_records, rejected_lines
from rowcraft.sources.tables import read_table

HEADER = ",".join(BIKE_HEADER)


def feed(spark, files, first=1):
    rows = [(name, line) for name, lines in files.items() for line in lines]
    return spark.createDataFrame([(first + i, name, line) for i, (name, line) in enumerate(rows)],
                                 "line_id long, source_file string, line string")


def record(count, station="ST-1"):
    return f"01/02/2023,7,{station},{count},1.5,40,2.0,Winter,No Holiday,Yes"


def test_loading_a_file_again_replaces_its_rows_in_both_tables(spark, tmp_path):
    path = str(tmp_path / "rentals")
    files = {"a": [HEADER, record(5), record(5), "", "cut,short"], "b": [HEADER, record("n/a")], "c": [HEADER]}

    def tables():
        clean = [(r.source_file, r.RENTED_BIKE_COUNT) for r in loaded_records(spark, path).collect()]
        return sorted(clean), sorted((r.source_file, r.line) for r in rejected_lines(spark, path).collect())

    report = {r.source_file: tuple(r)[1:] for r in load_rental_files(feed(spark, files), path).select(
        "source_file", "lines", "headers", "blanks", "records", "malformed", "bikes_total").collect()}
    assert report == {"a": (5, 1, 1, 2, 1, 10), "b": (2, 1, 0, 0, 1, None), "c": (1, 1, 0, 0, 0, None)}
    first = ([("a", 5), ("a", 5)], [("a", "cut,short"), ("b", record("n/a"))])
    assert tables() == first
    load_rental_files(feed(spark, files), path)
    assert tables() == first
    # The corrected file arrives alone; the others stay.
    load_rental_files(feed(spark, {"b": [HEADER, record(3)]}), path)
    assert tables() == ([("a", 5), ("a", 5), ("b", 3)], [("a", "cut,short")])


def test_an_unfinished_load_is_not_seen(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "rentals")
    load_rental_files(feed(spark, {"a": [HEADER, record(5)]}), path)
    monkeypatch.setattr("pyspark.sql.DataFrameWriter.json", lambda *_: (_ for _ in ()).throw(OSError("lost")))
    with pytest.raises(OSError):
        load_rental_files(feed(spark, {"a": [HEADER, record(6)]}), path)
    assert [r.RENTED_BIKE_COUNT for r in loaded_records(spark, path).collect()] == [5]


def test_types_are_found_for_every_column(spark, tmp_path):
    files = {"a": ["id,big,part,text,none,id", "1,2147483648,.5,\"a,\"\"b\"\"\",n/a,x,surplus", "", "+2,3,1e3, 4,,y"],
             "b": ["another,header", "-3,n/a,7", "id,big,part,text,none,id", "-3,n/a,7"]}
    path = str(tmp_path / "found")
    report = [tuple(r) for r in discover_files(feed(spark, files), path).collect()]
    assert report == [(1, "id", "int", 4, 0), (2, "big", "bigint", 2, 2), (3, "part", "double", 4, 0),
                      (4, "text", "string", 2, 2), (5, "none", "string", 0, 4), (6, "id", "string", 2, 2)]
    table = read_table(spark, path)
    assert table.dtypes == [("id", "int"), ("big", "bigint"), ("part", "double"), ("text", "string"),
                            ("none", "string"), ("id_6", "string")]
    assert sorted(table.select("id", "part", "text").collect(), key=str) == sorted(
        [(1, 0.5, 'a,"b"'), (2, 1000.0, " 4"), (-3, 7.0, None), (-3, 7.0, None)], key=str)


def test_values_that_only_look_like_numbers_are_text(spark):
    for value in ("12d", "0x1p3", "NaN", " 1", "1 ", "1,"):
        lines = feed(spark, {"a": ["n", f'"{value}"', "1"]})
        assert column_report(undeclared_records(lines, ["n"]), ["n"]).first().column_type == "string"
    assert header_fields(feed(spark, {}).limit(0)) == []


def test_forecast_beats_the_mean_and_survives_reloading(spark, sf001, tmp_path):
    found = bike_forecast.bike_demand_forecast_job(spark, sf001)
    records = bike_forecast.bike_records_clean_job(spark, sf001).where("RENTED_BIKE_COUNT is not null")
    past = records.where(bike_forecast.rental_day() < F.lit("2023-10-01").cast("date"))
    mean = past.agg(F.avg("RENTED_BIKE_COUNT")).first()[0]
    count = F.col("RENTED_BIKE_COUNT")
    error, plain, missing = found.agg(F.avg(F.abs(F.col("predicted") - count)), F.avg(F.abs(F.lit(mean) - count)),
                                      F.count_if(F.isnan("predicted") | F.col("predicted").isNull())).first()
    assert error <= 0.85 * plain and missing == 0
    model = bike_forecast.learn_demand(past, str(tmp_path / "model"))
    new = records.limit(50).unionByName(records.limit(1).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in records.schema.fields]))
    before = [r.predicted for r in bike_forecast.forecast_demand(model, new).collect()]
    again = bike_forecast.load_demand_model(str(tmp_path / "model"))
    assert before == [r.predicted for r in bike_forecast.forecast_demand(again, new).collect()] and None not in before
