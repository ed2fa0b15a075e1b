"""Days that close in a stream of made-up order lines."""

import datetime

from rowcraft.streaming import order_totals


def line(ordered, loaded, quantity=1):
    return (1, 1, "x", quantity, 2.5, datetime.datetime.fromisoformat(ordered), datetime.datetime.fromisoformat(loaded))


def closed_days(spark, folder, batches):
    """Closed days after the given batches arrived one after the other, each with a restart."""
    for rows in batches:
        (spark.createDataFrame(rows, order_totals.ORDER_LINE_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{folder}/landing"))
        lines = order_totals.order_line_stream(spark, f"{folder}/landing")
        order_totals.start_daily_revenue(lines, f"{folder}/table", f"{folder}/checkpoint").awaitTermination()
    return sorted(tuple(r) for r in order_totals.read_daily_revenue(spark, f"{folder}/table").collect())


def test_a_line_that_comes_too_late_still_closes_days(spark, tmp_path):
    first, late = line("2024-01-01 10:00", "2024-01-01 10:01"), line("2024-02-10 10:00", "2024-03-20 10:00", 9)
    day = (datetime.date(2024, 1, 1), 2.5, 1)
    assert closed_days(spark, tmp_path / "a", [[first, late]]) == [day]
    assert closed_days(spark, tmp_path / "b", [[first], [late]]) == [day]
    # The late line's own day has no counted line when it closes.
    last = line("2024-05-01 10:00", "2024-05-01 10:01")
    assert closed_days(spark, tmp_path / "c", [[first], [late, last]]) == [day]
