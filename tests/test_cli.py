import os

from rowcraft import cli


def test_run_writes_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "totals")
    expected = cli.jobs()["order_grand_totals"](spark, sf0001).collect()
    cli.jobs()["order_grand_totals"](spark, sf0001).write.mode("overwrite").parquet(out)
    assert spark.read.parquet(out).collect() == expected
    assert os.path.isdir(out)
