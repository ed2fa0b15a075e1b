"""Edge cases: empty inputs, a single partition, bad arguments."""

import pytest

from rowcraft.operators import partitions
from tests.oracle import rows_of_df

LINES = "order_id bigint, customer_id bigint, product string, quantity int, price_each double"


def test_single_partition_profile_and_bad_count(spark):
    df = spark.createDataFrame([(i,) for i in range(5)], "x int")
    assert rows_of_df(partitions.partition_profile(spark, df, 1)) == [(0, 5)]
    with pytest.raises(ValueError):
        partitions.spread_evenly(df, 0)
