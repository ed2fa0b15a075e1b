import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from rowcraft.functions.numbers import line_amount
from rowcraft.operators import partitions, user_functions
from rowcraft.plans import people, shop
from tests.oracle import assert_same_rows, rows_of_df

LINES = "order_id bigint, customer_id bigint, product string, quantity int, price_each double"


def lines(spark):
    # made-up order lines with nulls, returns, ties at one half and one hot customer
    rows = [(1, 7, "a", 1, 2.5), (1, 7, "b", -1, 2.5), (2, None, "c", 3, 0.15), (3, 8, None, None, 1.0),
            (4, 8, "d", 2, None), (5, 9, "e", 2_000_000_000, 1.0)]
    rows += [(100 + i, 424242, f"p{i % 3}", i % 4, 1.25) for i in range(200)]
    return spark.createDataFrame(rows, LINES).repartition(5)


def test_map_rows_equals_native(spark):
    df = lines(spark).select("order_id", "product", "quantity", "price_each")
    mapped = user_functions.map_rows(df, shop.line_amount_batch, "order_id bigint, product string, amount double")
    native = df.select("order_id", "product", line_amount("quantity", "price_each").alias("amount"))
    assert_same_rows(rows_of_df(mapped), rows_of_df(native))


def test_filter_rows_equals_native(spark):
    # made-up ratings: missing, NaN, above and below the threshold
    df = spark.createDataFrame([(1, None), (2, float("nan")), (3, 4.5), (4, 4.0), (5, 0.0)],
                               "person_id bigint, customer_rating double")
    kept = user_functions.filter_rows(df, people.rating_predicate, ["customer_rating"])
    assert sorted(r.person_id for r in kept.collect()) == [3]
    assert sorted(r.person_id for r in people.rating_above_default(df).collect()) == [3]


def test_map_groups_with_and_without_combiner_equal_native(spark):
    df = lines(spark)
    native = rows_of_df(shop.customer_totals(df))
    split = user_functions.map_groups(
        df, "customer_id", shop.customer_total_from_partials, "customer_id bigint, price_total double",
        partial=shop.customer_cents_partial, partial_schema="customer_id bigint, cents decimal(38,0)",
        columns=["quantity", "price_each"])
    assert_same_rows(rows_of_df(split), native)

    def whole_group_total(key, table):
        return shop.customer_total_from_partials(key, shop.customer_cents_partial(table).drop_columns(["customer_id"]))
    whole = user_functions.map_groups(df.select("customer_id", "quantity", "price_each"), "customer_id",
                                      whole_group_total, "customer_id bigint, price_total double")
    assert_same_rows(rows_of_df(whole), native)


def test_reduce_rows_equals_native_and_empty_gives_no_row(spark):
    df = lines(spark)
    schema = "total_price double, total_quantity bigint"
    reduced = user_functions.reduce_rows(df, shop.grand_totals_lift, shop.grand_totals_combine,
                                         shop.grand_totals_row, schema, columns=["quantity", "price_each"])
    assert_same_rows(rows_of_df(reduced), rows_of_df(shop.order_grand_totals(df)))
    empty = df.where(F.lit(False))
    assert user_functions.reduce_rows(empty, shop.grand_totals_lift, shop.grand_totals_combine,
                                      shop.grand_totals_row, schema, columns=["quantity", "price_each"]).count() == 0


def test_partition_index_and_profile(spark):
    df = lines(spark)
    n = 7
    spread = partitions.spread_evenly(df, n)
    assert spread.rdd.getNumPartitions() == n
    indexed = user_functions.map_partitions_indexed(
        spread, shop.with_partition_index,
        StructType(df.schema.fields + [StructField("partition_index", IntegerType())]))
    got = indexed.groupBy("partition_index").count().collect()
    assert {r.partition_index for r in got} <= set(range(n))
    assert sum(r["count"] for r in got) == df.count()
    assert_same_rows(rows_of_df(indexed.drop("partition_index")), rows_of_df(df))


def test_profile_includes_empty_partitions(spark):
    small = spark.createDataFrame([(i,) for i in range(3)], "x int")
    profile = partitions.partition_profile(spark, small, 6).collect()
    assert [r.partition_index for r in profile] == list(range(6))
    assert sum(r.row_count for r in profile) == 3 and min(r.row_count for r in profile) == 0


def test_arrow_functions_see_nulls_not_nan(spark):
    df = spark.createDataFrame([(None,), (1.0,)], "v double")

    def nulls_seen(rows: pa.StructArray) -> pa.Array:
        return pc.is_null(rows.field("v"))
    assert user_functions.filter_rows(df, nulls_seen, ["v"]).count() == 1


def test_per_row_variants_equal_native(spark):
    from decimal import Decimal
    df = lines(spark)

    def amount(row):
        q, p = row["quantity"], row["price_each"]
        return {"order_id": row["order_id"], "amount": None if q is None or p is None else float(q) * p}
    mapped = user_functions.map_each_row(df.select("order_id", "quantity", "price_each"), amount,
                                         "order_id bigint, amount double")
    native = df.select("order_id", line_amount("quantity", "price_each").alias("amount"))
    assert_same_rows(rows_of_df(mapped), rows_of_df(native))

    kept = user_functions.filter_each_row(df, lambda r: (r["quantity"] or 0) > 2, ["quantity"])
    assert_same_rows(rows_of_df(kept), rows_of_df(df.where(F.coalesce("quantity", F.lit(0)) > 2)))

    def cents(row):
        q, p = row["quantity"], row["price_each"]
        money = None if q is None or p is None else q * round(p * 100)
        return (money, q)

    def add(a, b):
        return tuple(y if x is None else x if y is None else x + y for x, y in zip(a, b))

    def as_row(total):
        return {"total_price": None if total[0] is None else float(Decimal(total[0]) / 100),
                "total_quantity": total[1]}
    reduced = user_functions.reduce_each_row(df, cents, add, as_row, "total_price double, total_quantity bigint",
                                             columns=["quantity", "price_each"])
    assert_same_rows(rows_of_df(reduced), rows_of_df(shop.order_grand_totals(df)))


def test_reduce_rows_with_text_schema_and_missing_values(spark):
    df = spark.createDataFrame([(None, 1.5), (None, None)], "quantity int, price_each double")
    reduced = user_functions.reduce_rows(df, shop.grand_totals_lift, shop.grand_totals_combine,
                                         shop.grand_totals_row, "total_price double, total_quantity bigint")
    assert rows_of_df(reduced) == [(None, None)]


def test_map_groups_gathers_a_key_that_spans_batches(spark):
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        rows = spark.range(100).selectExpr("if(id < 60, 1, if(id < 90, id, null)) k", "id v")

        def total(key, table):
            return pa.table({"k": pa.array([key[0].as_py()], pa.int64()), "n": pa.array([table.num_rows], pa.int64())})

        got = user_functions.map_groups(rows, "k", total, "k bigint, n bigint", partial=lambda table: table,
                                        partial_schema="k bigint, v bigint", chunk_rows=1)
        assert {r.k: r.n for r in got.collect()} == {1: 60, None: 10, **dict.fromkeys(range(60, 90), 1)}
        assert got.count() == 32
    finally:
        spark.conf.set(size, before)
