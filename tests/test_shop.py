from pyspark.sql import Row

from rowcraft.plans import shop
from tests.oracle import assert_matches_sql, assert_same_rows, rows_of_df


def test_customer_totals_matches_sql(spark, sf001):
    df = shop.customer_totals_job(spark, sf001)
    assert df.columns == ["customer_id", "price_total"]
    assert_matches_sql(df, sf001, shop.CUSTOMER_TOTALS_SQL)


def test_customer_totals_rerun_replaces_table(spark, sf0001):
    first = shop.customer_totals_job(spark, sf0001).count()
    second = shop.customer_totals_job(spark, sf0001).count()
    assert first == second > 0


def test_customer_totals_rounds_half_up(spark):
    # made-up lines whose totals end in exactly one half
    lines = spark.createDataFrame(
        [Row(customer_id=1, quantity=1, price_each=2.5),
         Row(customer_id=2, quantity=-1, price_each=2.5),
         Row(customer_id=3, quantity=None, price_each=1.0),
         Row(customer_id=None, quantity=5, price_each=0.1),
         Row(customer_id=4, quantity=2, price_each=0.1),
         Row(customer_id=4, quantity=1, price_each=0.3)],
        "customer_id bigint, quantity int, price_each double")
    got = sorted(rows_of_df(shop.customer_totals(lines)), key=lambda r: (r[0] is not None, r[0]))
    assert got == [(None, 1.0), (1, 3.0), (2, -2.0), (3, None), (4, 1.0)]


def test_order_grand_totals_matches_sql(spark, sf001):
    assert_matches_sql(shop.order_grand_totals_job(spark, sf001), sf001, shop.ORDER_GRAND_TOTALS_SQL)


def test_order_grand_totals_empty_and_wide(spark):
    empty = spark.createDataFrame([], "quantity int, price_each double")
    assert rows_of_df(shop.order_grand_totals(empty)) == [(None, None)]
    big = spark.createDataFrame([(2_000_000_000, 1.0), (2_000_000_000, 1.0), (None, 5.0)],
                                "quantity int, price_each double")
    assert rows_of_df(shop.order_grand_totals(big)) == [(4e9, 4_000_000_000)]


def test_customer_order_groups_matches_sql(spark, sf001):
    df = shop.customer_order_groups_job(spark, sf001)
    assert_matches_sql(df, sf001, shop.CUSTOMER_ORDER_GROUPS_SQL)


def test_approx_distinct_customers_within_bound(spark, sf001):
    est = rows_of_df(shop.approx_distinct_customers_job(spark, sf001))[0][0]
    exact = spark.read.parquet(f"{sf001}/order_lines.parquet").select("customer_id").dropna().distinct().count()
    assert abs(est - exact) <= 0.1 * exact


def test_totals_independent_of_partitioning(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/order_lines.parquet")
    a = rows_of_df(shop.customer_totals(lines))
    b = rows_of_df(shop.customer_totals(lines.repartition(3)))
    assert_same_rows(a, b)


def test_customer_totals_tables_of_different_inputs_coexist(spark, sf0001, sf001):
    small = shop.customer_totals_job(spark, sf0001)
    larger = shop.customer_totals_job(spark, sf001)
    assert small.count() < larger.count()


def test_collect_sorted_pages_equals_brute_force(spark):
    import random

    from rowcraft.operators.aggregates import collect_sorted_pages
    rnd = random.Random(7)
    # made-up rows: one hot key, a null key, repeated rows and null fields
    rows = [(1, rnd.randint(0, 30), rnd.choice(["a", "b", None])) for _ in range(120)]
    rows += [(k, rnd.randint(0, 5), "c") for k in (2, 3, None) for _ in range(4)]
    rows += rows[:10]
    df = spark.createDataFrame(rows, "k bigint, x int, s string")
    pages = collect_sorted_pages(df, "k", ["x", "s"], page_size=7, out="items", count_out="n", partitions=5)
    got = {(r.k, r.page): [tuple(i) for i in r["items"]] for r in pages.collect()}

    def order(item):
        return tuple((v is not None, v) for v in item)
    expected = {}
    for key in {r[0] for r in rows}:
        items = sorted([(x, s) for k, x, s in rows if k == key], key=order)
        for start in range(0, len(items), 7):
            expected[(key, start // 7)] = items[start:start + 7]
    assert got == expected
