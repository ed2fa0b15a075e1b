"""Jobs over the shop's order lines.

``order_lines`` holds one row per line of an order (order_id, customer_id,
product, quantity, price_each, ordered_at, loaded_at). One customer places about
a tenth of all lines; every job here is planned so that key costs no more than
any other (partial aggregation before the shuffle, no per-key collection except
where the result is the key's full list).
"""

from __future__ import annotations

from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from rowcraft.operators import aggregates, partitions, user_functions
from rowcraft.operators.ranges import exact_quantiles
from rowcraft.sources.tables import load_table, replace_table, result_path

# Rounded money per recorded customer: exact decimal sum, halves toward +infinity.
CUSTOMER_TOTALS_SQL = """
SELECT customer_id,
       CAST(floor(sum(CAST(price_each AS DECIMAL(18,2)) * CAST(quantity AS DECIMAL(10,0))) + 0.5)
            AS DOUBLE) AS price_total
FROM order_lines
GROUP BY customer_id
"""

# Grand totals: exact money and units over every line, in one row.
ORDER_GRAND_TOTALS_SQL = """
SELECT CAST(sum(CAST(price_each AS DECIMAL(18,2)) * CAST(quantity AS DECIMAL(10,0))) AS DOUBLE)
           AS total_price,
       CAST(sum(CAST(quantity AS BIGINT)) AS BIGINT) AS total_quantity
FROM order_lines
"""

# Every line of each customer as a list sorted by its fields, nulls first.
CUSTOMER_ORDER_GROUPS_SQL = """
SELECT customer_id,
       CAST(count(*) AS BIGINT) AS n_lines,
       list({'order_id': order_id, 'product': product, 'quantity': quantity,
             'price_each': price_each, 'ordered_at': ordered_at}
            ORDER BY order_id ASC NULLS FIRST, product ASC NULLS FIRST,
                     quantity ASC NULLS FIRST, price_each ASC NULLS FIRST,
                     ordered_at ASC NULLS FIRST) AS lines
FROM order_lines
GROUP BY customer_id
"""


def customer_totals(order_lines: DataFrame) -> DataFrame:
    """Money per recorded customer, exact sum of quantity * price rounded half-up, as double."""
    return aggregates.rounded_totals_by_key(order_lines, "customer_id")


def customer_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer totals and write them as a table, replaced whole on every run.

    The table lives under the session's shared work folder; the returned
    DataFrame reads it back, so later steps do not recompute the aggregate. A
    run that fails leaves the table as it was.
    """
    path = result_path(spark, "customer_totals", data_dir)
    return replace_table(customer_totals(load_table(spark, data_dir, "order_lines")), path)


def order_grand_totals(order_lines: DataFrame) -> DataFrame:
    """One row: exact money total as double and 64-bit unit total."""
    return aggregates.money_totals(order_lines)


def order_grand_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand money and unit totals of ``order_lines``."""
    return order_grand_totals(load_table(spark, data_dir, "order_lines"))


def customer_order_groups(order_lines: DataFrame) -> DataFrame:
    """All lines of each customer as one sorted list of records, with its length."""
    return aggregates.collect_sorted(
        order_lines, "customer_id",
        ["order_id", "product", "quantity", "price_each", "ordered_at"],
        out="lines", count_out="n_lines")


def customer_order_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of each customer of ``order_lines`` as one sorted list."""
    return customer_order_groups(load_table(spark, data_dir, "order_lines"))


# Lines per page of a customer's sorted order lines.
ORDER_PAGE_SIZE = 1000

# Each customer's lines in sort order, page by page (pages of ORDER_PAGE_SIZE lines).
CUSTOMER_ORDER_PAGES_SQL = f"""
WITH ranked AS (
  SELECT customer_id, order_id, product, quantity, price_each, ordered_at,
         row_number() OVER (PARTITION BY customer_id
                            ORDER BY order_id ASC NULLS FIRST, product ASC NULLS FIRST,
                                     quantity ASC NULLS FIRST, price_each ASC NULLS FIRST,
                                     ordered_at ASC NULLS FIRST) - 1 AS rnk
  FROM order_lines)
SELECT customer_id, CAST(rnk // {ORDER_PAGE_SIZE} AS INTEGER) AS page, CAST(count(*) AS BIGINT) AS n_lines,
       list({{'order_id': order_id, 'product': product, 'quantity': quantity,
              'price_each': price_each, 'ordered_at': ordered_at}}
            ORDER BY order_id ASC NULLS FIRST, product ASC NULLS FIRST, quantity ASC NULLS FIRST,
                     price_each ASC NULLS FIRST, ordered_at ASC NULLS FIRST) AS lines
FROM ranked
GROUP BY 1, 2
"""


def customer_order_pages(order_lines: DataFrame, page_size: int = ORDER_PAGE_SIZE) -> DataFrame:
    """Each customer's lines sorted as in ``customer_order_groups``, in pages of ``page_size``.

    The scalable form of the per-customer list: a customer with a large share
    of all lines spans many pages, built in many tasks.
    """
    return aggregates.collect_sorted_pages(
        order_lines, "customer_id", ["order_id", "product", "quantity", "price_each", "ordered_at"],
        page_size, out="lines", count_out="n_lines")


def customer_order_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's sorted lines of ``order_lines`` in pages."""
    return customer_order_pages(load_table(spark, data_dir, "order_lines"))


def approx_distinct_customers(order_lines: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated number of distinct non-null customers, from a fixed-size sketch.

    A relative standard error of 2% keeps the estimate well inside 10% of the
    exact count (five standard errors) with a sketch of a few kilobytes.
    """
    return aggregates.approx_distinct(order_lines, "customer_id", "customers_estimate", rsd)


def approx_distinct_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct customers of ``order_lines``."""
    return approx_distinct_customers(load_table(spark, data_dir, "order_lines"))


# Line amounts per order line: quantity * price as double.
LINE_AMOUNTS_SQL = """
SELECT order_id, product, CAST(quantity AS DOUBLE) * price_each AS amount FROM order_lines
"""

ORDER_LINES_SQL = "SELECT * FROM order_lines"

# Default number of partitions of the spreading jobs.
DEFAULT_PARTITIONS = 8


def line_amount_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Caller-style row function: order_id, product and quantity * price_each per row."""
    amount = pc.multiply(pc.cast(batch.column("quantity"), pa.float64()), batch.column("price_each"))
    return pa.RecordBatch.from_arrays(
        [batch.column("order_id"), batch.column("product"), amount],
        names=["order_id", "product", "amount"])


def line_amounts_user_function_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line amounts of ``order_lines`` computed by a caller's Arrow function."""
    lines = load_table(spark, data_dir, "order_lines").select("order_id", "product", "quantity", "price_each")
    return user_functions.map_rows(lines, line_amount_batch,
                                   "order_id bigint, product string, amount double")


def _cents(batch) -> pa.Array:
    """Exact line amounts in hundredths (quantity * price in cents) as decimal; null when a side is."""
    price_cents = pc.cast(pc.round(pc.multiply(batch.column("price_each"), 100.0)), pa.int64())
    return pc.multiply(pc.cast(batch.column("quantity"), pa.decimal128(10, 0)),
                       pc.cast(price_cents, pa.decimal128(19, 0)))


def _decimal_sum(values: pa.Array):
    """Exact sum as a Python int, or None when every value is null."""
    total = pc.sum(pc.cast(values, pa.decimal128(38, 0)), min_count=1).as_py()
    return None if total is None else int(total)


def customer_cents_partial(table: pa.Table) -> pa.Table:
    """Summary per customer of any set of lines: exact total in cents (null if none qualify)."""
    amounts = pa.table({"customer_id": table.column("customer_id"), "cents": _cents(table)})
    summary = amounts.group_by("customer_id").aggregate([("cents", "sum")])
    return pa.table({"customer_id": summary.column("customer_id"),
                     "cents": pc.cast(summary.column("cents_sum"), pa.decimal128(38, 0))})


def customer_total_from_partials(key, table: pa.Table) -> pa.Table:
    """One customer's rounded total from its summaries: halves go toward +infinity."""
    parts = [int(c) for c in table.column("cents").to_pylist() if c is not None]
    whole = None if not parts else float((sum(parts) + 50) // 100)
    customer = key[0].as_py() if isinstance(key, tuple) else key
    return pa.table({"customer_id": pa.array([customer], pa.int64()),
                     "price_total": pa.array([whole], pa.float64())})


def customer_totals_user_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer totals built by a caller-style group function.

    The function comes in two parts: a combiner that summarises each input
    partition's lines per customer before the shuffle, and the group function
    that turns one customer's summaries into its rounded total, so the hot
    customer does not land whole in one task.
    """
    lines = load_table(spark, data_dir, "order_lines")
    return user_functions.map_groups(
        lines, "customer_id", customer_total_from_partials, "customer_id bigint, price_total double",
        partial=customer_cents_partial, partial_schema="customer_id bigint, cents decimal(38,0)",
        columns=["quantity", "price_each"])


def grand_totals_lift(batch: pa.RecordBatch):
    """Partial grand totals of one batch: (exact cents or None, units or None)."""
    units = pc.sum(pc.cast(batch.column("quantity"), pa.int64()), min_count=1).as_py()
    return (_decimal_sum(_cents(batch)), units)


def grand_totals_combine(a, b):
    """Add two partial grand totals; a missing part stays missing only if both are."""
    def add(x, y):
        return y if x is None else x if y is None else x + y
    return (add(a[0], b[0]), add(a[1], b[1]))


def grand_totals_row(total) -> dict:
    """The output row of folded grand totals (cents to an exact double)."""
    cents, units = total
    price = None if cents is None else float(Decimal(cents) / Decimal(100))
    return {"total_price": price, "total_quantity": units}


def grand_totals_user_reduce_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand totals of ``order_lines`` folded by a caller's function."""
    lines = load_table(spark, data_dir, "order_lines")
    return user_functions.reduce_rows(
        lines, grand_totals_lift, grand_totals_combine, grand_totals_row,
        StructType([StructField("total_price", DoubleType()), StructField("total_quantity", LongType())]),
        columns=["quantity", "price_each"])


def with_partition_index(index: int, batches):
    """Caller-style partition function: every row unchanged plus the partition's index."""
    for batch in batches:
        yield batch.append_column("partition_index", pa.array([index] * batch.num_rows, pa.int32()))


def rows_with_partition_index_job(spark: SparkSession, data_dir: str,
                                  n: int = DEFAULT_PARTITIONS) -> DataFrame:
    """``order_lines`` spread over ``n`` partitions, each row with its partition index."""
    lines = partitions.spread_evenly(load_table(spark, data_dir, "order_lines"), n)
    schema = StructType(lines.schema.fields + [StructField("partition_index", IntegerType())])
    return user_functions.map_partitions_indexed(lines, with_partition_index, schema)


def repartition_rows_job(spark: SparkSession, data_dir: str, n: int = DEFAULT_PARTITIONS) -> DataFrame:
    """``order_lines`` spread round-robin over ``n`` partitions."""
    return partitions.spread_evenly(load_table(spark, data_dir, "order_lines"), n)


def partition_profile_job(spark: SparkSession, data_dir: str, n: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Row count of each of ``n`` partitions of ``order_lines``."""
    return partitions.partition_profile(spark, load_table(spark, data_dir, "order_lines"), n)


# Pairs of products in the same order, with the orders of the pair and of each product.
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
  SELECT DISTINCT order_id, lower(trim(product)) AS product FROM order_lines WHERE trim(product) <> ''),
orders AS (SELECT product, CAST(count(*) AS BIGINT) AS n FROM baskets GROUP BY 1)
SELECT a.product AS product_a, b.product AS product_b, CAST(count(*) AS BIGINT) AS n_orders,
       any_value(x.n) AS orders_a, any_value(y.n) AS orders_b
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product < b.product
JOIN orders x ON x.product = a.product JOIN orders y ON y.product = b.product
GROUP BY 1, 2
"""


def products_bought_together(order_lines: DataFrame) -> DataFrame:
    """How many orders hold each pair of products, and each product of the pair.

    Products are compared without case and surrounding spaces. An order's few
    products are gathered and paired within its row, so popular products are
    never joined with each other; their counts are added up before they move.
    """
    product = F.lower(F.trim("product"))
    baskets = order_lines.select("order_id", product.alias("product")).where("product != ''").groupBy("order_id").agg(
        F.collect_set("product").alias("products"))
    orders = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(
        F.count(F.lit(1)).alias("n"))
    pairs = (baskets.where(F.size("products") > 1)
             .select(F.explode("products").alias("product_a"), "products")
             .select("product_a", F.explode("products").alias("product_b")).where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_orders")))
    return (pairs.join(orders.select(F.col("product").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
            .join(orders.select(F.col("product").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
            .select("product_a", "product_b", "n_orders", "orders_a", "orders_b"))


def products_bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products bought in the same order of ``order_lines``."""
    return products_bought_together(load_table(spark, data_dir, "order_lines"))


# Exact spread of prices per product.
PRODUCT_PRICE_QUANTILES_SQL = """
SELECT lower(trim(product)) AS product, CAST(count(*) AS BIGINT) AS n_prices,
       quantile_disc(price_each, 0.05) AS p5, quantile_disc(price_each, 0.25) AS p25,
       quantile_disc(price_each, 0.5) AS p50, quantile_disc(price_each, 0.75) AS p75,
       quantile_disc(price_each, 0.95) AS p95
FROM order_lines WHERE trim(product) <> '' AND price_each IS NOT NULL AND NOT isnan(price_each)
GROUP BY 1
"""


def product_price_quantiles(order_lines: DataFrame) -> DataFrame:
    """Prices that 5, 25, 50, 75 and 95 percent of a product's lines do not exceed.

    Products are compared without case and surrounding spaces.
    """
    prices = order_lines.where(~F.isnan("price_each")).select(
        F.nullif(F.lower(F.trim("product")), F.lit("")).alias("product"), "price_each")
    return exact_quantiles(prices, "product", "price_each", {f"p{n}": n for n in (5, 25, 50, 75, 95)}, "n_prices")


def product_price_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of prices of every product in ``order_lines``."""
    return product_price_quantiles(load_table(spark, data_dir, "order_lines"))
