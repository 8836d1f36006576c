"""Metrics and histograms over the order documents.

Orders sent twice arrive as identical rows, so every job first keeps one row per
``order_id`` (a shuffle by id with a partial de-duplication on each map task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import aggregations as agg
from tributary.session import read_table

DISTINCT_ORDERS = "WITH o AS (SELECT DISTINCT order_id, total_amount FROM order_docs) "

ORDER_AMOUNT_METRICS_SQL = DISTINCT_ORDERS + """
SELECT sum(total_amount) AS total_sales, avg(total_amount) AS avg_sale,
       min(total_amount) AS min_sale, max(total_amount) AS max_sale FROM o
"""

ORDER_SALESMEN_DISTINCT_SQL = """
SELECT count(DISTINCT salesman.id) AS salesmen FROM order_docs
"""

ORDER_AMOUNT_VALUE_COUNT_SQL = DISTINCT_ORDERS + """
SELECT count(total_amount) AS values_count FROM o
"""

ORDER_AMOUNT_STATS_SQL = DISTINCT_ORDERS + """
SELECT count(total_amount) AS count, min(total_amount) AS min, max(total_amount) AS max,
       avg(total_amount) AS avg, sum(total_amount) AS sum FROM o
"""

_BUCKETS = DISTINCT_ORDERS + """,
b AS (SELECT CAST(floor(total_amount / 25) * 25 AS DOUBLE) AS bucket, count(*) AS doc_count
      FROM o WHERE total_amount IS NOT NULL {where} GROUP BY 1),
r AS (SELECT {lo} AS lo, {hi} AS hi FROM b)
SELECT CAST(r.lo + 25 * g.i AS DOUBLE) AS bucket, CAST(coalesce(b.doc_count, 0) AS BIGINT) AS doc_count
FROM r, range(0, CAST((r.hi - r.lo) / 25 AS BIGINT) + 1) g(i)
LEFT JOIN b ON b.bucket = r.lo + 25 * g.i
"""

ORDER_AMOUNT_HISTOGRAM_SQL = _BUCKETS.format(where="", lo="min(bucket)", hi="max(bucket)")

ORDER_AMOUNT_HISTOGRAM_BOUNDED_SQL = _BUCKETS.format(
    where="AND total_amount >= 100", lo="least(min(bucket), 0)", hi="greatest(max(bucket), 500)")

ORDER_AMOUNT_HISTOGRAM_MIN_COUNT_SQL = DISTINCT_ORDERS + """
SELECT CAST(floor(total_amount / 25) * 25 AS DOUBLE) AS bucket, count(*) AS doc_count
FROM o WHERE total_amount IS NOT NULL GROUP BY 1 HAVING count(*) >= 1
"""

ORDERS_PER_MONTH_SQL = """
WITH o AS (SELECT DISTINCT order_id, CAST(date_trunc('month', purchased_at) AS DATE) AS month FROM order_docs),
c AS (SELECT month, count(*) AS doc_count FROM o GROUP BY month),
g AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM c)
SELECT g.month, CAST(coalesce(c.doc_count, 0) AS BIGINT) AS doc_count FROM g LEFT JOIN c ON c.month = g.month
"""


def distinct_orders(order_docs: DataFrame, *cols: str) -> DataFrame:
    """One row per order id (copies are identical), keeping ``cols``."""
    return order_docs.select("order_id", *cols).dropDuplicates(["order_id"])


def _orders(spark, data_dir, *cols):
    return distinct_orders(read_table(spark, data_dir, "order_docs"), *cols)


def order_amount_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, average, minimum and maximum order total in one pass."""
    return agg.metric_aggs(_orders(spark, data_dir, "total_amount"), {
        "total_sales": ("sum", "total_amount"), "avg_sale": ("avg", "total_amount"),
        "min_sale": ("min", "total_amount"), "max_sale": ("max", "total_amount")})


def order_salesmen_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct salesman ids."""
    docs = read_table(spark, data_dir, "order_docs").select(F.col("salesman.id").alias("salesman_id"))
    return agg.cardinality(docs, "salesman_id", exact=True, name="salesmen")


def order_salesmen_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct salesman ids (HyperLogLog++, about 1% error)."""
    docs = read_table(spark, data_dir, "order_docs").select(F.col("salesman.id").alias("salesman_id"))
    return agg.cardinality(docs, "salesman_id", exact=False, rsd=0.01, name="approx_salesmen")


def order_amount_value_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct orders with a total."""
    return agg.value_count(_orders(spark, data_dir, "total_amount"), "total_amount")


def order_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, minimum, maximum, average and sum of order totals."""
    return agg.stats(_orders(spark, data_dir, "total_amount"), "total_amount")


def order_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per 25-wide bucket of total, gaps filled."""
    return agg.histogram(_orders(spark, data_dir, "total_amount"), "total_amount", 25)


def order_amount_histogram_min_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per bucket, keeping buckets with at least one order."""
    return agg.histogram_min_count(_orders(spark, data_dir, "total_amount"), "total_amount", 25, 1)


def order_amount_histogram_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of at least 100 per bucket, filled across 0..500 without cutting data off."""
    return agg.histogram_extended(_orders(spark, data_dir, "total_amount"), "total_amount", 25,
                                  bounds=(0, 500), where=F.col("total_amount") >= 100)


def orders_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per calendar month of purchase (UTC), gaps filled."""
    return agg.date_histogram(_orders(spark, data_dir, "purchased_at"), "purchased_at", "month")


def order_lines_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and revenue of every product for each order status, from the lines of all orders.

    Lines are summed for each order and product first, which makes the orders countable: rows of one
    order are together since repeated documents were dropped, so this step needs no shuffle.
    """
    once = read_table(spark, data_dir, "order_docs").select("order_id", "status", "lines").dropDuplicates(["order_id"])
    lines = once.select("order_id", "status", F.explode("lines").alias("line")).where("line IS NOT NULL").select("order_id", "status", "line.*")
    units, revenue = F.coalesce("quantity", F.lit(0)), F.coalesce(F.col("amount") * F.col("quantity"), F.lit(0.0))
    by_order = lines.groupBy("order_id", "product_id", "status").agg(F.sum(units).alias("units"), F.sum(revenue).alias("revenue"))
    sales = by_order.groupBy("product_id", "status").agg(
        F.count("*").alias("orders"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    names = read_table(spark, data_dir, "products").select("product_id", "name")
    return sales.join(names, "product_id", "left").select("product_id", "status", "name", "orders", "units", "revenue")


ORDER_LINES_PRODUCT_SALES_SQL = """
WITH once AS (SELECT DISTINCT ON (order_id) order_id, status, lines FROM order_docs),
sold AS (SELECT order_id, status, unnest(lines) AS line FROM once)
SELECT line.product_id AS product_id, status, any_value(name) AS name, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(line.quantity), 0) AS BIGINT) AS units, round(coalesce(sum(line.amount * line.quantity), 0), 9) AS revenue
FROM sold LEFT JOIN products p ON p.product_id = line.product_id
WHERE line IS NOT NULL GROUP BY line.product_id, status"""
