"""Revenue, line roll-ups and load summaries.

Money is summed exactly (decimal) and rounded half-up once at the end.
Lines are the distinct ``item_id`` of order_items (repeated rows are copies),
reduced with a hash aggregation before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderrisk.functions import money as M
from orderrisk.plans import common as C


def distinct_lines(items: DataFrame) -> DataFrame:
    """One row per item_id (repeated rows are exact copies).

    Few lines repeat, so rows are gathered by item_id before they are compared:
    a task then holds one of many shuffle partitions, not all lines of a file split."""
    parts = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return items.repartition(parts, "item_id").dropDuplicates(["item_id"])


def revenue_by_status_and_method(orders: DataFrame) -> DataFrame:
    """Orders and revenue per exact status and payment method text."""
    cur = C.current_orders(orders, ("order_status", "payment_method", "order_total"))
    return (cur.groupBy("order_status", "payment_method")
            .agg(F.count(F.lit(1)).alias("n_orders"), M.money_sum("order_total").alias("revenue")))


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Per calendar day of order date: orders, revenue, mean order value and
    distinct buyers."""
    cur = C.current_orders(orders, ("order_date", "order_total", "customer_id"))
    return (cur.groupBy(F.to_date("order_date").alias("order_day"))
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 M.money_sum("order_total").alias("revenue"),
                 M.money_avg("order_total").alias("avg_order_value"),
                 F.countDistinct("customer_id").alias("n_customers")))


def order_total_rollup(items: DataFrame) -> DataFrame:
    """Per order with lines: line count and the exact sum of quantity times
    unit price over priced lines, rounded once."""
    return (distinct_lines(items)
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 M.money_sum(M.line_value()).alias("line_total")))


def order_total_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Current orders whose total is missing or differs from their lines."""
    lines = (distinct_lines(items).groupBy("order_id")
             .agg(F.count(F.lit(1)).alias("n_lines"),
                  F.coalesce(F.round(F.sum(M.line_value()), 2), F.lit(0)).alias("line_dec")))
    cur = C.current_orders(orders, ("order_total",))
    joined = (cur.join(lines, "order_id", "left")
              .withColumn("n_lines", F.coalesce(F.col("n_lines"), F.lit(0)).cast("long"))
              .withColumn("line_dec", F.coalesce(F.col("line_dec"), F.lit(0).cast("decimal(38,2)")))
              .withColumn("total_dec", M.as_money("order_total")))
    return (joined.where(F.col("total_dec").isNull()  # missing, NaN or infinite
                         | (F.round(F.col("total_dec"), 2) != F.col("line_dec")))
            .select("order_id", "order_total",
                    F.col("line_dec").cast("double").alias("line_total"),
                    M.round_money(F.col("total_dec") - F.col("line_dec")).alias("difference"),
                    "n_lines"))


def top_products_by_revenue(items: DataFrame, products: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products with the highest line revenue, with units sold."""
    per_product = (distinct_lines(items).groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("n_lines"),
                        F.sum("quantity").alias("units"),
                        M.money_sum(M.line_value()).alias("revenue")))
    top = per_product.orderBy(F.col("revenue").desc(), F.col("product_id").asc()).limit(n)
    names = products.select("product_id", "product_name")
    return (top.join(names, "product_id", "left")
            .select("product_id", "product_name", "n_lines", "units", "revenue")
            .orderBy(F.col("revenue").desc(), F.col("product_id").asc()))


def load_summary_metrics(customers: DataFrame, products: DataFrame, orders: DataFrame,
                         items: DataFrame, signals: DataFrame, audit_log: DataFrame | None = None) -> DataFrame:
    """One row: row counts of the six tables, total revenue and mean order
    value over every order row (every status, repeats included). Tables that are
    not a published load have no ``audit_log``; it then counts as the one row that
    a load of them writes.

    Each table is reduced to one partial row, the five rows are unioned and
    a single global aggregation lays them out side by side (no joins)."""
    def rows(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.lit(name).alias("t"), F.count(F.lit(1)).alias("n"),
                      F.lit(None).cast("decimal(38,10)").alias("s"), F.lit(0).cast("long").alias("k"))

    money = orders.agg(F.lit("shop_orders").alias("t"), F.count(F.lit(1)).alias("n"),
                       F.sum(M.as_money("order_total")).alias("s"),
                       F.count(M.as_money("order_total")).alias("k"))
    parts = (rows("customers", customers).unionByName(rows("products", products))
             .unionByName(money).unionByName(rows("order_items", items))
             .unionByName(rows("fraud_signals", signals)))
    if audit_log is not None:
        parts = parts.unionByName(rows("audit_log", audit_log))

    def count_of(name: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("t") == name, F.col("n"))), F.lit(0)).cast("long")

    total = F.sum("s")
    return parts.agg(
        count_of("customers").alias("customers_rows"),
        count_of("products").alias("products_rows"),
        count_of("shop_orders").alias("shop_orders_rows"),
        count_of("order_items").alias("order_items_rows"),
        count_of("fraud_signals").alias("fraud_signals_rows"),
        (F.lit(1).cast("long") if audit_log is None else count_of("audit_log")).alias("audit_log_rows"),
        F.coalesce(M.round_money(total), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(M.round_money(total / F.sum("k")), F.lit(0.0)).alias("avg_order_value"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

REVENUE_BY_STATUS_AND_METHOD_SQL = f"""
WITH {C.SQL_CURRENT_ORDERS}
SELECT order_status, payment_method, count(*)::BIGINT AS n_orders,
       {M.sql_money_sum('order_total')} AS revenue
FROM cur_orders GROUP BY 1, 2
"""

DAILY_REVENUE_SQL = f"""
WITH {C.SQL_CURRENT_ORDERS}
SELECT order_date::DATE AS order_day, count(*)::BIGINT AS n_orders,
       {M.sql_money_sum('order_total')} AS revenue, {M.sql_money_avg('order_total')} AS avg_order_value,
       count(DISTINCT customer_id)::BIGINT AS n_customers
FROM cur_orders GROUP BY 1
"""

ORDER_TOTAL_ROLLUP_SQL = f"""
WITH lines AS (SELECT DISTINCT ON (item_id) * FROM order_items)
SELECT order_id, count(*)::BIGINT AS n_lines,
       coalesce(round(sum({M.sql_line_value()}), 2), 0)::DOUBLE AS line_total
FROM lines GROUP BY order_id
"""

ORDER_TOTAL_RECONCILIATION_SQL = f"""
WITH {C.SQL_CURRENT_ORDERS},
lines AS (SELECT DISTINCT ON (item_id) * FROM order_items),
r AS (SELECT order_id, count(*) AS n_lines, coalesce(round(sum({M.sql_line_value()}), 2), 0) AS line_dec
      FROM lines GROUP BY order_id),
j AS (SELECT o.order_id, o.order_total, coalesce(r.line_dec, 0) AS line_dec,
             coalesce(r.n_lines, 0)::BIGINT AS n_lines, try_cast(o.order_total AS DECIMAL(28,10)) AS total_dec
      FROM cur_orders o LEFT JOIN r ON o.order_id = r.order_id)
SELECT order_id, order_total, line_dec::DOUBLE AS line_total,
       round(total_dec - line_dec, 2)::DOUBLE AS difference, n_lines
FROM j WHERE order_total IS NULL OR round(total_dec, 2) <> line_dec
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH lines AS (SELECT DISTINCT ON (item_id) * FROM order_items),
p AS (SELECT product_id, count(*)::BIGINT AS n_lines, sum(quantity)::BIGINT AS units,
             coalesce(round(sum({M.sql_line_value()}), 2), 0)::DOUBLE AS revenue
      FROM lines GROUP BY product_id)
SELECT p.product_id, pr.product_name, p.n_lines, p.units, p.revenue
FROM p LEFT JOIN products pr ON p.product_id = pr.product_id
ORDER BY revenue DESC, product_id ASC LIMIT 20
"""

LOAD_SUMMARY_METRICS_SQL = f"""
SELECT (SELECT count(*) FROM customers)::BIGINT AS customers_rows,
       (SELECT count(*) FROM products)::BIGINT AS products_rows,
       (SELECT count(*) FROM shop_orders)::BIGINT AS shop_orders_rows,
       (SELECT count(*) FROM order_items)::BIGINT AS order_items_rows,
       (SELECT count(*) FROM fraud_signals)::BIGINT AS fraud_signals_rows,
       1::BIGINT AS audit_log_rows,
       (SELECT {M.sql_money_sum('order_total')} FROM shop_orders) AS total_revenue,
       (SELECT {M.sql_money_avg('order_total')} FROM shop_orders) AS avg_order_value
"""
