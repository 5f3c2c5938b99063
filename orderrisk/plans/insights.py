"""Rule-model insight reports: the risk distribution and high-risk customers.

Both count over the tables as given: every matching pair (or triple) of rows
counts once, so repeated rows multiply. To keep the shuffles narrow, each
table is first reduced to counts per join key (a partial aggregation that
also absorbs hot keys such as the guest-checkout customer), and only those
counts are joined and multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderrisk.functions import money as M
from orderrisk.functions import risk as R


def risk_distribution(signals: DataFrame, orders: DataFrame) -> DataFrame:
    """Signal-order pairs per rule level, with percentage and severity rank,
    ordered by severity (HIGH, MEDIUM, LOW). Levels with no pair are absent."""
    order_rows = orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_order_rows"))
    pairs = (signals.select("order_id", *R.SIGNAL_COLUMNS)
             .join(order_rows, "order_id", "inner")
             .withColumn("fraud_risk_level", R.rule_level()))
    counts = pairs.groupBy("fraud_risk_level").agg(F.sum("n_order_rows").cast("long").alias("cnt"))
    # At most three rows remain, so a global window over them is free.
    total = F.sum("cnt").over(Window.partitionBy())
    return (counts.withColumn("pct", M.percent(F.col("cnt"), total, 1))
            .withColumn("severity_rank", R.severity_rank())
            .orderBy(F.col("severity_rank").desc()))


def high_risk_orders_per_customer(orders: DataFrame, signals: DataFrame,
                                  customers: DataFrame) -> DataFrame:
    """Rule-HIGH (order, signal, customer) row triples per customer id."""
    high_signals = (signals.where(R.rule_high())
                    .groupBy("order_id").agg(F.count(F.lit(1)).alias("n_high")))
    per_customer = (orders.select("order_id", "customer_id")
                    .join(high_signals, "order_id", "inner")
                    .groupBy("customer_id").agg(F.sum("n_high").alias("n_pairs")))
    cust = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                                F.min("full_name").alias("full_name"))
    return (per_customer.join(cust, "customer_id", "inner")
            .select("customer_id", "full_name",
                    (F.col("n_pairs") * F.col("n_rows")).cast("long").alias("high_risk_orders")))


def top_high_risk_customers(orders: DataFrame, signals: DataFrame, customers: DataFrame,
                            n: int = 10) -> DataFrame:
    """The ``n`` customers with the most rule-HIGH orders (ties by id)."""
    counts = high_risk_orders_per_customer(orders, signals, customers)
    return counts.orderBy(F.col("high_risk_orders").desc(), F.col("customer_id").asc()).limit(n)
