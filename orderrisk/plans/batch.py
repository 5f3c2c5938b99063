"""The nightly fraud batch: load, report, store.

1. Quarantine-load the five landing tables, which sets rows with faults
   aside with their reasons, for whoever mends them.
2. Reduce the landing tables to current records: the latest version of every
   order and signal, one record per customer, each order line once. An order
   stays even if its customer's record is faulty or missing. From these,
   build the item-grain fraud report (registered as the session view
   ``vw_order_fraud_report``), its top 25 rows, the rule-level risk
   distribution and the top high-risk customers.
3. Store each output under the run folder and return one row per output
   with its location and row count.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from orderrisk.operators.versions import latest_rows
from orderrisk.plans import insights, loading, quality, report, revenue


def nightly_fraud_batch(spark: SparkSession, tables: Mapping[str, DataFrame], run_dir: str) -> DataFrame:
    loading.quarantine_load(spark, tables, os.path.join(run_dir, "load"))
    current = {
        "customers": quality.customer_current_record(tables["customers"]),
        "products": tables["products"],
        "shop_orders": latest_rows(tables["shop_orders"]),
        "order_items": revenue.distinct_lines(tables["order_items"]),
        "fraud_signals": latest_rows(tables["fraud_signals"]),
    }
    for name, df in current.items():
        path = os.path.join(run_dir, "current", name)
        df.write.parquet(path)
        current[name] = spark.read.schema(df.schema).parquet(path)
    orders, signals, customers = (current[t] for t in ("shop_orders", "fraud_signals", "customers"))
    args = (orders, customers, current["order_items"], current["products"], signals)
    outputs = {
        "fraud_report": report.register_report_view(spark, report.fraud_report(*args)),
        "top_risk_report": report.top_risk_report(*args),
        "risk_distribution": insights.risk_distribution(signals, orders),
        "top_high_risk_customers": insights.top_high_risk_customers(orders, signals, customers),
    }
    rows = []
    for name, df in outputs.items():
        path = os.path.join(run_dir, "reports", name)
        df.write.mode("overwrite").parquet(path)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "output string, location string, row_count long")
