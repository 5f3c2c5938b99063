"""Building blocks shared by the reports: current orders and signals,
assessed orders, and confirmed-fraud labels from chargebacks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderrisk.functions import risk as R
from orderrisk.operators.versions import latest_rows


def current_orders(orders: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per order_id, the listed columns of its latest row."""
    return latest_rows(orders, "order_id", columns=list(columns))


def current_signals(signals: DataFrame, columns: Sequence[str] = R.SIGNAL_COLUMNS) -> DataFrame:
    """Per order_id, the listed columns of its latest risk assessment."""
    return latest_rows(signals, "order_id", columns=list(columns))


def order_ids(orders: DataFrame) -> DataFrame:
    return orders.select("order_id").distinct()


def orders_with_signal(orders: DataFrame, signals: DataFrame,
                       order_columns: Sequence[str] = ()) -> DataFrame:
    """Orders present in both tables: current order columns plus the current
    signal's ``payment_risk_score``, ``high_value_flag``, ``device_change_flag``."""
    sig = current_signals(signals)
    base = current_orders(orders, order_columns) if order_columns else order_ids(orders)
    return base.join(sig, "order_id", "inner")


def orders_with_optional_signal(orders: DataFrame, signals: DataFrame,
                                order_columns: Sequence[str] = ()) -> DataFrame:
    """Every distinct order, with its current signal columns when it has one
    and ``has_signal`` telling which."""
    sig = current_signals(signals).select("*", F.lit(True).alias("_signalled"))
    base = current_orders(orders, order_columns) if order_columns else order_ids(orders)
    joined = base.join(sig, "order_id", "left")
    return joined.select(*[c for c in joined.columns if c != "_signalled"],
                         F.col("_signalled").isNotNull().alias("has_signal"))


def fraud_orders(chargebacks: DataFrame) -> DataFrame:
    """Orders with at least one confirmed-fraud chargeback, with the latest
    report time among those chargebacks and ``fraud`` = true."""
    return (chargebacks.where(R.is_fraud_reason())
            .groupBy("order_id")
            .agg(F.max("reported_at").alias("last_fraud_reported_at"))
            .withColumn("fraud", F.lit(True)))


def with_fraud_label(orders: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Adds the boolean ``fraud`` label to a frame keyed by order_id."""
    fr = fraud_orders(chargebacks).select("order_id", F.col("fraud").alias("_fraud"))
    joined = orders.join(fr, "order_id", "left")
    return joined.select(*[c for c in joined.columns if c != "_fraud"],
                         F.col("_fraud").isNotNull().alias("fraud"))


# ---------------------------------------------------------------------------
# DuckDB CTE text for the same building blocks.

SQL_CURRENT_ORDERS = """
cur_orders AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
    FROM shop_orders) WHERE rn = 1)"""

SQL_CURRENT_SIGNALS = """
cur_signals AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
    FROM fraud_signals) WHERE rn = 1)"""

SQL_FRAUD_ORDERS = f"""
fraud_orders AS (
  SELECT order_id, max(reported_at) AS last_fraud_reported_at FROM chargebacks
  WHERE reason_code IN {R.SQL_FRAUD_REASONS} GROUP BY order_id)"""

# Orders in both tables with their current signal: columns of cur_orders
# plus p/h/d of the signal, as CTE ``assessed``.
SQL_ASSESSED = f"""{SQL_CURRENT_ORDERS}, {SQL_CURRENT_SIGNALS},
assessed AS (
  SELECT o.*, s.payment_risk_score, s.high_value_flag, s.device_change_flag
  FROM cur_orders o JOIN cur_signals s ON o.order_id = s.order_id)"""

# Every distinct order with its current signal when present, as ``scored_all``.
SQL_ALL_ORDERS = f"""{SQL_CURRENT_ORDERS}, {SQL_CURRENT_SIGNALS},
scored_all AS (
  SELECT o.*, s.payment_risk_score, s.high_value_flag, s.device_change_flag,
         s.order_id IS NOT NULL AS has_signal
  FROM cur_orders o LEFT JOIN cur_signals s ON o.order_id = s.order_id)"""
