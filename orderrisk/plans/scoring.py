"""Order-grain risk reports over current order versions and current signals.

Every report here starts from one row per distinct order: its latest order
row and, where present, its latest risk signal (both reduced with a partial
aggregation, see ``operators.versions``). Grouped outputs are one further
hash aggregation; where two models are reported side by side, each order is
expanded into one row per model so both come out of a single aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderrisk.functions import money as M
from orderrisk.functions import risk as R
from orderrisk.functions.text import normalized
from orderrisk.plans import common as C
from orderrisk.plans.revenue import distinct_lines

SCORE_COLUMNS = ("order_id", "customer_id", "order_date", "order_total", "order_status",
                 "has_signal", "fraud_risk_score", "weighted_level", "rule_level")


def order_risk_scores(orders: DataFrame, signals: DataFrame) -> DataFrame:
    """Every order scored under both models from its current version and
    current signal; the rule level is null for orders without a signal."""
    scored = C.orders_with_optional_signal(
        orders, signals, ("customer_id", "order_date", "order_total", "order_status"))
    return scored.select("order_id", "customer_id", "order_date", "order_total", "order_status",
                         "has_signal", R.fraud_risk_score().alias("fraud_risk_score"),
                         R.weighted_level().alias("weighted_level"),
                         F.when(F.col("has_signal"), R.rule_level()).alias("rule_level"))


def store_order_risk_scores(spark: SparkSession, scores: DataFrame, location: str) -> DataFrame:
    """Write the scores partitioned by month of order date, replacing any
    earlier content of ``location``, and return the stored table."""
    stored = scores.withColumn("order_month", F.date_format("order_date", "yyyy-MM"))
    stored.write.mode("overwrite").partitionBy("order_month").parquet(location)
    # Read with the known schema: an empty result leaves no files to infer it from.
    return spark.read.schema(stored.schema).parquet(location).select(*SCORE_COLUMNS)


def weighted_risk_distribution(orders: DataFrame, signals: DataFrame) -> DataFrame:
    """Orders per weighted level (no signal counts as LOW), with percentage."""
    levels = (C.orders_with_optional_signal(orders, signals)
              .select(R.weighted_level().alias("fraud_risk_level")))
    counts = levels.groupBy("fraud_risk_level").agg(F.count(F.lit(1)).alias("n_orders"))
    total = F.sum("n_orders").over(Window.partitionBy())  # at most four rows
    return counts.withColumn("pct", M.percent(F.col("n_orders"), total, 1))


def risk_model_agreement(orders: DataFrame, signals: DataFrame) -> DataFrame:
    """Signalled orders per (weighted level, rule level) pair."""
    both = C.orders_with_signal(orders, signals)
    return (both.select(R.weighted_level().alias("weighted_level"),
                        R.rule_level().alias("rule_level"))
            .groupBy("weighted_level", "rule_level")
            .agg(F.count(F.lit(1)).alias("n_orders")))


def high_risk_orders(orders: DataFrame, signals: DataFrame) -> DataFrame:
    """Orders whose current signal is rule-HIGH, with that signal."""
    sig = C.current_signals(signals).where(R.rule_high())
    cur = C.current_orders(orders, ("customer_id", "order_date", "order_total"))
    return (cur.join(sig, "order_id", "inner")
            .select("order_id", "customer_id", "order_date", "order_total",
                    "payment_risk_score", "device_change_flag", "high_value_flag"))


def monthly_risk_trend(orders: DataFrame, signals: DataFrame) -> DataFrame:
    """Orders per calendar month of order date and weighted level."""
    scored = C.orders_with_optional_signal(orders, signals, ("order_date",))
    return (scored.select(F.trunc(F.to_date("order_date"), "month").alias("order_month"),
                          R.weighted_level().alias("fraud_risk_level"))
            .groupBy("order_month", "fraud_risk_level")
            .agg(F.count(F.lit(1)).alias("n_orders")))


def _per_model(scored: DataFrame, *extra: str) -> DataFrame:
    """One row per order and model: 'weighted' always, 'rule' with a signal."""
    models = F.array(
        F.struct(F.lit("weighted").alias("model"), R.weighted_level().alias("fraud_risk_level")),
        F.struct(F.lit("rule").alias("model"),
                 F.when(F.col("has_signal"), R.rule_level()).alias("fraud_risk_level")))
    return (scored.select(*extra, F.explode(models).alias("m"))
            .select(*extra, "m.model", "m.fraud_risk_level")
            .where(F.col("fraud_risk_level").isNotNull()))


def revenue_at_risk_by_level(orders: DataFrame, signals: DataFrame) -> DataFrame:
    """Orders and revenue per level under each model."""
    scored = C.orders_with_optional_signal(orders, signals, ("order_total",))
    return (_per_model(scored, "order_total")
            .groupBy("model", "fraud_risk_level")
            .agg(F.count(F.lit(1)).alias("n_orders"), M.money_sum("order_total").alias("revenue")))


def risk_by_payment_method(orders: DataFrame, signals: DataFrame) -> DataFrame:
    """Share of rule-HIGH orders and mean weighted score per payment method."""
    both = C.orders_with_signal(orders, signals, ("payment_method",))
    return (both.select("payment_method", R.rule_high_flag().alias("high"),
                        R.fraud_risk_score().alias("score"))
            .groupBy("payment_method")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.count_if("high").alias("n_rule_high"),
                 F.sum(F.col("score").cast("decimal(24,4)")).alias("score_sum"))
            .select("payment_method", "n_orders", "n_rule_high",
                    M.ratio(F.col("n_rule_high"), F.col("n_orders"), 4).alias("high_share"),
                    (F.col("score_sum").cast("double") / F.col("n_orders")).alias("avg_fraud_risk_score")))


def risk_by_customer_country(orders: DataFrame, signals: DataFrame,
                             customers: DataFrame) -> DataFrame:
    """Rule-HIGH orders and share per normalised customer country. An order
    counts once under each distinct country of its customer's records, or
    under a null country when there is none."""
    both = C.orders_with_signal(orders, signals, ("customer_id",)).select(
        "order_id", "customer_id", R.rule_high_flag().alias("high"))
    countries = (customers.select("customer_id", normalized("country").alias("country"))
                 .where(F.col("country").isNotNull()).distinct())
    return (both.join(countries, "customer_id", "left")
            .groupBy("country")
            .agg(F.count(F.lit(1)).alias("n_orders"), F.count_if("high").alias("n_rule_high"))
            .withColumn("high_share", M.ratio(F.col("n_rule_high"), F.col("n_orders"), 4)))


def customer_risk_profile(orders: DataFrame, signals: DataFrame) -> DataFrame:
    """Per buying customer: orders, revenue, rule-HIGH and CRITICAL counts,
    first and last order dates."""
    scored = C.orders_with_optional_signal(orders, signals,
                                           ("customer_id", "order_date", "order_total"))
    return (scored.where(F.col("customer_id").isNotNull())
            .select("customer_id", "order_date", "order_total",
                    R.rule_high_flag().alias("high"),
                    (R.weighted_level() == R.CRITICAL).alias("critical"))
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 M.money_sum("order_total").alias("revenue"),
                 F.count_if("high").alias("n_rule_high"),
                 F.count_if("critical").alias("n_critical"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date")))


def category_risk_exposure(items: DataFrame, products: DataFrame, orders: DataFrame,
                           signals: DataFrame) -> DataFrame:
    """Lines, orders and revenue per normalised product category, in total
    and within orders the weighted model rates HIGH or CRITICAL."""
    lines = (distinct_lines(items)
             .join(C.order_ids(orders), "order_id", "left_semi")
             .select("order_id", "product_id", M.line_value().alias("value")))
    cats = products.select("product_id", normalized("category").alias("category"))
    high = (C.current_signals(signals)
            .select("order_id", R.weighted_at_least("0.60").alias("high")))
    # Reduce to (category, order) first: the order-level flag then joins once
    # per order instead of once per line, and distinct orders need no Expand.
    per_order = (lines.join(cats, "product_id", "left")
                 .groupBy("category", "order_id")
                 .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("value").alias("value"))
                 .join(high, "order_id", "left")
                 .withColumn("high", F.coalesce(F.col("high"), F.lit(False))))
    return (per_order.groupBy("category")
            .agg(F.sum("n_lines").cast("long").alias("n_lines"),
                 F.count(F.lit(1)).alias("n_orders"),
                 M.money_sum(F.col("value")).alias("revenue"),
                 F.sum(F.when(F.col("high"), F.col("n_lines")).otherwise(0)).cast("long")
                 .alias("high_lines"),
                 M.money_sum(F.when(F.col("high"), F.col("value"))).alias("high_revenue")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_S = ("s.payment_risk_score", "s.high_value_flag", "s.device_change_flag")
_A = ("payment_risk_score", "high_value_flag", "device_change_flag")

ORDER_RISK_SCORES_SQL = f"""
WITH {C.SQL_ALL_ORDERS}
SELECT order_id, customer_id, order_date, order_total, order_status, has_signal,
       {R.sql_score(*_A)} AS fraud_risk_score, {R.sql_weighted_level(*_A)} AS weighted_level,
       CASE WHEN has_signal THEN {R.sql_rule_level(*_A)} END AS rule_level
FROM scored_all
"""

WEIGHTED_RISK_DISTRIBUTION_SQL = f"""
WITH {C.SQL_ALL_ORDERS},
c AS (SELECT {R.sql_weighted_level(*_A)} AS fraud_risk_level, count(*)::BIGINT AS n_orders
      FROM scored_all GROUP BY 1),
t AS (SELECT sum(n_orders) AS total FROM c)
SELECT fraud_risk_level, n_orders, {M.sql_percent('n_orders', 'total', 1)} AS pct FROM c, t
"""

RISK_MODEL_AGREEMENT_SQL = f"""
WITH {C.SQL_ASSESSED}
SELECT {R.sql_weighted_level(*_A)} AS weighted_level, {R.sql_rule_level(*_A)} AS rule_level,
       count(*)::BIGINT AS n_orders
FROM assessed GROUP BY 1, 2
"""

HIGH_RISK_ORDERS_SQL = f"""
WITH {C.SQL_ASSESSED}
SELECT order_id, customer_id, order_date, order_total, payment_risk_score, device_change_flag,
       high_value_flag
FROM assessed WHERE {R.sql_rule_high(*_A)}
"""

MONTHLY_RISK_TREND_SQL = f"""
WITH {C.SQL_ALL_ORDERS}
SELECT date_trunc('month', order_date)::DATE AS order_month,
       {R.sql_weighted_level(*_A)} AS fraud_risk_level, count(*)::BIGINT AS n_orders
FROM scored_all GROUP BY 1, 2
"""

REVENUE_AT_RISK_SQL = f"""
WITH {C.SQL_ALL_ORDERS},
m AS (
  SELECT 'weighted' AS model, {R.sql_weighted_level(*_A)} AS fraud_risk_level, order_total FROM scored_all
  UNION ALL
  SELECT 'rule', {R.sql_rule_level(*_A)}, order_total FROM scored_all WHERE has_signal)
SELECT model, fraud_risk_level, count(*)::BIGINT AS n_orders, {M.sql_money_sum('order_total')} AS revenue
FROM m GROUP BY 1, 2
"""

RISK_BY_PAYMENT_METHOD_SQL = f"""
WITH {C.SQL_ASSESSED},
x AS (SELECT payment_method, {R.sql_rule_high(*_A)} AS high, {R.sql_score(*_A)} AS score FROM assessed)
SELECT payment_method, count(*)::BIGINT AS n_orders, count(*) FILTER (WHERE high)::BIGINT AS n_rule_high,
       {M.sql_ratio('count(*) FILTER (WHERE high)', 'count(*)', 4)} AS high_share,
       sum(score::DECIMAL(24,4))::DOUBLE / count(*)::DOUBLE AS avg_fraud_risk_score
FROM x GROUP BY payment_method
"""

RISK_BY_CUSTOMER_COUNTRY_SQL = f"""
WITH {C.SQL_ASSESSED},
cc AS (SELECT DISTINCT customer_id, upper(trim(country)) AS country FROM customers
       WHERE country IS NOT NULL),
x AS (SELECT a.order_id, cc.country, {R.sql_rule_high('a.payment_risk_score', 'a.high_value_flag', 'a.device_change_flag')} AS high
      FROM assessed a LEFT JOIN cc ON a.customer_id = cc.customer_id)
SELECT country, count(*)::BIGINT AS n_orders, count(*) FILTER (WHERE high)::BIGINT AS n_rule_high,
       {M.sql_ratio('count(*) FILTER (WHERE high)', 'count(*)', 4)} AS high_share
FROM x GROUP BY country
"""

CUSTOMER_RISK_PROFILE_SQL = f"""
WITH {C.SQL_ALL_ORDERS}
SELECT customer_id, count(*)::BIGINT AS n_orders, {M.sql_money_sum('order_total')} AS revenue,
       count(*) FILTER (WHERE {R.sql_rule_high(*_A)})::BIGINT AS n_rule_high,
       count(*) FILTER (WHERE {R.sql_weighted_level(*_A)} = 'CRITICAL')::BIGINT AS n_critical,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM scored_all WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CATEGORY_RISK_EXPOSURE_SQL = f"""
WITH {C.SQL_CURRENT_SIGNALS},
lines AS (SELECT DISTINCT ON (item_id) * FROM order_items
          WHERE order_id IN (SELECT order_id FROM shop_orders)),
high AS (SELECT order_id,
                (CASE WHEN {R.sql_above_all()} THEN true
                      WHEN {R.sql_below_all()} THEN false
                      ELSE {R.sql_raw()} >= 0.60 END) AS high
         FROM cur_signals),
x AS (SELECT upper(trim(p.category)) AS category, l.order_id, {M.sql_line_value('l.quantity', 'l.unit_price')} AS value,
             coalesce(h.high, false) AS high
      FROM lines l LEFT JOIN products p ON l.product_id = p.product_id
      LEFT JOIN high h ON l.order_id = h.order_id)
SELECT category, count(*)::BIGINT AS n_lines, count(DISTINCT order_id)::BIGINT AS n_orders,
       coalesce(round(sum(value), 2), 0)::DOUBLE AS revenue,
       count(*) FILTER (WHERE high)::BIGINT AS high_lines,
       coalesce(round(sum(value) FILTER (WHERE high), 2), 0)::DOUBLE AS high_revenue
FROM x GROUP BY category
"""
