"""Judging the risk models against confirmed outcomes (fraud chargebacks).

An order is confirmed fraud when a chargeback for it carries a fraud reason
code. Orders without such a chargeback are not known to be clean, so these
reports measure rates and rankings, not ground truth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderrisk.functions import money as M
from orderrisk.functions import risk as R
from orderrisk.functions.text import normalized
from orderrisk.operators.topk import riskiest
from orderrisk.plans import common as C
from orderrisk.plans.scoring import _per_model


def chargeback_rate_by_level(orders: DataFrame, signals: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Fraud chargeback rate per level under each model."""
    scored = C.with_fraud_label(C.orders_with_optional_signal(orders, signals), chargebacks)
    return (_per_model(scored, "fraud")
            .groupBy("model", "fraud_risk_level")
            .agg(F.count(F.lit(1)).alias("n_orders"), F.count_if("fraud").alias("n_fraud"))
            .withColumn("fraud_rate", M.ratio(F.col("n_fraud"), F.col("n_orders"), 4)))


def rule_model_confusion(orders: DataFrame, signals: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Signalled orders per (rule-HIGH verdict, fraud outcome)."""
    both = C.with_fraud_label(C.orders_with_signal(orders, signals), chargebacks)
    return (both.select(R.rule_high_flag().alias("predicted_high"), "fraud")
            .groupBy("predicted_high", "fraud").agg(F.count(F.lit(1)).alias("n_orders")))


def _assessed_scores(orders: DataFrame, signals: DataFrame, chargebacks: DataFrame,
                     order_columns=()) -> DataFrame:
    both = C.orders_with_signal(orders, signals, order_columns)
    return C.with_fraud_label(both, chargebacks).select("*", R.fraud_risk_score().alias("fraud_risk_score"))


def risk_score_calibration(orders: DataFrame, signals: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Fraud rate per 0.1-wide band of the weighted score (1.0 joins 0.9)."""
    s = _assessed_scores(orders, signals, chargebacks)
    tenth = F.floor(F.col("fraud_risk_score").cast("decimal(20,4)") * 10)
    band = F.when(F.col("fraud_risk_score") == 1.0, F.lit(9)).otherwise(tenth)
    return (s.select((band.cast("decimal(20,0)") / 10).cast("double").alias("band_start"), "fraud")
            .groupBy("band_start")
            .agg(F.count(F.lit(1)).alias("n_orders"), F.count_if("fraud").alias("n_fraud"))
            .withColumn("fraud_rate", M.ratio(F.col("n_fraud"), F.col("n_orders"), 4)))


def precision_at_k(orders: DataFrame, signals: DataFrame, chargebacks: DataFrame,
                   ks: tuple[int, ...] = (100, 1000, 10000)) -> DataFrame:
    """Share of fraud among the k riskiest orders, for each k."""
    s = _assessed_scores(orders, signals, chargebacks, ("order_date",)).select(
        "order_id", "order_date", "fraud_risk_score", "fraud")
    top = riskiest(s, max(ks))
    # At most max(ks) rows: rank them in one partition.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("fraud_risk_score").desc(), F.col("order_date").desc(),
                       F.col("order_id").asc())))
    cols = []
    for k in ks:
        taken = F.count_if(F.col("rank") <= k)
        fraud = F.count_if((F.col("rank") <= k) & F.col("fraud"))
        cols.append(F.struct(F.lit(k).cast("long").alias("k"), taken.alias("n_taken"),
                             fraud.alias("n_fraud")))
    return (ranked.agg(F.array(*cols).alias("a"))
            .select(F.explode("a").alias("r")).select("r.*")
            .withColumn("precision", M.ratio(F.col("n_fraud"), F.col("n_taken"), 4)))


def threshold_calibration(orders: DataFrame, signals: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """The score cut-off in 0.00..1.00 (step 0.01) with the best F1 for
    predicting fraud as ``score >= t``; the smallest t on ties.

    Orders are reduced to a histogram over the 101 cut-offs (plus one
    bucket for scores below 0), and the per-threshold counts are running
    sums over that bounded histogram."""
    s = _assessed_scores(orders, signals, chargebacks)
    # Clamped first, so that no score is too large for what follows.
    score = F.greatest(F.least(F.col("fraud_risk_score"), F.lit(1.0)), F.lit(-0.01))
    bucket = F.floor(score.cast("decimal(20,4)") * 100).cast("int")
    hist = (s.select(bucket.alias("b"), "fraud").groupBy("b")
            .agg(F.count_if("fraud").alias("pos"), F.count_if(~F.col("fraud")).alias("neg")))
    spark = s.sparkSession
    grid = spark.range(-1, 101).select(F.col("id").cast("int").alias("b"))
    full = grid.join(hist, "b", "left").fillna(0, ["pos", "neg"])
    # 102 rows: running sums from the top in one partition.
    down = Window.orderBy(F.col("b").desc()).rowsBetween(Window.unboundedPreceding, 0)
    every = Window.partitionBy()
    tab = (full.withColumn("tp", F.sum("pos").over(down)).withColumn("fp", F.sum("neg").over(down))
           .withColumn("fn", F.sum("pos").over(every) - F.col("tp"))
           .where(F.col("b") >= 0))
    f1_den = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    f1_exact = F.when(f1_den == 0, F.lit(0).cast("decimal(38,18)")).otherwise(
        (2 * F.col("tp")).cast("decimal(20,0)") / f1_den.cast("decimal(20,0)"))
    best = tab.withColumn("f1_exact", f1_exact).orderBy(
        F.col("f1_exact").desc(), F.col("b").asc()).limit(1)
    return best.select(
        (F.col("b").cast("decimal(20,0)") / 100).cast("double").alias("threshold"),
        M.ratio(F.col("tp"), F.col("tp") + F.col("fp"), 4).alias("precision"),
        M.ratio(F.col("tp"), F.col("tp") + F.col("fn"), 4).alias("recall"),
        M.ratio(2 * F.col("tp"), f1_den, 4).alias("f1"))


def customer_fraud_history(orders: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Customers with confirmed-fraud orders: counts, share and latest report."""
    cur = C.current_orders(orders, ("customer_id",)).where(F.col("customer_id").isNotNull())
    fr = C.fraud_orders(chargebacks)
    return (cur.join(fr, "order_id", "left")
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.count("fraud").alias("n_fraud_orders"),
                 F.max("last_fraud_reported_at").alias("last_fraud_reported_at"))
            .where(F.col("n_fraud_orders") > 0)
            .select("customer_id", "n_orders", "n_fraud_orders",
                    M.ratio(F.col("n_fraud_orders"), F.col("n_orders"), 4).alias("fraud_share"),
                    "last_fraud_reported_at"))


def country_mismatch_fraud_rate(orders: DataFrame, signals: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Fraud chargeback rate of signalled orders by whether the buyer's IP
    country differs from the billing country (compared trimmed and
    upper-cased; unknown when either is missing). Neither risk model uses
    this signal; the report shows whether it should."""
    sig = C.current_signals(signals, ("ip_country", "billing_country"))
    both = C.with_fraud_label(C.order_ids(orders).join(sig, "order_id", "inner"), chargebacks)
    ip, bill = normalized("ip_country"), normalized("billing_country")
    mismatch = F.when(ip.isNull() | bill.isNull(), F.lit("unknown")).when(
        ip == bill, F.lit("same")).otherwise(F.lit("different"))
    return (both.select(mismatch.alias("country_match"), "fraud")
            .groupBy("country_match")
            .agg(F.count(F.lit(1)).alias("n_orders"), F.count_if("fraud").alias("n_fraud"))
            .withColumn("fraud_rate", M.ratio(F.col("n_fraud"), F.col("n_orders"), 4)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_A = ("payment_risk_score", "high_value_flag", "device_change_flag")

CHARGEBACK_RATE_BY_LEVEL_SQL = f"""
WITH {C.SQL_ALL_ORDERS}, {C.SQL_FRAUD_ORDERS},
x AS (SELECT a.*, fo.order_id IS NOT NULL AS fraud FROM scored_all a LEFT JOIN fraud_orders fo ON a.order_id = fo.order_id),
m AS (SELECT 'weighted' AS model, {R.sql_weighted_level(*_A)} AS fraud_risk_level, fraud FROM x
      UNION ALL SELECT 'rule', {R.sql_rule_level(*_A)}, fraud FROM x WHERE has_signal)
SELECT model, fraud_risk_level, count(*)::BIGINT AS n_orders, count(*) FILTER (WHERE fraud)::BIGINT AS n_fraud,
       {M.sql_ratio('count(*) FILTER (WHERE fraud)', 'count(*)', 4)} AS fraud_rate
FROM m GROUP BY 1, 2
"""

_SQL_LABELLED = f"""{C.SQL_ASSESSED}, {C.SQL_FRAUD_ORDERS},
lab AS (SELECT a.*, fo.order_id IS NOT NULL AS fraud, {R.sql_score('a.payment_risk_score', 'a.high_value_flag', 'a.device_change_flag')} AS score
        FROM assessed a LEFT JOIN fraud_orders fo ON a.order_id = fo.order_id)"""

RULE_MODEL_CONFUSION_SQL = f"""
WITH {_SQL_LABELLED}
SELECT {R.sql_rule_high(*_A)} AS predicted_high, fraud, count(*)::BIGINT AS n_orders FROM lab GROUP BY 1, 2
"""

RISK_SCORE_CALIBRATION_SQL = f"""
WITH {_SQL_LABELLED},
b AS (SELECT (CASE WHEN score = 1.0 THEN 0.9 ELSE floor(score::DECIMAL(20,4) * 10) / 10 END)::DOUBLE AS band_start, fraud FROM lab)
SELECT band_start, count(*)::BIGINT AS n_orders, count(*) FILTER (WHERE fraud)::BIGINT AS n_fraud,
       {M.sql_ratio('count(*) FILTER (WHERE fraud)', 'count(*)', 4)} AS fraud_rate
FROM b GROUP BY 1
"""

PRECISION_AT_K_SQL = f"""
WITH {_SQL_LABELLED},
r AS (SELECT fraud, row_number() OVER (ORDER BY score DESC, order_date DESC, order_id ASC) AS rk FROM lab),
k AS (SELECT unnest([100, 1000, 10000])::BIGINT AS k),
c AS (SELECT k.k, count(r.rk)::BIGINT AS n_taken, count(r.rk) FILTER (WHERE r.fraud)::BIGINT AS n_fraud
      FROM k LEFT JOIN r ON r.rk <= k.k GROUP BY k.k)
SELECT k, n_taken, n_fraud, {M.sql_ratio('n_fraud', 'n_taken', 4)} AS precision FROM c
"""

THRESHOLD_CALIBRATION_SQL = f"""
WITH {_SQL_LABELLED},
t AS (SELECT i FROM range(0, 101) r(i)),
c AS (SELECT t.i, count(*) FILTER (WHERE lab.score >= t.i / 100.0 AND fraud) AS tp,
             count(*) FILTER (WHERE lab.score >= t.i / 100.0 AND NOT fraud) AS fp,
             count(*) FILTER (WHERE NOT (lab.score >= t.i / 100.0) AND fraud) AS fn
      FROM t LEFT JOIN lab ON true GROUP BY t.i)
SELECT (i / 100.0)::DOUBLE AS threshold, {M.sql_ratio('tp', 'tp + fp', 4)} AS precision,
       {M.sql_ratio('tp', 'tp + fn', 4)} AS recall, {M.sql_ratio('2 * tp', '2 * tp + fp + fn', 4)} AS f1
FROM c ORDER BY (CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END) DESC, i ASC LIMIT 1
"""

CUSTOMER_FRAUD_HISTORY_SQL = f"""
WITH {C.SQL_CURRENT_ORDERS}, {C.SQL_FRAUD_ORDERS}
SELECT o.customer_id, count(*)::BIGINT AS n_orders, count(fo.order_id)::BIGINT AS n_fraud_orders,
       {M.sql_ratio('count(fo.order_id)', 'count(*)', 4)} AS fraud_share,
       max(fo.last_fraud_reported_at) AS last_fraud_reported_at
FROM cur_orders o LEFT JOIN fraud_orders fo ON o.order_id = fo.order_id
WHERE o.customer_id IS NOT NULL GROUP BY o.customer_id HAVING count(fo.order_id) > 0
"""

COUNTRY_MISMATCH_FRAUD_RATE_SQL = f"""
WITH {C.SQL_CURRENT_SIGNALS}, {C.SQL_FRAUD_ORDERS},
x AS (SELECT CASE WHEN s.ip_country IS NULL OR s.billing_country IS NULL THEN 'unknown'
                  WHEN upper(trim(s.ip_country)) = upper(trim(s.billing_country)) THEN 'same'
                  ELSE 'different' END AS country_match,
             fo.order_id IS NOT NULL AS fraud
      FROM cur_signals s JOIN (SELECT DISTINCT order_id FROM shop_orders) o ON s.order_id = o.order_id
      LEFT JOIN fraud_orders fo ON s.order_id = fo.order_id)
SELECT country_match, count(*)::BIGINT AS n_orders, count(*) FILTER (WHERE fraud)::BIGINT AS n_fraud,
       {M.sql_ratio('count(*) FILTER (WHERE fraud)', 'count(*)', 4)} AS fraud_rate
FROM x GROUP BY country_match
"""
