"""Approximate and sampled views of the assessed orders.

* Distinct customers per rule level use a mergeable HyperLogLog sketch
  (``hll_sketch_agg`` with 2^14 registers, about 0.8% standard error; below
  a few thousand distinct values the sketch keeps exact coupons).
* Score quantiles use ``percentile_approx`` with accuracy 10,000, a rank
  error of 1/10,000 of the population; the answer is always a population
  value.
* Heavy customers are counted exactly with a partially aggregated
  ``groupBy``: memory per task is bounded by the keys in that task, a hot
  customer costs one row per map task, and exact counts are within any
  error bound.
* The stratified sample gives every order a seeded 64-bit hash and takes
  the k smallest hashes of each level, which is a uniform random k-subset.
  The cut is found without ranking a whole level in one task: a histogram
  of the top 16 hash bits per level (at most 65,536 rows each) locates the
  bucket holding the k-th order, and only that bucket is ranked.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderrisk.functions import risk as R
from orderrisk.functions.hashing import seeded_hash
from orderrisk.plans import common as C
from orderrisk.session import checkpoint_dir

HLL_LG_K = 14
QUANTILES = (0.5, 0.9, 0.99, 0.999)
QUANTILE_ACCURACY = 10_000


def _assessed_levels(orders: DataFrame, signals: DataFrame, order_columns=()) -> DataFrame:
    return C.orders_with_signal(orders, signals, order_columns).withColumn(
        "rule_level", R.rule_level())


def approx_distinct_customers_by_level(orders: DataFrame, signals: DataFrame) -> DataFrame:
    """Estimated distinct customers per rule level of assessed orders."""
    lv = _assessed_levels(orders, signals, ("customer_id",))
    return (lv.where(F.col("customer_id").isNotNull())
            .groupBy(F.col("rule_level").alias("fraud_risk_level"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", HLL_LG_K)).alias("n_customers"))
            .unionByName(
                # Levels whose orders all lack a customer still get a row (0).
                lv.where(F.col("customer_id").isNull())
                .select(F.col("rule_level").alias("fraud_risk_level")).distinct()
                .withColumn("n_customers", F.lit(0).cast("long")))
            .groupBy("fraud_risk_level").agg(F.max("n_customers").alias("n_customers")))


def approx_score_quantiles(signals: DataFrame) -> DataFrame:
    """Approximate quantiles of the weighted score over signalled orders."""
    scores = C.current_signals(signals).select(R.fraud_risk_score().alias("score"))
    qs = F.percentile_approx("score", list(QUANTILES), QUANTILE_ACCURACY)
    return (scores.agg(qs.alias("v"))
            .select(F.posexplode("v").alias("i", "score"))
            .select(F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("i") + 1)
                    .alias("quantile"), "score"))


def approx_heavy_customers(orders: DataFrame, signals: DataFrame, share: float = 0.005) -> DataFrame:
    """Customers holding at least ``share`` of the rule-HIGH orders."""
    high = (C.orders_with_signal(orders, signals, ("customer_id",))
            .where(R.rule_high() & F.col("customer_id").isNotNull()))
    checkpoint_dir(orders.sparkSession)
    per_customer = (high.groupBy("customer_id").agg(F.count(F.lit(1)).alias("est_high_orders"))
                    .checkpoint(eager=True))
    total = per_customer.agg(F.sum("est_high_orders")).first()[0] or 0
    return per_customer.where(F.col("est_high_orders") >= F.lit(total * share))


def stratified_order_sample(orders: DataFrame, signals: DataFrame, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    """Exactly ``max(1, ceil(fraction * N))`` distinct orders per rule level,
    uniformly at random and reproducible for a seed."""
    pop = (_assessed_levels(orders, signals).select("order_id", "rule_level")
           .withColumn("h", seeded_hash(seed, "sample", F.col("order_id")))
           .withColumn("b", (F.shiftright(F.col("h"), 48) + 32768).cast("int")))
    hist = pop.groupBy("rule_level", "b").agg(F.count(F.lit(1)).alias("n"))
    per_level = Window.partitionBy("rule_level")
    upto = per_level.orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    need = F.greatest(F.lit(1), F.ceil(F.col("total").cast("decimal(20,0)")
                                       * F.lit(Decimal(str(fraction))))).cast("long")
    cuts = (hist.withColumn("cum", F.sum("n").over(upto))
            .withColumn("total", F.sum("n").over(per_level))
            .withColumn("k", need)
            .where(F.col("cum") >= F.col("k"))
            .groupBy("rule_level")
            .agg(F.min_by(F.struct((F.col("cum") - F.col("n")).alias("below"), F.col("b")), "b")
                 .alias("c"), F.first("k").alias("k"))
            .select("rule_level", F.col("c.b").alias("cut_b"), (F.col("k") - F.col("c.below"))
                    .alias("take")))
    # At most one row per level: broadcast.
    tagged = pop.join(F.broadcast(cuts), "rule_level")
    below = tagged.where(F.col("b") < F.col("cut_b"))
    edge = tagged.where(F.col("b") == F.col("cut_b"))
    rank = F.row_number().over(Window.partitionBy("rule_level").orderBy("h", "order_id"))
    edge_taken = edge.withColumn("r", rank).where(F.col("r") <= F.col("take"))
    return (below.select("order_id", "rule_level")
            .unionByName(edge_taken.select("order_id", "rule_level")))


APPROX_EXACT_DISTINCT_SQL = f"""
WITH {C.SQL_ASSESSED}
SELECT {R.sql_rule_level()} AS fraud_risk_level, count(DISTINCT customer_id)::BIGINT AS n_customers
FROM assessed GROUP BY 1
"""
