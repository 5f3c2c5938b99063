"""Exact top-k by risk with a bounded merge.

``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: every map task
keeps its own top k and one task merges them, so the merge reads up to
``k x partitions`` rows. The candidates are therefore cut first, by counts
per score, then per day within the lowest score needed, then per second
within that day. Only rows at or above all three cuts enter the top-k, so
ties at one score don't fill the merge. The result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderrisk.session import checkpoint_dir


def candidates(scored: DataFrame, k: int, score: str, date: str) -> DataFrame:
    """Rows that can be among the first ``k`` by score and date descending:
    all that rank above the second in which the k-th row falls, and those of
    that second. Null dates rank last."""
    day = F.coalesce(F.datediff(date, F.lit("1970-01-01")), F.lit(-10**9))
    second = F.coalesce((F.hour(date) * 3600 + F.minute(date) * 60 + F.second(date)), F.lit(-1))
    tied, left, cuts = scored, k, []
    for level in (F.col(score), day, second):
        # Bounded counts: 4-place scores, days, seconds of one day.
        counts = tied.groupBy(level.alias("value")).agg(F.count(F.lit(1)).alias("n"))
        cut = (counts.withColumn("upto", F.sum("n").over(Window.orderBy(F.desc("value"))))
               .where(F.col("upto") >= left).orderBy("upto").first())
        if cut is None:  # fewer than k rows
            return scored
        cuts.append((level, cut["value"]))
        left -= cut["upto"] - cut["n"]
        tied = tied.where(level == F.lit(cut["value"]))
    wanted = F.lit(True)
    for level, value in reversed(cuts):
        wanted = (level > F.lit(value)) | ((level == F.lit(value)) & wanted)
    return scored.where(wanted)


def riskiest(scored: DataFrame, k: int, score: str = "fraud_risk_score",
             date: str = "order_date", key: str = "order_id") -> DataFrame:
    """The first ``k`` rows by score descending, date descending, key ascending."""
    checkpoint_dir(scored.sparkSession)
    # Materialise the (narrow) scored rows once in the shared checkpoint
    # folder so the counts and the top-k do not all recompute them.
    scored = scored.checkpoint(eager=True)
    return (candidates(scored, k, score, date)
            .orderBy(F.col(score).desc(), F.col(date).desc(), F.col(key).asc()).limit(k))
