"""Structured Streaming jobs over arriving landing-zone files.

Each job reads a folder of Parquet files as a stream with the table's
declared schema (never inferred), records progress in a checkpoint folder
so a stopped job resumes where it left off, and writes idempotently:

* ``ingest_signals``: append-only copy into a Parquet sink; the file sink's
  commit log writes each input file's rows exactly once across restarts.
* ``score_orders``: upsert the latest order and signal versions into keyed
  tables and rescore only the touched key buckets.
* ``risk_distribution``: latest signal per order in a keyed table plus
  per-bucket level counts, recomputed only for touched buckets, so a
  rescored order moves from its old level to its new one.
  Both store each micro-batch as it comes and upsert all that a run brought
  at once, so the tables are rewritten once a run, however many files arrive.
* ``daily_order_counts``: distinct (day, order, on-time) pairs per
  micro-batch into a day-partitioned table; days emit once closed.
* ``high_risk_alerts``: one alert per order in order-id buckets, from its
  earliest rule-HIGH signal, in whatever order the files arrive.
* ``enrich_chargebacks``: stream-static join of chargebacks with current
  order totals and weighted levels.

Jobs run with ``trigger(availableNow=True)``: they process what has arrived
and stop, which is how a scheduled run uses them; a long-running service
uses a processing-time trigger with the same code.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderrisk.functions import risk as R
from orderrisk.operators.merge import (BUCKET, bucket_of, is_stored, merge_latest, overwrite_buckets,
                                       read_keyed, touched, touched_buckets, write_keyed)
from orderrisk.functions.text import ntz_literal
from orderrisk.plans import common as C
from orderrisk.schema import CHARGEBACKS, FRAUD_SIGNALS, SHOP_ORDERS
from orderrisk.session import checkpoint_dir
from orderrisk.sources.store import stored_rows


# Tables that only the job itself reads need no replaced files.
UNSHARED = dt.timedelta(0)


def _stream(spark: SparkSession, schema, source: str, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _ensure_keyed(spark: SparkSession, path: str, schema, key: str, buckets: int) -> None:
    """Create an empty keyed table at ``path`` on first use."""
    if not is_stored(spark, path):
        write_keyed(spark.createDataFrame([], schema), path, key, buckets)


def _gather(stream: DataFrame, root: str, name: str) -> tuple[DataFrame | None, Callable[[], None]]:
    """Store what arrives, batch by batch. Returns the rows that no run has
    finished with yet (None: there are none), and what to call once they are:
    until then, later runs get them again."""
    spark = stream.sparkSession
    arrived, finished = f"{root}/arrived/{name}", f"{root}/finished/{name}"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{arrived}/batch={batch_id}")

    _run(stream.writeStream.foreachBatch(on_batch), f"{root}/_checkpoints/{name}")
    rows, done = stored_rows(spark, arrived), stored_rows(spark, finished)
    last = rows.agg(F.max("batch")).first()[0] if rows is not None else None
    before = done.agg(F.max("batch")).first()[0] if done is not None else -1
    if last is None or last <= before:
        return None, lambda: None
    return (rows.where((F.col("batch") > before) & (F.col("batch") <= last)).drop("batch"),
            lambda: spark.range(last, last + 1).toDF("batch").coalesce(1).write.mode("append").parquet(finished))


# --------------------------------------------------------------------------

def ingest_signals(spark: SparkSession, source: str, sink: str, checkpoint: str,
                   files_per_trigger: int | None = None) -> DataFrame:
    """Append every arriving signal file's rows to the sink exactly once."""
    stream = _stream(spark, FRAUD_SIGNALS, source, files_per_trigger)
    _run(stream.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return spark.read.schema(FRAUD_SIGNALS).parquet(sink)


# --------------------------------------------------------------------------

SCORED_COLUMNS = ("order_id", "customer_id", "order_date", "order_total", "fraud_risk_score",
                  "weighted_level", "rule_level")
ORDER_STATE = ("order_id", "customer_id", "order_date", "order_total", "ingested_at")
SIGNAL_STATE = ("order_id", "payment_risk_score", "high_value_flag", "device_change_flag",
                "ingested_at")


def score_orders(spark: SparkSession, orders_source: str, signals_source: str, root: str,
                 buckets: int = 64, files_per_trigger: int | None = None) -> DataFrame:
    """Keep one current scored row per order present in both streams."""
    orders_path, signals_path = f"{root}/orders_current", f"{root}/signals_current"
    sink = f"{root}/scored"
    order_schema = spark.createDataFrame([], SHOP_ORDERS).select(*ORDER_STATE).schema
    signal_schema = spark.createDataFrame([], FRAUD_SIGNALS).select(*SIGNAL_STATE).schema
    _ensure_keyed(spark, orders_path, order_schema, "order_id", buckets)
    _ensure_keyed(spark, signals_path, signal_schema, "order_id", buckets)
    empty_scored = spark.createDataFrame([], order_schema).select(
        "order_id", "customer_id", "order_date", "order_total",
        F.lit(None).cast("double").alias("fraud_risk_score"),
        F.lit(None).cast("string").alias("weighted_level"),
        F.lit(None).cast("string").alias("rule_level"))
    _ensure_keyed(spark, sink, empty_scored.schema, "order_id", buckets)

    def rescore(hit: list[int]) -> None:
        o = touched(spark, orders_path, hit, order_schema).select(*ORDER_STATE[:-1], BUCKET)
        s = touched(spark, signals_path, hit, signal_schema).select(*SIGNAL_STATE[:-1])
        scored = (o.join(s, "order_id", "inner")
                  .select("order_id", "customer_id", "order_date", "order_total",
                          R.fraud_risk_score().alias("fraud_risk_score"),
                          R.weighted_level().alias("weighted_level"),
                          R.rule_level().alias("rule_level"), BUCKET))
        overwrite_buckets(scored, sink, hit)

    orders, orders_done = _gather(
        _stream(spark, SHOP_ORDERS, orders_source, files_per_trigger).select(*ORDER_STATE), root, "orders")
    signals, signals_done = _gather(
        _stream(spark, FRAUD_SIGNALS, signals_source, files_per_trigger).select(*SIGNAL_STATE), root, "signals")
    hit = {bucket for path, rows in ((orders_path, orders), (signals_path, signals)) if rows is not None
           for bucket in merge_latest(spark, path, rows, "order_id", "ingested_at", buckets, keep=UNSHARED)}
    rescore(sorted(hit))
    orders_done()
    signals_done()
    return read_keyed(spark, sink, empty_scored.schema).select(*SCORED_COLUMNS)


# --------------------------------------------------------------------------

def risk_distribution(spark: SparkSession, signals_source: str, root: str, buckets: int = 64,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Running count of orders per rule level of their latest signal."""
    current, counts = f"{root}/signals_current", f"{root}/level_counts"
    state_schema = spark.createDataFrame([], FRAUD_SIGNALS).select(*SIGNAL_STATE).schema
    _ensure_keyed(spark, current, state_schema, "order_id", buckets)
    counts_schema = spark.createDataFrame([], "fraud_risk_level string, n_orders long").schema
    _ensure_keyed(spark, counts, counts_schema, "fraud_risk_level", buckets)

    rows, done = _gather(
        _stream(spark, FRAUD_SIGNALS, signals_source, files_per_trigger).select(*SIGNAL_STATE), root, "signals")
    if rows is not None:
        hit = merge_latest(spark, current, rows, "order_id", "ingested_at", buckets, keep=UNSHARED)
        per_bucket = (touched(spark, current, hit, state_schema)
                      .groupBy(BUCKET, R.rule_level().alias("fraud_risk_level"))
                      .agg(F.count(F.lit(1)).alias("n_orders")))
        overwrite_buckets(per_bucket, counts, hit)
        done()
    return (read_keyed(spark, counts, counts_schema).groupBy("fraud_risk_level")
            .agg(F.sum("n_orders").cast("long").alias("n_orders"))
            .where(F.col("n_orders") > 0))


# --------------------------------------------------------------------------

def daily_order_counts(spark: SparkSession, orders_source: str, root: str, lateness_days: int = 2,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Orders per day of order date; a row is on time when it arrives at most
    ``lateness_days`` after its day ends, otherwise it counts as late.

    Each micro-batch folds its distinct (day, order, on-time) pairs into a
    day-partitioned table, rewriting only the days it touches; a day whose
    lateness allowance has passed (by the latest arrival seen) is emitted
    once to ``closed_days``. The returned counts come from the pairs."""
    pairs_path, closed_path = f"{root}/day_pairs", f"{root}/closed_days"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        day = F.date_trunc("DAY", F.col("order_date")).cast("timestamp_ntz")
        rows = batch.select("order_id", day.alias("window_start"), "ingested_at").select(
            "order_id", "window_start",
            (F.col("ingested_at") <= F.col("window_start") + F.expr(f"INTERVAL {1 + lateness_days} DAYS"))
            .alias("on_time"), "ingested_at")
        pairs = rows.groupBy("window_start", "order_id").agg(F.max("on_time").alias("on_time"))
        days = pairs.select("window_start").distinct()
        stored = stored_rows(spark, pairs_path)
        merged = pairs if stored is None else stored.join(
            F.broadcast(days), "window_start", "left_semi").unionByName(pairs)
        merged = (merged.groupBy("window_start", "order_id").agg(F.max("on_time").alias("on_time"))
                  .hint("rebalance", "window_start"))
        # Dynamic overwrite swaps the touched days in at commit, after the
        # old files were read.
        (merged.write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("window_start").parquet(pairs_path))
        latest = batch.agg(F.max("ingested_at")).first()[0]
        if latest is None:
            return
        # Days whose allowance ended by the latest arrival, and not emitted
        # yet: a range of the day partitions, so only those are read.
        close_before = ntz_literal(latest) - F.expr(f"INTERVAL {1 + lateness_days} DAYS")
        closed = stored_rows(spark, closed_path)
        emitted_upto = None if closed is None else closed.agg(F.max("window_start")).first()[0]
        pairs_now = spark.read.parquet(pairs_path).where(F.col("window_start") < close_before)
        if emitted_upto is not None:
            pairs_now = pairs_now.where(F.col("window_start") > ntz_literal(emitted_upto))
        (pairs_now.groupBy("window_start").agg(F.count_if("on_time").alias("n_orders"))
         .withColumn("emitted_batch", F.lit(batch_id))
         .write.mode("append").parquet(closed_path))

    _run(_stream(spark, SHOP_ORDERS, orders_source, files_per_trigger).writeStream
         .foreachBatch(on_batch), f"{root}/_checkpoints/orders")
    # Read with the known schema: with no input rows there are no files.
    return day_counts(spark.read.schema("order_id long, on_time boolean, window_start timestamp_ntz")
                      .parquet(pairs_path))


def day_counts(pairs: DataFrame) -> DataFrame:
    """Per day: orders with an on-time row, and orders with only late rows."""
    return (pairs.groupBy("window_start")
            .agg(F.count_if("on_time").alias("n_orders"),
                 F.count_if(~F.col("on_time")).alias("n_late_orders"))
            .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 DAYS")).alias("window_end"),
                    "n_orders", "n_late_orders"))


# --------------------------------------------------------------------------

ALERT_COLUMNS = ("order_id", "alert_at", "payment_risk_score", "device_change_flag", "high_value_flag")


def high_risk_alerts(spark: SparkSession, signals_source: str, root: str, buckets: int = 64,
                     files_per_trigger: int | None = None) -> DataFrame:
    """One alert per order, from its earliest rule-HIGH signal; never repeated.

    Alerts are stored in order-id buckets; a micro-batch reads and rewrites
    only the buckets its orders fall in. An earlier signal that arrives late
    takes the place of the order's alert; replaying a batch changes nothing."""
    alerts = f"{root}/alerts"
    alert_schema = (spark.createDataFrame([], FRAUD_SIGNALS)
                    .select("order_id", F.col("ingested_at").alias("alert_at"),
                            "payment_risk_score", "device_change_flag", "high_value_flag").schema)
    _ensure_keyed(spark, alerts, alert_schema, "order_id", buckets)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        first = (batch.where(R.rule_high())
                 .groupBy("order_id")
                 .agg(F.min_by(F.struct("ingested_at", *R.SIGNAL_COLUMNS), "ingested_at").alias("r"))
                 .select("order_id", F.col("r.ingested_at").alias("alert_at"),
                         "r.payment_risk_score", "r.device_change_flag", "r.high_value_flag")
                 .withColumn(BUCKET, bucket_of("order_id", buckets)))
        hit = touched_buckets(first, "order_id", buckets)
        known = touched(spark, alerts, hit, alert_schema).select(*ALERT_COLUMNS, BUCKET)
        earliest = (known.unionByName(first).groupBy("order_id", BUCKET)
                    .agg(F.min_by(F.struct(*ALERT_COLUMNS[1:]), "alert_at").alias("r"))
                    .select("order_id", "r.*", BUCKET))
        overwrite_buckets(earliest, alerts, hit)

    _run(_stream(spark, FRAUD_SIGNALS, signals_source, files_per_trigger).writeStream
         .foreachBatch(on_batch), f"{root}/_checkpoints/signals")
    return read_keyed(spark, alerts, alert_schema).select(*ALERT_COLUMNS)


# --------------------------------------------------------------------------

ENRICHED_COLUMNS = ("chargeback_id", "order_id", "reported_at", "reason_code", "is_fraud",
                    "order_total", "weighted_level")


def enrich_chargebacks(spark: SparkSession, chargebacks_source: str, orders: DataFrame,
                       signals: DataFrame, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Each streamed chargeback with its order's current total (null for an
    unknown order) and the weighted level of the order's current signal (no
    signal counts as LOW). The static side is materialised once, not
    recomputed for every micro-batch."""
    checkpoint_dir(spark)
    # Hash-partitioned and sorted by order id once, so each micro-batch
    # shuffles only its own chargebacks to meet the static side.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    static = (C.current_orders(orders, ("order_total",))
              .join(C.current_signals(signals).select(
                  "order_id", R.weighted_level().alias("weighted_level")), "order_id", "full")
              .repartition(n, "order_id").sortWithinPartitions("order_id")
              .checkpoint(eager=True))
    stream = _stream(spark, CHARGEBACKS, chargebacks_source, files_per_trigger)
    enriched = (stream.join(static, "order_id", "left")
                .select("chargeback_id", "order_id", "reported_at", "reason_code",
                        R.is_fraud_reason().alias("is_fraud"), "order_total",
                        F.coalesce(F.col("weighted_level"), F.lit(R.LOW)).alias("weighted_level")))
    sink = f"{root}/enriched"
    _run(enriched.writeStream.format("parquet").option("path", sink).outputMode("append"),
         f"{root}/_checkpoints/chargebacks")
    return spark.read.parquet(sink).select(*ENRICHED_COLUMNS)
