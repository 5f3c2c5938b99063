"""Data-quality reports on the raw landing-zone tables.

These find restated, repeated, late, misspelt and out-of-domain rows. Each
is a set-based query: exact copies are collapsed with an aggregation first
(which runs partially before the shuffle, so a key with very many copies
never lands whole in one task), and windows run only over the few distinct
versions of one order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderrisk.functions import risk as R
from orderrisk.functions.text import expected_sku, normalized
from orderrisk.operators.versions import first_and_latest_rows, latest_rows
from orderrisk.plans import common as C


def sku_consistency_check(products: DataFrame) -> DataFrame:
    """Products whose stock code is missing or breaks the SKU rule."""
    exp = expected_sku()
    return (products.where(F.col("sku").isNull() | (F.col("sku") != exp))
            .select("product_id", "sku", exp.alias("expected_sku")))


def customer_conflicts(customers: DataFrame) -> DataFrame:
    """Customer ids with two or more distinct records, with the distinct
    emails and tiers they carry."""
    versions = customers.groupBy(*customers.columns).agg(F.count(F.lit(1)).alias("n"))
    return (versions.groupBy("customer_id")
            .agg(F.sum("n").cast("long").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_versions"),
                 F.array_sort(F.collect_set("email")).alias("emails"),
                 F.array_sort(F.collect_set("loyalty_tier")).alias("tiers"))
            .where(F.col("n_versions") >= 2))


def signal_coverage(orders: DataFrame, signals: DataFrame) -> DataFrame:
    """One row measuring how signals cover orders."""
    per_signal_order = (signals.groupBy(*signals.columns).agg(F.count(F.lit(1)).alias("n"))
                        .groupBy("order_id")
                        .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
                        .withColumn("in_signals", F.lit(True)))
    ords = C.order_ids(orders).withColumn("in_orders", F.lit(True))
    both = ords.join(per_signal_order, "order_id", "full")
    in_o = F.coalesce(F.col("in_orders"), F.lit(False))
    in_s = F.coalesce(F.col("in_signals"), F.lit(False))
    return both.agg(
        F.count_if(in_o).alias("n_orders"),
        F.count_if(in_o & ~in_s).alias("n_orders_without_signal"),
        F.count_if(in_s & ~in_o).alias("n_signal_orders_unknown"),
        F.count_if(F.col("n_versions") >= 2).alias("n_orders_rescored"),
        F.coalesce(F.sum(F.col("n_rows") - F.col("n_versions")), F.lit(0)).cast("long")
        .alias("n_repeated_signal_rows"),
    )


def late_arrivals(orders: DataFrame, signals: DataFrame, limit_days: int = 1) -> DataFrame:
    """Order and signal rows that arrived more than ``limit_days`` after the
    order was placed, with the lag in hours."""
    def lag_hours(ts: str, placed: str) -> F.Column:
        return F.timestamp_diff("MICROSECOND", F.col(placed), F.col(ts)).cast("double") / 3.6e9

    def late(df: DataFrame) -> DataFrame:
        return (df.where(F.col("ingested_at") > F.col("order_date") + F.expr(f"INTERVAL {limit_days} DAYS"))
                .select("table_name", "order_id", "ingested_at", "order_date",
                        lag_hours("ingested_at", "order_date").alias("lag_hours")))

    order_rows = (orders.select("order_id", "order_date", "ingested_at").distinct()
                  .withColumn("table_name", F.lit("shop_orders")))
    placed = orders.groupBy("order_id").agg(F.min("order_date").alias("order_date"))
    signal_rows = (signals.select("order_id", "ingested_at").distinct()
                   .join(placed, "order_id", "inner")
                   .withColumn("table_name", F.lit("fraud_signals")))
    return late(order_rows).unionByName(late(signal_rows))


TEXT_COLUMNS = (
    ("shop_orders", "order_status"), ("shop_orders", "payment_method"),
    ("products", "category"), ("customers", "country"), ("customers", "loyalty_tier"),
    ("fraud_signals", "ip_country"), ("fraud_signals", "billing_country"),
)


def text_variant_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Raw values of coded text columns that share a normalised form with
    another raw value in the same column, with their row counts."""
    parts = []
    for table in dict.fromkeys(t for t, _ in TEXT_COLUMNS):
        cols = [c for t, c in TEXT_COLUMNS if t == table]
        # One scan per table: its coded columns unpivoted into (column, value).
        pairs = ", ".join(f"'{c}', {c}" for c in cols)
        unpivoted = tables[table].selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, raw_value)")
        parts.append(unpivoted.where(F.col("raw_value").isNotNull())
                     .groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(table).alias("table_name"), "column_name", "raw_value",
                             normalized("raw_value").alias("normalized"), "n_rows"))
    values = reduce(DataFrame.unionByName, parts)
    # Windows run over the handful of spellings of one normalised value.
    spellings = F.count(F.lit(1)).over(Window.partitionBy("table_name", "column_name", "normalized"))
    return values.withColumn("_k", spellings).where(F.col("_k") >= 2).drop("_k")


def signal_domain_check(signals: DataFrame) -> DataFrame:
    """Distinct signal rows with a flag outside {0, 1} or a score that is
    null, NaN, infinite, below 0 or above 1; problems sorted by name."""
    p = F.col("payment_risk_score")

    def bad_flag(c: str) -> F.Column:
        return F.col(c).isNull() | ~F.col(c).isin(0, 1)

    bad_score = p.isNull() | F.isnan(p) | (p < 0) | (p > 1)
    problems = F.array_compact(F.array(
        F.when(bad_flag("device_change_flag"), F.lit("device_change_flag")),
        F.when(bad_flag("high_value_flag"), F.lit("high_value_flag")),
        F.when(bad_score, F.lit("payment_risk_score"))))
    return (signals.select("order_id", "ingested_at", problems.alias("problems"))
            .where(F.size("problems") > 0)
            .dropDuplicates(["order_id", "ingested_at"]))


def high_value_flag_audit(orders: DataFrame, signals: DataFrame, threshold: float = 500.0) -> DataFrame:
    """Orders whose current signal's high-value flag disagrees with the
    current total tested against the threshold."""
    both = C.current_orders(orders, ("order_total",)).join(
        C.current_signals(signals, ("high_value_flag",)), "order_id", "inner")
    expected = R.high_value_flag("order_total", threshold)
    return (both.withColumn("expected_flag", expected)
            .where(~F.col("high_value_flag").eqNullSafe(F.col("expected_flag")))
            .select("order_id", "order_total", "high_value_flag", "expected_flag"))


def order_status_transitions(orders: DataFrame) -> DataFrame:
    """Status changes between successive distinct versions of each order."""
    versions = orders.select("order_id", "ingested_at", "order_status").distinct()
    prev = F.lag("order_status").over(Window.partitionBy("order_id").orderBy("ingested_at"))
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("ingested_at")) == 1
    steps = versions.select(prev.alias("from_status"), F.col("order_status").alias("to_status"),
                            first.alias("is_first"))
    return (steps.where(~F.col("is_first") & ~F.col("from_status").eqNullSafe(F.col("to_status")))
            .groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("n_transitions")))


def rescored_level_changes(signals: DataFrame) -> DataFrame:
    """Orders whose weighted level differs between first and latest signal."""
    fl = first_and_latest_rows(signals, "order_id", "ingested_at", R.SIGNAL_COLUMNS)
    f = [F.col(f"first_{c}") for c in R.SIGNAL_COLUMNS]
    l_ = [F.col(f"latest_{c}") for c in R.SIGNAL_COLUMNS]
    return (fl.where(F.col("n_versions") >= 2)
            .select("order_id",
                    R.fraud_risk_score(*f).alias("first_score"), R.weighted_level(*f).alias("first_level"),
                    R.fraud_risk_score(*l_).alias("latest_score"), R.weighted_level(*l_).alias("latest_level"))
            .where(F.col("first_level") != F.col("latest_level")))


def order_dedup_latest(orders: DataFrame) -> DataFrame:
    """The current version of every order, all columns unchanged."""
    return latest_rows(orders, "order_id").select(*orders.columns)


def signal_dedup_latest(signals: DataFrame) -> DataFrame:
    """The current risk assessment of every order id in the signal feed."""
    return latest_rows(signals, "order_id").select(*signals.columns)


def customer_current_record(customers: DataFrame) -> DataFrame:
    """One current record per customer id, cleaned for use as a dimension.

    The export marks no version order, so the record appearing last in the
    export (greatest file modification time, then file, then row position;
    for a frame not read from files, its row order) is taken as current. Text is trimmed, emails lower-cased, tiers
    title-cased and sign-up dates parsed from the ISO, day-first and
    slash-ISO spellings (invalid dates become null). ``n_records`` counts
    the rows the customer had.
    """
    try:
        customers.select("_metadata.row_index")
        pos = F.struct(F.col("_metadata.file_modification_time"), F.col("_metadata.file_path"),
                       F.col("_metadata.row_index"))
    except AnalysisException:
        # Not read from files: the frame's own row order stands in.
        pos = F.struct(F.monotonically_increasing_id())
    rec = F.struct(*[F.col(c) for c in customers.columns if c != "customer_id"])
    cur = (customers.select("customer_id", rec.alias("rec"), pos.alias("pos"))
           .groupBy("customer_id")
           .agg(F.max_by("rec", "pos").alias("rec"), F.count(F.lit(1)).alias("n_records")))
    raw_date = F.trim(F.col("rec.signup_date"))
    signup = F.coalesce(
        F.when(raw_date.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(raw_date, "yyyy-MM-dd")),
        F.when(raw_date.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(raw_date, "dd/MM/yyyy")),
        F.when(raw_date.rlike(r"^\d{4}/\d{2}/\d{2}$"), F.try_to_date(raw_date, "yyyy/MM/dd")))
    return cur.select(
        "customer_id",
        F.regexp_replace(F.trim("rec.full_name"), r"\s+", " ").alias("full_name"),
        F.lower(F.trim("rec.email")).alias("email"),
        signup.alias("signup_date"),
        F.trim("rec.country").alias("country"),
        F.initcap(F.trim("rec.loyalty_tier")).alias("loyalty_tier"),
        "n_records")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_A = ("payment_risk_score", "high_value_flag", "device_change_flag")

SKU_CONSISTENCY_SQL = """
SELECT product_id, sku, 'SKU' || (product_id + 1000)::VARCHAR AS expected_sku FROM products
WHERE sku IS NULL OR sku <> 'SKU' || (product_id + 1000)::VARCHAR
"""

CUSTOMER_CONFLICTS_SQL = """
WITH v AS (SELECT customer_id, email, loyalty_tier, count(*) AS n FROM customers
           GROUP BY customer_id, full_name, email, signup_date, country, loyalty_tier)
SELECT customer_id, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions,
       list_sort(list_distinct(list(email))) AS emails, list_sort(list_distinct(list(loyalty_tier))) AS tiers
FROM v GROUP BY customer_id HAVING count(*) >= 2
"""

SIGNAL_COVERAGE_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM shop_orders),
v AS (SELECT order_id, count(*) AS n FROM fraud_signals
      GROUP BY order_id, ip_country, billing_country, device_change_flag, high_value_flag,
               payment_risk_score, ingested_at),
s AS (SELECT order_id, sum(n) AS n_rows, count(*) AS n_versions FROM v GROUP BY order_id)
SELECT (SELECT count(*) FROM o)::BIGINT AS n_orders,
       (SELECT count(*) FROM o WHERE order_id NOT IN (SELECT order_id FROM s))::BIGINT AS n_orders_without_signal,
       (SELECT count(*) FROM s WHERE order_id NOT IN (SELECT order_id FROM o))::BIGINT AS n_signal_orders_unknown,
       (SELECT count(*) FROM s WHERE n_versions >= 2)::BIGINT AS n_orders_rescored,
       (SELECT coalesce(sum(n_rows - n_versions), 0) FROM s)::BIGINT AS n_repeated_signal_rows
"""

LATE_ARRIVALS_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date, ingested_at FROM shop_orders),
placed AS (SELECT order_id, min(order_date) AS order_date FROM shop_orders GROUP BY order_id),
s AS (SELECT DISTINCT f.order_id, f.ingested_at, p.order_date
      FROM fraud_signals f JOIN placed p ON f.order_id = p.order_id)
SELECT 'shop_orders' AS table_name, order_id, ingested_at, order_date,
       (epoch_us(ingested_at) - epoch_us(order_date)) / 3600000000.0 AS lag_hours
FROM o WHERE ingested_at > order_date + INTERVAL 1 DAY
UNION ALL
SELECT 'fraud_signals', order_id, ingested_at, order_date,
       (epoch_us(ingested_at) - epoch_us(order_date)) / 3600000000.0
FROM s WHERE ingested_at > order_date + INTERVAL 1 DAY
"""

TEXT_VARIANT_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (
  SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS raw_value, upper(trim({c})) AS normalized,
         count(*)::BIGINT AS n_rows
  FROM {t} WHERE {c} IS NOT NULL GROUP BY {c})
  QUALIFY count(*) OVER (PARTITION BY normalized) >= 2"""
    for t, c in TEXT_COLUMNS)

SIGNAL_DOMAIN_SQL = """
SELECT DISTINCT order_id, ingested_at, problems FROM (
  SELECT order_id, ingested_at, list_filter([
      CASE WHEN device_change_flag IS NULL OR device_change_flag NOT IN (0, 1) THEN 'device_change_flag' END,
      CASE WHEN high_value_flag IS NULL OR high_value_flag NOT IN (0, 1) THEN 'high_value_flag' END,
      CASE WHEN payment_risk_score IS NULL OR isnan(payment_risk_score) OR payment_risk_score < 0
                OR payment_risk_score > 1 THEN 'payment_risk_score' END], lambda x: x IS NOT NULL) AS problems
  FROM fraud_signals)
WHERE len(problems) > 0
"""

HIGH_VALUE_FLAG_AUDIT_SQL = f"""
WITH {C.SQL_CURRENT_ORDERS}, {C.SQL_CURRENT_SIGNALS},
j AS (SELECT o.order_id, o.order_total, s.high_value_flag,
             (CASE WHEN o.order_total IS NULL THEN NULL WHEN o.order_total > 500.0 THEN 1 ELSE 0 END)::BIGINT AS expected_flag
      FROM cur_orders o JOIN cur_signals s ON o.order_id = s.order_id)
SELECT * FROM j WHERE high_value_flag IS DISTINCT FROM expected_flag
"""

ORDER_STATUS_TRANSITIONS_SQL = """
WITH v AS (SELECT DISTINCT order_id, ingested_at, order_status FROM shop_orders),
s AS (SELECT lag(order_status) OVER w AS from_status, order_status AS to_status,
             row_number() OVER w AS rn
      FROM v WINDOW w AS (PARTITION BY order_id ORDER BY ingested_at))
SELECT from_status, to_status, count(*)::BIGINT AS n_transitions FROM s
WHERE rn > 1 AND from_status IS DISTINCT FROM to_status GROUP BY 1, 2
"""

RESCORED_LEVEL_CHANGES_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM fraud_signals),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at) AS rn_first,
             row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn_last,
             count(*) OVER (PARTITION BY order_id) AS n FROM v),
f AS (SELECT order_id, {R.sql_score(*_A)} AS first_score, {R.sql_weighted_level(*_A)} AS first_level
      FROM r WHERE rn_first = 1 AND n >= 2),
l AS (SELECT order_id, {R.sql_score(*_A)} AS latest_score, {R.sql_weighted_level(*_A)} AS latest_level
      FROM r WHERE rn_last = 1 AND n >= 2)
SELECT f.order_id, first_score, first_level, latest_score, latest_level
FROM f JOIN l ON f.order_id = l.order_id WHERE first_level <> latest_level
"""

ORDER_DEDUP_LATEST_SQL = f"""
WITH {C.SQL_CURRENT_ORDERS} SELECT * FROM cur_orders
"""

SIGNAL_DEDUP_LATEST_SQL = f"""
WITH {C.SQL_CURRENT_SIGNALS} SELECT * FROM cur_signals
"""
