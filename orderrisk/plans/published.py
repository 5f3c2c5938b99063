"""Published loads: current records of all tables, reports made from them
alone, and what changed between two loads."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderrisk.operators.integrity import union_all
from orderrisk.operators.versions import latest_rows
from orderrisk.plans import loading, report, revenue
from orderrisk.schema import LOAD_ORDER, SPECS


def current_records(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The five landing tables with one row per key, values unchanged: the
    latest order and signal versions, and each customer and order line once."""
    customers = tables["customers"]
    one = F.max(F.struct(*[c for c in customers.columns if c != "customer_id"])).alias("row")
    return {
        "customers": customers.groupBy("customer_id").agg(one).select("customer_id", "row.*"),
        "products": tables["products"],
        "shop_orders": latest_rows(tables["shop_orders"]),
        "order_items": revenue.distinct_lines(tables["order_items"]),
        "fraud_signals": latest_rows(tables["fraud_signals"]),
    }


def published_fraud_report(spark: SparkSession, tables: Mapping[str, DataFrame], target_root: str) -> DataFrame:
    """Publish the current records as one load and return the item-grain fraud
    report over the newest completed load. The load's summary is stored under
    ``summaries`` by the load's name."""
    loading.publish_load({t: df.select(*SPECS[t].columns) for t, df in current_records(tables).items()},
                         target_root, LOAD_ORDER)
    load_dir = loading.latest_load(spark, target_root)
    load = loading.open_load(spark, load_dir)
    summary = revenue.load_summary_metrics(*(load[t] for t in LOAD_ORDER), audit_log=load["audit_log"])
    summary.write.parquet(os.path.join(target_root, "summaries", os.path.basename(load_dir)))
    return report.fraud_report(load["shop_orders"], load["customers"], load["order_items"], load["products"],
                               load["fraud_signals"])


# When a record arrived or was written says nothing about what it holds.
ARRIVAL_COLUMNS = ("ingested_at", "updated_at")


def load_changes(earlier: Mapping[str, DataFrame], later: Mapping[str, DataFrame],
                 tables: tuple[str, ...] = ("customers", "shop_orders", "order_items", "fraud_signals")) -> DataFrame:
    """(table_name, key, change, changed_columns) for every key that was added,
    removed or changed between two loads with one row per key. Nulls equal nulls
    and NaN equals NaN; ``ARRIVAL_COLUMNS`` don't count."""
    parts = []
    for table in tables:
        key = SPECS[table].key
        values = sorted(c for c in later[table].columns if c not in (key, *ARRIVAL_COLUMNS))
        old, new = (load[table].select(F.col(key).alias("key"), F.struct(*values).alias(side))
                    for load, side in ((earlier, "old"), (later, "new")))
        differing = F.array_compact(F.array(*[
            F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in values]))
        change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
        parts.append(old.join(new, "key", "full")
                     .select(F.lit(table).alias("table_name"), "key", change.alias("change"),
                             F.when(change == "changed", differing).otherwise(F.array().cast("array<string>"))
                             .alias("changed_columns"))
                     .where((F.col("change") != "changed") | (F.size("changed_columns") > 0)))
    return union_all(parts)
