"""Published and incremental loads against loads made afresh, and load
comparison against a comparison row by row."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from orderrisk import jobs
from orderrisk.plans import published
from orderrisk.sources.tables import read_tables
from tests.oracle import duck_rows

DAY = dt.datetime(2025, 3, 1)


def test_report_over_a_published_load_keeps_every_order_and_line(spark, data_root):
    for dataset in ("sf0.001", "odd"):
        data_dir = os.path.join(data_root, dataset)
        rows = jobs.published_fraud_report(spark, data_dir).collect()
        assert len({(r["order_id"], r["item_id"]) for r in rows}) == len(rows)
        _, want = duck_rows(data_dir, """
            WITH o AS (SELECT DISTINCT order_id FROM shop_orders),
                 l AS (SELECT DISTINCT item_id, order_id, product_id FROM order_items)
            SELECT o.order_id, l.item_id, p.category FROM o LEFT JOIN l USING (order_id) LEFT JOIN products p USING (product_id)""")
        assert {(r["order_id"], r["item_id"], r["product_category"]) for r in rows} == set(want)
        _, known = duck_rows(data_dir, "SELECT DISTINCT customer_id, full_name, country FROM customers")
        known = set(known)
        ids = {k[0] for k in known}
        assert all((r["customer_id"], r["full_name"], r["customer_country"]) in known if r["customer_id"] in ids
                   else r["full_name"] is None for r in rows)


def test_summary_counts_the_loads_own_audit_log(spark, data_root, tmp_path):
    tables = read_tables(spark, os.path.join(data_root, "sf0.001"), "customers", "products", "shop_orders",
                         "order_items", "fraud_signals")
    published.published_fraud_report(spark, tables, str(tmp_path))
    summary = spark.read.parquet(f"{tmp_path}/summaries/*").first()
    assert summary["audit_log_rows"] == 1
    assert summary["shop_orders_rows"] == tables["shop_orders"].select("order_id").distinct().count()


def _day(n):
    return DAY + dt.timedelta(days=n)


def test_load_changes_by_key_and_column(spark):
    schema = "order_id long, order_total double, order_status string, ingested_at timestamp_ntz"
    old = spark.createDataFrame([(1, 1.0, "a", DAY), (2, math.nan, None, DAY), (3, 1.0, "a", DAY), (4, None, "a", DAY)], schema)
    new = spark.createDataFrame([(1, 1.0, "A", DAY), (2, math.nan, None, _day(1)), (4, 0.0, "a ", DAY), (5, 1.0, "a", DAY)], schema)
    got = published.load_changes({"shop_orders": old}, {"shop_orders": new}, ("shop_orders",)).collect()
    assert sorted(tuple(r)[1:] for r in got) == [
        (1, "changed", ["order_status"]), (3, "removed", []), (4, "changed", ["order_status", "order_total"]), (5, "added", [])]
    back = published.load_changes({"shop_orders": new}, {"shop_orders": old}, ("shop_orders",))
    assert sorted(r["key"] for r in back.where(F.col("change") == "added").collect()) == [3]
