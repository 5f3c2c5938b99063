"""Jobs whose results SQL cannot state: checked against a brute-force
version, an exact round trip, or their own invariants."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
from pyspark.sql import functions as F

from orderrisk import jobs
from orderrisk.plans import quality
from orderrisk.schema import SPECS
from orderrisk.sources import csv


def test_customer_current_record_takes_the_last_record(spark, data_root):
    d = os.path.join(data_root, "odd")
    got = {r["customer_id"]: r for r in jobs.customer_current_record(spark, d).collect()}
    raw = pd.read_parquet(os.path.join(d, "customers.parquet"))
    last = raw.groupby("customer_id").tail(1).set_index("customer_id")
    counts = raw.groupby("customer_id").size()
    assert set(got) == set(last.index)
    for cid, row in got.items():
        want = last.loc[cid]
        assert row["n_records"] == counts[cid]
        email = want["email"]
        assert row["email"] == (None if email is None else email.strip().lower())
        tier = want["loyalty_tier"]
        assert row["loyalty_tier"] == (None if tier is None else tier.strip().capitalize())


def test_customer_current_record_parses_date_spellings(spark):
    # Made-up customer rows with the accepted date spellings and bad ones.
    rows = [(1, "A", "a@x", "2024-02-29", "X", "gold"), (2, "B", "b@x", "29/02/2024", "X", "GOLD"),
            (3, "C", "c@x", "2024/02/29", "X", "Gold"), (4, "D", "d@x", "2023-02-29", "X", "gold"),
            (5, "E", "e@x", "n/a", "X", None)]
    df = spark.createDataFrame(rows, SPECS["customers"].schema)
    out = {r["customer_id"]: r["signup_date"] for r in quality.customer_current_record(df).collect()}
    assert out[1] == out[2] == out[3] == dt.date(2024, 2, 29)
    assert out[4] is None and out[5] is None


def test_csv_export_round_trips_exactly(spark, data_root):
    d = os.path.join(data_root, "odd")
    orders = spark.read.schema(SPECS["shop_orders"].schema).parquet(os.path.join(d, "shop_orders.parquet"))
    lines = jobs.csv_export(spark, d)
    assert lines.count() == orders.count()
    assert lines.where(F.col("line").contains("E-") | F.col("line").contains("E+")).count() == 0
    path = os.path.join(spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:"),
                        "orderrisk", "csv_export", "shop_orders.csv")
    back = csv.scan_csv(spark, path, orders.columns).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in SPECS["shop_orders"].schema.fields])

    def canon(rows):
        return sorted((tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)
                       for r in rows), key=repr)
    assert canon(back.collect()) == canon(orders.collect())


def test_audit_record_is_one_utc_row(spark, data_root):
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = jobs.audit_record(spark, os.path.join(data_root, "sf0.001")).collect()
    after = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    assert len(rows) == 1
    r = rows[0]
    assert (r["id"], r["action"]) == (1, "load_dataset")
    assert r["detail"] == ("Loaded CSVs: customers.csv, products.csv, shop_orders.csv, "
                           "order_items.csv, fraud_signals.csv")
    assert before - dt.timedelta(seconds=5) <= r["timestamp"] <= after + dt.timedelta(seconds=5)


def test_nightly_batch_stores_every_output(spark, data_root):
    out = {r["output"]: r for r in jobs.nightly_fraud_batch(spark, os.path.join(data_root, "sf0.001"))
           .collect()}
    assert set(out) == {"fraud_report", "top_risk_report", "risk_distribution", "top_high_risk_customers"}
    assert out["top_risk_report"]["row_count"] == 25 and out["top_high_risk_customers"]["row_count"] == 10
    assert 1 <= out["risk_distribution"]["row_count"] <= 3
    assert out["fraud_report"]["row_count"] >= out["top_risk_report"]["row_count"]


def test_generator_jobs_follow_the_tables_sizes(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    customers = spark.read.parquet(os.path.join(d, "customers.parquet"))
    n = customers.select("customer_id").distinct().count()
    gen = jobs.generate_customers(spark, d)
    assert gen.count() == n and gen.agg(F.min("customer_id"), F.max("customer_id")).first()[:] == (1, n)
    counts = {r["table_name"]: r["row_count"] for r in jobs.synthetic_dataset_generation(spark, d).collect()}
    orders = spark.read.parquet(os.path.join(d, "shop_orders.parquet")).select("order_id").distinct().count()
    assert counts["orders"] == counts["fraud_signals"] == orders
    assert orders <= counts["order_items"] <= 4 * orders
