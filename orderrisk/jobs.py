"""One entry point per report: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds the landing-zone tables as ``<table>.parquet``. Each job
reads only the tables it needs and returns a lazy DataFrame; jobs that also
store a result write under the session's warehouse folder.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from orderrisk.plans import (approx, batch, generation, insights, integrity, learning, loading,
                             outcomes, published, quality, report, revenue, scoring)
from orderrisk.schema import LOAD_ORDER
from orderrisk.session import new_run_dir, warehouse_root
from orderrisk.sources import csv
from orderrisk.sources.tables import read_tables


def fraud_report_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-grain fraud report, registered as the view ``vw_order_fraud_report``."""
    t = read_tables(spark, data_dir, "shop_orders", "customers", "order_items", "products",
                    "fraud_signals")
    rep = report.fraud_report(t["shop_orders"], t["customers"], t["order_items"], t["products"],
                              t["fraud_signals"])
    return report.register_report_view(spark, rep)


def top_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 riskiest rows of the item-grain fraud report."""
    t = read_tables(spark, data_dir, "shop_orders", "customers", "order_items", "products",
                    "fraud_signals")
    return report.top_risk_report(t["shop_orders"], t["customers"], t["order_items"],
                                  t["products"], t["fraud_signals"])


def top_risk_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 riskiest current orders with their current signal and line count."""
    t = read_tables(spark, data_dir, "shop_orders", "fraud_signals", "order_items")
    return report.top_risk_orders(t["shop_orders"], t["fraud_signals"], t["order_items"])


ALL_TABLES = ("customers", "products", "shop_orders", "order_items", "fraud_signals", "chargebacks")


def _t(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    tables = read_tables(spark, data_dir, *names)
    return [tables[n] for n in names]


def _stored_location(spark: SparkSession, name: str) -> str:
    return os.path.join(warehouse_root(spark), "orderrisk", name)


# Rule-model insights ---------------------------------------------------------

def risk_distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal-order pairs per rule level with percentage, by severity."""
    signals, orders = _t(spark, data_dir, "fraud_signals", "shop_orders")
    return insights.risk_distribution(signals, orders)


def high_risk_orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-HIGH order/signal/customer triples per customer."""
    orders, signals, customers = _t(spark, data_dir, "shop_orders", "fraud_signals", "customers")
    return insights.high_risk_orders_per_customer(orders, signals, customers)


def top_high_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the most rule-HIGH orders."""
    orders, signals, customers = _t(spark, data_dir, "shop_orders", "fraud_signals", "customers")
    return insights.top_high_risk_customers(orders, signals, customers)


# Order-grain scoring ---------------------------------------------------------

def order_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order under both models, stored partitioned by order month."""
    orders, signals = _t(spark, data_dir, "shop_orders", "fraud_signals")
    scores = scoring.order_risk_scores(orders, signals)
    return scoring.store_order_risk_scores(spark, scores, _stored_location(spark, "order_risk_scores"))


def weighted_risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per weighted level, orders without signals as LOW."""
    return scoring.weighted_risk_distribution(*_t(spark, data_dir, "shop_orders", "fraud_signals"))


def risk_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tab of weighted and rule levels of signalled orders."""
    return scoring.risk_model_agreement(*_t(spark, data_dir, "shop_orders", "fraud_signals"))


def high_risk_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose current signal is rule-HIGH."""
    return scoring.high_risk_orders(*_t(spark, data_dir, "shop_orders", "fraud_signals"))


def monthly_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per month and weighted level."""
    return scoring.monthly_risk_trend(*_t(spark, data_dir, "shop_orders", "fraud_signals"))


def revenue_at_risk_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per level under each model."""
    return scoring.revenue_at_risk_by_level(*_t(spark, data_dir, "shop_orders", "fraud_signals"))


def risk_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-HIGH share and mean weighted score per payment method."""
    return scoring.risk_by_payment_method(*_t(spark, data_dir, "shop_orders", "fraud_signals"))


def risk_by_customer_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-HIGH counts and share per normalised customer country."""
    return scoring.risk_by_customer_country(
        *_t(spark, data_dir, "shop_orders", "fraud_signals", "customers"))


def customer_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buying customer: orders, revenue, risk counts, first/last order."""
    return scoring.customer_risk_profile(*_t(spark, data_dir, "shop_orders", "fraud_signals"))


def category_risk_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, orders and revenue per category, in total and in risky orders."""
    return scoring.category_risk_exposure(
        *_t(spark, data_dir, "order_items", "products", "shop_orders", "fraud_signals"))


# Revenue ---------------------------------------------------------------------

def revenue_by_status_and_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per status and payment method."""
    return revenue.revenue_by_status_and_method(*_t(spark, data_dir, "shop_orders"))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily orders, revenue, mean order value and distinct buyers."""
    return revenue.daily_revenue(*_t(spark, data_dir, "shop_orders"))


def order_total_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order totals implied by the lines."""
    return revenue.order_total_rollup(*_t(spark, data_dir, "order_items"))


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose total is missing or disagrees with their lines."""
    return revenue.order_total_reconciliation(*_t(spark, data_dir, "shop_orders", "order_items"))


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 products with the highest line revenue."""
    return revenue.top_products_by_revenue(*_t(spark, data_dir, "order_items", "products"))


def load_summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the six tables, total revenue and mean order value."""
    return revenue.load_summary_metrics(*_t(spark, data_dir, "customers", "products", "shop_orders",
                                            "order_items", "fraud_signals"))


# Data quality ----------------------------------------------------------------

def sku_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with a missing or malformed stock code."""
    return quality.sku_consistency_check(*_t(spark, data_dir, "products"))


def customer_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids with conflicting records."""
    return quality.customer_conflicts(*_t(spark, data_dir, "customers"))


def customer_current_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned current record per customer id."""
    return quality.customer_current_record(*_t(spark, data_dir, "customers"))


def signal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well signals cover orders."""
    return quality.signal_coverage(*_t(spark, data_dir, "shop_orders", "fraud_signals"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order and signal rows that arrived more than a day late."""
    return quality.late_arrivals(*_t(spark, data_dir, "shop_orders", "fraud_signals"))


def text_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded text values spelt several ways."""
    return quality.text_variant_report(
        read_tables(spark, data_dir, "shop_orders", "products", "customers", "fraud_signals"))


def signal_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals with out-of-domain flags or scores."""
    return quality.signal_domain_check(*_t(spark, data_dir, "fraud_signals"))


def high_value_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals whose high-value flag disagrees with the order total."""
    return quality.high_value_flag_audit(*_t(spark, data_dir, "shop_orders", "fraud_signals"))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status changes between successive order versions."""
    return quality.order_status_transitions(*_t(spark, data_dir, "shop_orders"))


def rescored_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose weighted level changed between first and latest signal."""
    return quality.rescored_level_changes(*_t(spark, data_dir, "fraud_signals"))


def order_dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current order versions, stored as a table bucketed by order_id."""
    current = quality.order_dedup_latest(*_t(spark, data_dir, "shop_orders"))
    from orderrisk.sources.store import save_keyed_table
    return save_keyed_table(spark, current, "orders_current", "order_id",
                            _stored_location(spark, "orders_current"))


def signal_dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current risk assessment per order id."""
    return quality.signal_dedup_latest(*_t(spark, data_dir, "fraud_signals"))


# Integrity -------------------------------------------------------------------

def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls in required columns of the five load tables."""
    return integrity.not_null_check(read_tables(spark, data_dir, *ALL_TABLES[:5]))


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated or null keys of the six keyed tables."""
    return integrity.primary_key_check(read_tables(spark, data_dir, *ALL_TABLES))


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child values with no parent row."""
    return integrity.foreign_key_check(read_tables(spark, data_dir, *ALL_TABLES))


# Outcomes --------------------------------------------------------------------

def chargeback_rate_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud chargeback rate per level under each model."""
    return outcomes.chargeback_rate_by_level(
        *_t(spark, data_dir, "shop_orders", "fraud_signals", "chargebacks"))


def rule_model_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-HIGH verdict against fraud outcomes."""
    return outcomes.rule_model_confusion(
        *_t(spark, data_dir, "shop_orders", "fraud_signals", "chargebacks"))


def risk_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per band of the weighted score."""
    return outcomes.risk_score_calibration(
        *_t(spark, data_dir, "shop_orders", "fraud_signals", "chargebacks"))


def precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud share among the k riskiest orders."""
    return outcomes.precision_at_k(*_t(spark, data_dir, "shop_orders", "fraud_signals", "chargebacks"))


def threshold_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted-score cut-off with the best F1 against fraud chargebacks."""
    return outcomes.threshold_calibration(
        *_t(spark, data_dir, "shop_orders", "fraud_signals", "chargebacks"))


def country_mismatch_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate by IP/billing country match of signalled orders."""
    return outcomes.country_mismatch_fraud_rate(
        *_t(spark, data_dir, "shop_orders", "fraud_signals", "chargebacks"))


def customer_fraud_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with confirmed-fraud orders."""
    return outcomes.customer_fraud_history(*_t(spark, data_dir, "shop_orders", "chargebacks"))


# Loading ---------------------------------------------------------------------

def schema_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with sign-up dates converted strictly, failures marked."""
    return loading.schema_cast(*_t(spark, data_dir, "customers"))


def audit_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit row marking a completed read of the five load tables."""
    return loading.load_audit_record(spark, read_tables(spark, data_dir, *LOAD_ORDER))


def quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish passing rows, quarantine failing rows with their reasons."""
    return loading.quarantine_load(spark, read_tables(spark, data_dir, *LOAD_ORDER),
                                   _stored_location(spark, "quarantine_load"))


def published_fraud_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current records as one load, and report from that load."""
    return published.published_fraud_report(spark, read_tables(spark, data_dir, *LOAD_ORDER),
                                            new_run_dir(spark, "published"))


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shop_orders as headered CSV and return the written data lines."""
    orders = read_tables(spark, data_dir, "shop_orders")["shop_orders"]
    target = _stored_location(spark, "csv_export/shop_orders.csv")
    csv.write_csv(orders, target)
    return csv.read_lines(spark, target)


# Generation ------------------------------------------------------------------

GENERATION_AS_OF = dt.datetime(2025, 12, 31, 12, 0, 0)
GENERATION_SEED = 42


def _sizes(spark: SparkSession, data_dir: str) -> dict[str, int]:
    """Generated sizes matching the given tables' distinct keys."""
    t = read_tables(spark, data_dir, "customers", "products", "shop_orders")
    return {"n_customers": t["customers"].select("customer_id").distinct().count(),
            "n_products": t["products"].select("product_id").distinct().count(),
            "n_orders": t["shop_orders"].select("order_id").distinct().count()}


def generate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many synthetic customers as the customers table holds ids."""
    n = read_tables(spark, data_dir, "customers")["customers"].select("customer_id").distinct().count()
    return generation.generate_customers(spark, n, GENERATION_SEED, GENERATION_AS_OF)


def generate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many synthetic products as the catalogue holds."""
    n = read_tables(spark, data_dir, "products")["products"].select("product_id").distinct().count()
    return generation.generate_products(spark, n, GENERATION_SEED)


def generate_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic lines for as many orders as shop_orders holds."""
    s = _sizes(spark, data_dir)
    products = generation.generate_products(spark, s["n_products"], GENERATION_SEED)
    return generation.generate_order_items(spark, products, s["n_orders"], GENERATION_SEED)


def generate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic orders agreeing with their synthetic lines."""
    return generation.generate_dataset(spark, GENERATION_SEED, GENERATION_AS_OF,
                                       **_sizes(spark, data_dir))["orders"]


def generate_fraud_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One synthetic risk assessment per synthetic order."""
    return generation.generate_dataset(spark, GENERATION_SEED, GENERATION_AS_OF,
                                       **_sizes(spark, data_dir))["fraud_signals"]


def synthetic_dataset_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic data set the size of the given one, write it as
    headered CSV, prove it passes the validated load, and report row counts."""
    root = new_run_dir(spark, "synthetic_dataset")
    return generation.write_dataset(spark, root, GENERATION_SEED, GENERATION_AS_OF,
                                    **_sizes(spark, data_dir))


# Approximate views and sampling ----------------------------------------------

def approx_distinct_customers_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per rule level."""
    return approx.approx_distinct_customers_by_level(*_t(spark, data_dir, "shop_orders", "fraud_signals"))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of the weighted score."""
    return approx.approx_score_quantiles(*_t(spark, data_dir, "fraud_signals"))


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with a large share of rule-HIGH orders."""
    return approx.approx_heavy_customers(*_t(spark, data_dir, "shop_orders", "fraud_signals"))


def stratified_order_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded 1% sample of assessed orders within each rule level."""
    return approx.stratified_order_sample(*_t(spark, data_dir, "shop_orders", "fraud_signals"))


# Learning --------------------------------------------------------------------

def fitted_risk_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic-regression weights of the three signals against fraud."""
    return learning.fitted_risk_weights(*_t(spark, data_dir, "shop_orders", "fraud_signals", "chargebacks"))


def chargeback_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud probability for orders from October 2025, from a saved model
    trained on earlier orders."""
    orders, signals, items, chargebacks = _t(spark, data_dir, "shop_orders", "fraud_signals",
                                             "order_items", "chargebacks")
    model_path = os.path.join(new_run_dir(spark, "chargeback_classifier"), "model")
    return learning.chargeback_classifier(spark, orders, signals, items, chargebacks, model_path)


# The end-to-end batch ---------------------------------------------------------

def nightly_fraud_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine-load the five tables, then build and store the fraud
    report view, its top 25 and both insight reports from the current
    records; returns one row per stored output with its row count."""
    return batch.nightly_fraud_batch(spark, read_tables(spark, data_dir, *LOAD_ORDER),
                                     new_run_dir(spark, "nightly_fraud_batch"))
