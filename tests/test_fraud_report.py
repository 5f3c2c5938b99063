"""The fraud report and the risk insights, with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from orderrisk.plans import insights
from orderrisk.schema import CUSTOMERS, FRAUD_SIGNALS, ORDER_ITEMS, PRODUCTS, SHOP_ORDERS

DAY = dt.datetime(2025, 5, 1)


@pytest.fixture(scope="module")
def tables(spark):
    def order(key, customer, days=0, total=50.0):
        return key, customer, DAY + dt.timedelta(days), total, "Card", "COMPLETED", DAY

    def signal(key, score, high_value=0, device=0):
        return key, "India", "India", device, high_value, score, DAY

    orders = spark.createDataFrame([order(1, 7), order(2, 7, 1), order(3, 8), order(4, None), order(5, 7), order(6, 9)],
                                   SHOP_ORDERS)
    customers = spark.createDataFrame([(7, "Ann", "a@example.com", "2024-01-01", "India", "Gold"),
                                       (8, "Bo", None, None, None, None)], CUSTOMERS)
    items = spark.createDataFrame([(10, 1, 20, 2, 5.0), (11, 1, 21, 1, 40.0), (12, 2, 20, 1, 5.0), (13, 3, 99, 1, None)],
                                  ORDER_ITEMS)
    products = spark.createDataFrame([(20, "Pen", "Office", 5.0, "SKU1020"), (21, "Lamp", "Home", 40.0, None)], PRODUCTS)
    signals = spark.createDataFrame([
        signal(1, 0.5, 1), signal(2, 0.5, 1), signal(3, 0.2), signal(4, 0.9, 1, 1), signal(5, 0.4), signal(6, 0.8),
        signal(77, 0.9)], FRAUD_SIGNALS)
    return orders, customers, items, products, signals


def test_rule_levels_and_customers(tables):
    orders, customers, _, _, signals = tables
    levels = [(r.fraud_risk_level, r.cnt, r.pct) for r in insights.risk_distribution(signals, orders).collect()]
    assert levels == [("HIGH", 4, 66.7), ("MEDIUM", 1, 16.7), ("LOW", 1, 16.7)]
    top = insights.top_high_risk_customers(orders, signals, customers).collect()
    assert [(r.customer_id, r.full_name, r.high_risk_orders) for r in top] == [(7, "Ann", 2)]
