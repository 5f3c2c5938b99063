"""Lines are gathered by their key before they are compared, so that no task holds all lines of a file split."""

from __future__ import annotations

from orderrisk import schema
from orderrisk.plans import revenue, scoring


def _rows(spark, name, *rows):
    return spark.createDataFrame(list(rows), schema.SPECS[name].schema)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollup_compares_lines_after_they_are_gathered(spark):
    items = _rows(spark, "order_items", (1, 7, 1, 2, 1.5), (1, 7, 1, 2, 1.5), (2, 7, 1, 1, None))
    rollup = revenue.order_total_rollup(items)
    # The plan is printed from its end to the scan.
    below = _plan(rollup).split("REPARTITION_BY_NUM")
    assert len(below) == 2 and "Aggregate" not in below[1]
    assert [tuple(r) for r in rollup.collect()] == [(7, 2, 3.0)]


def test_category_exposure_compares_lines_after_they_are_gathered(spark):
    empty = {name: _rows(spark, name) for name in ("order_items", "products", "shop_orders", "fraud_signals")}
    plan = _plan(scoring.category_risk_exposure(*empty.values()))
    assert "REPARTITION_BY_NUM" in plan
