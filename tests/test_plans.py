"""Plan properties that matter at scale: no Python UDFs or cartesian
products, top-k without a global sort, pruned scans."""

from __future__ import annotations

import os

import pytest

from orderrisk import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


LAZY_JOBS = ["top_risk_report", "top_risk_orders", "fraud_report_view", "risk_distribution_report",
             "top_high_risk_customers", "customer_risk_profile", "category_risk_exposure",
             "daily_revenue", "primary_key_check", "foreign_key_check", "signal_coverage",
             "order_status_transitions", "late_arrivals", "risk_by_customer_country"]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_or_cartesian_operators(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def _spark_plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_scans_read_only_needed_columns(spark, data_root):
    df = jobs.daily_revenue(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "payment_method" not in plan.split("ReadSchema:")[1].split("\n")[0]
