"""Streaming jobs over files that arrive in any order."""

from __future__ import annotations

import datetime as dt
import os

from orderrisk.schema import FRAUD_SIGNALS
from orderrisk.streaming import jobs as streaming


def _signals(spark, rows):
    """Made-up signals: (order id, payment score, arrival)."""
    given = {"order_id", "payment_risk_score", "ingested_at"}
    full = [tuple({"order_id": o, "payment_risk_score": p, "ingested_at": at}.get(f.name) if f.name in given else None
                  for f in FRAUD_SIGNALS.fields) for o, p, at in rows]
    return spark.createDataFrame(full, FRAUD_SIGNALS).coalesce(1)


def test_an_earlier_signal_in_a_later_file_takes_over_the_alert(spark, scratch):
    landing, root = os.path.join(scratch, "late-signals"), os.path.join(scratch, "late-alerts")
    first, second, third = (dt.datetime(2025, 3, day) for day in (1, 2, 3))
    _signals(spark, [(1, 0.9, second), (2, 0.8, first), (3, 0.1, first)]).write.mode("append").parquet(landing)
    streaming.high_risk_alerts(spark, landing, root, buckets=2)
    _signals(spark, [(1, 0.75, first), (2, 0.99, third), (3, 1.0, third)]).write.mode("append").parquet(landing)
    for _ in range(2):  # a run without new files changes nothing
        alerts = streaming.high_risk_alerts(spark, landing, root, buckets=2)
        assert sorted((r["order_id"], r["alert_at"], r["payment_risk_score"]) for r in alerts.collect()) == [
            (1, first, 0.75), (2, first, 0.8), (3, third, 1.0)]
