"""Monitoring queries on small decision tables built by the test."""

from __future__ import annotations

import datetime as dt

from paysentry.plans import monitoring
from paysentry.schemas import DECISION_SCHEMA

AS_OF = dt.datetime(2026, 3, 2, 0, 10, tzinfo=dt.timezone.utc)


def _row(i, tid, cust, score, status, seconds_before, reason="ML_MODEL"):
    t = AS_OF - dt.timedelta(seconds=seconds_before)
    return (i, tid, cust, 10.0, score, int(score > 0.5), status, reason, t, t + dt.timedelta(seconds=1))


def test_high_risk_ties_break_by_transaction_id(spark):
    rows = [_row(i, f"tx{i:03d}", "C", 0.8, "REVIEW", 30) for i in range(51)]
    rows.append(_row(100, "tx999", "C", 0.79, "REVIEW", 30))
    rows.append(_row(101, "old", "C", 0.95, "DECLINED", 301))
    got = monitoring.recent_high_risk(spark.createDataFrame(rows, DECISION_SCHEMA), "2026-03-02 00:10:00").collect()
    assert [r["transaction_id"] for r in got] == [f"tx{i:03d}" for i in range(50)]


def test_suspects_threshold_and_order(spark):
    rows = [_row(i, f"a{i}", "SEVEN", 0.1, "APPROVED", 10) for i in range(7)]
    rows += [_row(100 + i, f"b{i}", "EIGHT", 0.1, "APPROVED", 10) for i in range(8)]
    rows += [_row(200 + i, f"c{i}", "NINE", 0.1, "APPROVED", 60) for i in range(9)]
    rows += [_row(300 + i, f"d{i}", "EIGHT2", 0.1, "APPROVED", 0) for i in range(8)]
    rows.append(_row(400, "late", "SEVEN", 0.1, "APPROVED", -1))
    got = monitoring.velocity_suspects(spark.createDataFrame(rows, DECISION_SCHEMA), "2026-03-02 00:10:00").collect()
    assert [(r["customer_id"], r["tx_count"]) for r in got] == [("NINE", 9), ("EIGHT", 8), ("EIGHT2", 8)]


def test_health_without_review_rows_and_full_dataset_switches(spark):
    rows = [_row(1, "t1", "C", 0.9, "DECLINED", 5), _row(2, "t2", "C", 0.1, "APPROVED", 500)]
    df = spark.createDataFrame(rows, DECISION_SCHEMA)
    assert tuple(monitoring.system_health(df, "2026-03-02 00:10:00").first()) == (1, 0, 1, 1)
    assert {r["status"] for r in monitoring.status_totals(df).collect()} == {"DECLINED", "APPROVED"}
    assert [r["transaction_id"] for r in monitoring.full_dataset(df, "ALL", 0).collect()] == ["t1", "t2"]
    assert [r["transaction_id"] for r in monitoring.full_dataset(df, "APPROVED", 0).collect()] == ["t2"]
    assert monitoring.full_dataset(df, "ALL", 1).count() == 1
