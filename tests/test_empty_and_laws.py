"""Empty inputs and cross-job laws."""

from __future__ import annotations

import os
import shutil

from paysentry.plans import jobs, monitoring
from paysentry.schemas import DECISION_SCHEMA


def _empty_tables(spark, tiny_dir, scratch):
    """A folder of tables where the decision table is empty and the others are the sample ones."""
    folder = f"{scratch}/tables"
    os.makedirs(folder)
    for name in ("payment_messages", "payment_records", "model_scores", "labelled_payments"):
        src = f"{tiny_dir}/{name}.parquet"
        if os.path.isdir(src):
            shutil.copytree(src, f"{folder}/{name}.parquet")
        else:
            shutil.copy(src, f"{folder}/{name}.parquet")
    spark.createDataFrame([], DECISION_SCHEMA).write.parquet(f"{folder}/decisions.parquet")
    return folder


def test_monitoring_on_empty_table(spark, tiny_dir, scratch):
    d = _empty_tables(spark, tiny_dir, scratch)
    as_of = "2026-03-02 00:10:00"
    assert jobs.status_totals_job(spark, d).count() == 0
    assert tuple(jobs.throughput_job(spark, d, as_of=as_of).first()) == (0,)
    assert tuple(jobs.system_health_job(spark, d, as_of=as_of).first()) == (0, 0, 0, 0)
    assert tuple(jobs.latency_metrics_job(spark, d).first()) == (None, None)
    assert tuple(jobs.latency_percentiles_job(spark, d).first()) == (None, None, None)
    assert jobs.fraud_spike_alerts_job(spark, d).count() == 0
    assert jobs.customer_risk_timeline_job(spark, d).count() == 0
    assert jobs.export_top_risk_customers_job(spark, d, out_dir=f"{scratch}/x").count() == 0
    assert not os.path.exists(f"{scratch}/x/top_risk_customers.csv")
    # with nothing stored, every first valid payment with a usable score is new
    new = jobs.score_message_backlog_job(spark, d, table_path=f"{scratch}/t", dead_letter_path=f"{scratch}/dl")
    assert new.count() > 0 and new.agg({"id": "min"}).first()[0] >= 1


def test_unknown_customer(spark, small_dir):
    assert tuple(jobs.customer_lifetime_job(spark, small_dir, customer_id="CUST_nobody").first()) == (0, None, None)
    assert jobs.customer_history_job(spark, small_dir, customer_id="CUST_nobody").count() == 0


def test_exports_write_one_named_file(spark, small_dir, scratch):
    out = jobs.export_velocity_alerts_job(spark, small_dir, as_of="2026-03-02 00:10:00", out_dir=scratch)
    assert os.path.exists(f"{scratch}/velocity_alerts.csv")
    expected = monitoring.velocity_suspects(jobs._decisions(spark, small_dir), "2026-03-02 00:10:00")
    assert [tuple(r) for r in out.collect()] == [tuple(r) for r in expected.collect()]
    none = jobs.export_velocity_alerts_job(spark, small_dir, as_of="2020-01-01 00:00:00", out_dir=f"{scratch}/n")
    assert none.count() == 0 and not os.path.exists(f"{scratch}/n/velocity_alerts.csv")


def test_reconciliation_stored_equals_backlog(spark, small_dir, scratch):
    rec = jobs.intake_reconciliation_job(spark, small_dir).collect()
    new = jobs.score_message_backlog_job(spark, small_dir, table_path=f"{scratch}/t", dead_letter_path=f"{scratch}/d")
    assert sum(r["stored"] for r in rec) == new.count()
    dead = spark.read.parquet(f"{scratch}/d").count()
    assert sum(r["dead_letters"] for r in rec) == dead
