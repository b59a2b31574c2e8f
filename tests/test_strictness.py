"""Rules that are easy to loosen by accident, on rows made up for each test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paysentry.functions.messages import is_single_json_value
from paysentry.plans import intake, jobs, monitoring


@pytest.mark.parametrize(("body", "valid"), [
    ("{'a': 1}", False), ('{"a": "it\\\'s"}', False), ('{"a": "x\ty"}', False), ('{"a": "x\ny"}', False), ("'x'", False),
    ('{"a": 1} {"b": 2}', False), ("1,2", False), ("1],[2", False), ('{"a": 1, "a": 2}', True), ('{"a": "x\\ty"}', True),
    (' {"a": [1, {"b": null}]} ', True), ("null", True), ('"x"', True), ("", False), ("{", False)])
def test_only_strict_json_counts(spark, body, valid):
    got = spark.createDataFrame([(body,)], "text string").select(is_single_json_value(F.col("text"))).first()[0]
    assert got is valid


def test_spike_baseline_reaches_over_several_days(spark):
    at = dt.datetime(2026, 3, 1, 12)
    rows = [(at, "APPROVED")] * 9 + [(at, "DECLINED")] + [(at + dt.timedelta(hours=40), "DECLINED")]
    decisions = spark.createDataFrame(rows, "created_at timestamp, status string")
    assert monitoring.fraud_spike_alerts(decisions, lookback_minutes=2880).count() == 1
    assert monitoring.fraud_spike_alerts(decisions, lookback_minutes=60).count() == 0


def test_dead_letter_kind_is_that_of_the_first_problem(spark):
    text = "transaction_id is not a string but BIGINT; missing or null amount"
    row = spark.createDataFrame([(text,)], "error string").select(
        intake.error_kind(F.substring_index("error", "; ", 1))).first()
    assert row[0] == "wrong type"


def test_backfill_rerun_rejects_nothing_twice(spark, tiny_dir, scratch):
    def run():
        jobs.backfill_payment_records_job(spark, tiny_dir, table_path=f"{scratch}/t", reject_path=f"{scratch}/r")
        return spark.read.parquet(f"{scratch}/r").count()

    assert run() == run() > 0


def test_changed_labels_give_another_model(spark, tiny_dir, scratch):
    labelled = spark.read.parquet(f"{tiny_dir}/labelled_payments.parquet")
    labelled.withColumn("label", 1 - F.col("label")).write.parquet(f"{scratch}/labelled_payments.parquet")
    accuracy = jobs.evaluate_fraud_model_job(spark, tiny_dir).first()["accuracy"]
    assert accuracy > 0.7 and jobs.evaluate_fraud_model_job(spark, scratch).first()["accuracy"] > 0.7
