"""Results do not depend on the number of shuffle partitions."""

from __future__ import annotations

import pytest

from paysentry.plans import jobs


def _rows(df, drop=()):
    return sorted(map(tuple, df.drop(*drop).collect()), key=repr)


@pytest.mark.parametrize("name,job,drop", [
    ("velocity_count", jobs.velocity_count_job, ()),
    ("score_payments", jobs.score_payments_job, ("processed_at",)),
    ("count_recent_history", jobs.count_recent_history_job, ()),
    ("duplicate_delivery_report", jobs.duplicate_delivery_report_job, ()),
    ("late_arrival_report", jobs.late_arrival_report_job, ()),
    ("fraud_spike_alerts", jobs.fraud_spike_alerts_job, ()),
])
def test_same_result_for_any_partition_count(spark, tiny_dir, name, job, drop):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(_rows(job(spark, tiny_dir), drop))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]


def test_backlog_decisions_do_not_depend_on_partitioning(spark, tiny_dir, scratch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("2", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            out = jobs.score_message_backlog_job(spark, tiny_dir, table_path=f"{scratch}/t{n}",
                                                 dead_letter_path=f"{scratch}/d{n}")
            results.append(_rows(out, ("id", "processed_at")))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
