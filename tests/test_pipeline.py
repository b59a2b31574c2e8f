"""Batch scoring jobs: exactly-once storage, reconciliation law, late arrivals."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from paysentry.operators.ingest import inspect_messages
from paysentry.plans import jobs, pipeline
from paysentry.sources import tables
from paysentry.sources.decision_table import DecisionTable


def test_backlog_rerun_adds_nothing_and_ids_grow(spark, tiny_dir, scratch):
    first = jobs.score_message_backlog_job(spark, tiny_dir, table_path=f"{scratch}/t", dead_letter_path=f"{scratch}/d")
    rows = first.collect()
    assert rows
    stored_max = tables.decisions(spark, tiny_dir).agg(F.max("id")).first()[0]
    ordered = sorted(rows, key=lambda r: r["id"])
    assert ordered[0]["id"] > stored_max
    assert len({r["transaction_id"] for r in rows}) == len(rows)
    stored_ids = {r[0] for r in tables.decisions(spark, tiny_dir).select("transaction_id").collect()}
    assert not stored_ids & {r["transaction_id"] for r in rows}
    dead_first = spark.read.parquet(f"{scratch}/d").count()
    again = jobs.score_message_backlog_job(spark, tiny_dir, table_path=f"{scratch}/t", dead_letter_path=f"{scratch}/d")
    assert again.count() == 0
    assert spark.read.parquet(f"{scratch}/d").count() == dead_first


def test_backlog_velocity_matches_brute_force(spark, tiny_dir, scratch):
    new = jobs.score_message_backlog_job(spark, tiny_dir, table_path=f"{scratch}/t", dead_letter_path=f"{scratch}/d")
    msgs = pipeline.classify_for_scoring(pipeline.distinct_messages(tables.payment_messages(spark, tiny_dir)),
                                         tables.model_scores(spark, tiny_dir))
    seqs = {r["transaction_id"]: r["seq"] for r in msgs.filter("outcome = 'valid'").groupBy("transaction_id")
            .agg(F.min("seq").alias("seq")).collect()}
    new_rows = new.collect()
    stored = tables.decisions(spark, tiny_dir).select("customer_id", "created_at").collect()
    for r in new_rows:
        t, c, s = r["created_at"], r["customer_id"], seqs[r["transaction_id"]]
        lo = t - pd.Timedelta(seconds=60)
        count = sum(1 for d in stored if d["customer_id"] == c and lo <= d["created_at"] <= t)
        count += sum(1 for o in new_rows if o["customer_id"] == c and seqs[o["transaction_id"]] < s
                     and lo <= o["created_at"] <= t)
        assert (r["reason"] == "VELOCITY_RULE") == (count >= 12), r["transaction_id"]


def test_intake_reconciliation_law(spark, small_dir):
    rec = jobs.intake_reconciliation_job(spark, small_dir).collect()
    total = tables.payment_messages(spark, small_dir).select("seq").distinct().count()
    assert sum(r["messages"] for r in rec) == total
    for r in rec:
        assert r["messages"] == r["stored"] + r["duplicates"] + r["dead_letters"] + r["skipped"]


def test_late_arrival_report_matches_brute_force(spark, small_dir):
    got = {r["seq"]: r["lateness_ms"] for r in jobs.late_arrival_report_job(spark, small_dir).collect()}
    pdf = tables.payment_messages(spark, small_dir).select("seq", F.unix_micros("event_time").alias("t")) \
        .distinct().toPandas().sort_values("seq")
    high = None
    expected = {}
    for seq, t in zip(pdf["seq"], pdf["t"]):
        if high is not None and t < high:
            expected[int(seq)] = (high - t) / 1000.0
        high = t if high is None else max(high, t)
    assert got == expected


def test_duplicate_report_counts_valid_copies(spark, small_dir):
    rep = {r["transaction_id"]: r for r in jobs.duplicate_delivery_report_job(spark, small_dir).collect()}
    valid = inspect_messages(pipeline.distinct_messages(tables.payment_messages(spark, small_dir))) \
        .filter("outcome = 'valid'").groupBy("transaction_id").count().filter("count >= 2").collect()
    assert {r["transaction_id"]: r["count"] for r in valid} == {k: v["copies"] for k, v in rep.items()}


def test_write_scored_round_trip_and_empty_batch(spark, tiny_dir, scratch):
    from paysentry.sources.decision_table import write_scored

    d = tables.decisions(spark, tiny_dir)
    assert write_scored(d.limit(0), f"{scratch}/empty") == 0
    import os

    assert not os.path.exists(f"{scratch}/empty")
    out = jobs.write_scored_job(spark, tiny_dir, out_dir=f"{scratch}/s")
    assert sorted(map(tuple, out.drop("created_date").collect())) == sorted(map(tuple, d.collect()))


def test_read_scored_stops_when_missing(spark, scratch):
    import pytest

    from paysentry.sources.decision_table import TableNotFoundError, read_scored

    with pytest.raises(TableNotFoundError):
        read_scored(spark, f"{scratch}/nothing-here")
    assert DecisionTable(spark, f"{scratch}/nothing").exists() is False


def test_monitoring_over_partitioned_table_equals_flat(spark, small_dir, scratch):
    from paysentry.plans import monitoring
    from paysentry.sources.decision_table import read_scored, write_scored

    flat = tables.decisions(spark, small_dir)
    write_scored(flat, f"{scratch}/part")
    part = read_scored(spark, f"{scratch}/part", with_partition=True)
    as_of = "2026-03-02 00:10:00"
    for fn in (lambda d: monitoring.recent_activity(d, as_of, 15), lambda d: monitoring.throughput(d, as_of),
               lambda d: monitoring.velocity_suspects(d, as_of, 5, 3)):
        assert sorted(map(tuple, fn(part).collect())) == sorted(map(tuple, fn(flat).collect()))
    plan = monitoring.recent_activity(part, as_of)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(created_date" in plan


def test_catalog_table_created_once_and_read_back(spark, tiny_dir, scratch):
    import pytest

    from paysentry.sources.decision_table import (TableNotFoundError, ensure_catalog_table, read_scored_table,
                                                  refresh_catalog_table, write_scored)

    name = "decisions_catalog_test"
    with pytest.raises(TableNotFoundError):
        read_scored_table(spark, name)
    ensure_catalog_table(spark, name, f"{scratch}/cat")
    ensure_catalog_table(spark, name, f"{scratch}/cat")
    assert read_scored_table(spark, name).count() == 0
    d = tables.decisions(spark, tiny_dir)
    write_scored(d, f"{scratch}/cat")
    refresh_catalog_table(spark, name)
    assert sorted(map(tuple, read_scored_table(spark, name).collect())) == sorted(map(tuple, d.collect()))
    spark.sql(f"DROP TABLE {name}")
