"""Burst, drift, producer, redrive and retraining jobs against brute force and their laws."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from paysentry.plans import bursts, jobs
from paysentry.sources import tables
from paysentry.streaming import jobs as stream_jobs
from tests.test_messages import reference_outcome

MINUTE = 60_000_000


def _incidents(alerts):
    """Incidents of (customer, micros, count, amount) alerts, one customer at a time."""
    out = Counter()
    by_customer = defaultdict(list)
    for customer, t, count, amount in alerts:
        by_customer[customer].append((t, count, amount))
    for customer, rows in by_customer.items():
        runs = []
        for row in sorted(rows):
            if runs and row[0] - runs[-1][-1][0] <= MINUTE:
                runs[-1].append(row)
            else:
                runs.append([row])
        for run in runs:
            out[customer, run[0][0], run[-1][0], len(run), max(r[1] for r in run), round(sum(r[2] for r in run), 6)] += 1
    return out


def _collected(incidents):
    rows = incidents.select("customer_id", F.unix_micros("started"), F.unix_micros("ended"), "alerts", "peak_count",
                            F.round("amount_sum", 6)).collect()
    return Counter(tuple(r) for r in rows)


def test_incidents_join_across_shards_and_split_after_a_minute(spark):
    rng = np.random.default_rng(3)
    start = 1_772_409_000_000_000
    # made-up alerts: a long burst over several shards, gaps of exactly 60 s and just above, ties
    times = np.cumsum(rng.choice([0, 1, 30_000_000, MINUTE, MINUTE + 1], size=400, p=[.1, .1, .4, .35, .05])) + start
    alerts = [("busy", int(t), int(rng.integers(12, 40)), float(i % 7)) for i, t in enumerate(times)]
    alerts += [(" Busy", start, 12, 1.5), ("other", start + 5, 13, 2.5)]
    df = spark.createDataFrame(alerts, "customer_id string, t long, recent_count long, amount double").withColumn(
        "event_time", F.timestamp_micros("t"))
    assert _collected(bursts.velocity_incidents(df)) == _incidents(alerts)


def test_incidents_hold_the_alerts_of_the_stream(spark, small_dir, scratch):
    alerts = stream_jobs.stream_velocity_alerts_job(spark, small_dir, scratch)
    amounts = spark.read.parquet(f"{scratch}/kept").select("transaction_id", "amount")
    rows = alerts.join(amounts, "transaction_id").select("customer_id", F.unix_micros("event_time"), "recent_count", "amount")
    expected = _incidents([tuple(r) for r in rows.collect()])
    assert expected and _collected(jobs.velocity_incidents_job(spark, small_dir)) == expected


def test_evasion_counts_all_spellings_of_a_customer(spark):
    spellings = ["cust_1", "CUST_1", " Cust_1 ", "cust_1\t"]
    rows = [(i, 1_772_409_000_000_000 + i * 1_000_000, f"t{i}", spellings[i % 4], 1.0) for i in range(20)]
    rows += [(i, 1_772_409_000_000_000 + i * 1_000_000, f"t{i}", "cust 1", 1.0) for i in range(20, 40)]
    kept = spark.createDataFrame(rows, "seq long, t long, transaction_id string, customer_id string, amount double")
    kept = kept.select("*", F.timestamp_micros("t").alias("event_time")).drop("t")
    got = bursts.velocity_evasion(bursts.arrival_velocity(kept)).collect()
    assert {(r["transaction_id"], r["customer_id"], r["exact_count"], r["merged_count"]) for r in got} == {
        (f"t{i}", spellings[i % 4], i // 4, i) for i in range(12, 20)}


def test_evasion_over_the_backlog_obeys_its_law(spark, small_dir):
    rows = jobs.velocity_evasion_job(spark, small_dir).collect()
    assert all(r["exact_count"] < 12 <= r["merged_count"] for r in rows)


def _messages_by_seq(spark, tables_dir):
    rows = tables.payment_messages(spark, tables_dir).select("seq", F.unix_micros("event_time").alias("t"), "value").collect()
    return {r["seq"]: (r["t"] // (1440 * MINUTE), *reference_outcome(r["value"])) for r in rows}


def test_producer_report_matches_brute_force(spark, small_dir):
    producers = {r["seq"]: r["producer"] for r in tables.message_producers(spark, small_dir).collect()}
    expected = defaultdict(Counter)
    for seq, (day, outcome, _fields) in _messages_by_seq(spark, small_dir).items():
        expected[producers.get(seq), day].update(["messages", outcome])
    got = {(r["producer"], r["d"]): (r["messages"], r["skipped"], r["invalid"], r["invalid_share"])
           for r in jobs.producer_error_report_job(spark, small_dir).withColumn("d", F.unix_date("day")).collect()}
    assert got == {k: (c["messages"], c["skipped"], c["invalid"], c["invalid"] / c["messages"]) for k, c in expected.items()}


def test_redrive_stores_recovered_payments_once(spark, small_dir, scratch):
    options = {"model_version": "rf-2026.02", "table_path": f"{scratch}/decisions"}
    new = jobs.redrive_dead_letters_job(spark, small_dir, out_dir=f"{scratch}/1", **options)
    dead = spark.read.parquet(f"{scratch}/1/dead_letters").filter("error = 'no usable model score'")
    ids = {reference_outcome(r["value"])[1]["transaction_id"] for r in dead.collect()}
    scored = {r[0] for r in jobs.latest_model_scores_job(spark, small_dir, "rf-2026.02").select("transaction_id").collect()}
    stored = {r[0] for r in tables.decisions(spark, small_dir).select("transaction_id").collect()}
    got = [r["transaction_id"] for r in new.collect()]
    assert got and Counter(got) == Counter((ids & scored) - stored)
    assert jobs.redrive_dead_letters_job(spark, small_dir, out_dir=f"{scratch}/2", **options).count() == 0
