"""Velocity counters against brute-force counts on rows built by the test."""

from __future__ import annotations

import datetime as dt
import random
import time

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysentry.operators import velocity
from paysentry.operators.ids import assign_row_ids
from paysentry.operators.velocity import (
    arrival_velocity,
    count_earlier_in_window,
    count_earlier_up_to,
    count_recent_history,
    velocity_count,
)

T0 = dt.datetime(2026, 3, 2, 0, 59, 0, tzinfo=dt.timezone.utc)
SCHEMA = T.StructType([T.StructField("transaction_id", T.StringType()), T.StructField("customer_id", T.StringType()),
                       T.StructField("event_time", T.TimestampType()), T.StructField("seq", T.LongType())])


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        cust = rnd.choice(["A", "A", "A", "B", "c", " A"])
        offset_ms = rnd.choice([0, 0, 500, 999, 1000]) + rnd.randrange(0, 150_000)
        rows.append((f"t{i:04d}", cust, T0 + dt.timedelta(milliseconds=offset_ms), i))
    # a burst with one shared instant, exact 60 s and 60 s + 1 us neighbours
    base = T0 + dt.timedelta(seconds=61)
    rows += [(f"b{i}", "B", base, 1000 + i) for i in range(3)]
    rows += [("edge0", "E", base - dt.timedelta(seconds=60), 2000), ("edge1", "E", base, 2001),
             ("edge2", "E", base - dt.timedelta(seconds=60, microseconds=1), 1999)]
    return rows


def _brute_arrival_order(rows, window=60):
    out = {}
    for tid, c, t, s in rows:
        out[tid] = sum(1 for tid2, c2, t2, s2 in rows
                       if c2 == c and (t2, s2, tid2) < (t, s, tid) and t2 >= t - dt.timedelta(seconds=window))
    return out


def test_velocity_count_matches_brute_force_across_shards(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    expected = _brute_arrival_order(rows)
    for shard in (60, 900, 3600):
        counted = velocity_count(df, shard_seconds=shard)
        got = {r["transaction_id"]: r["recent_count"] for r in counted.collect()}
        assert got == expected


def test_thirteen_payments_one_second_apart(spark):
    rows = [(f"x{i}", "C", T0 + dt.timedelta(seconds=i), i) for i in range(13)]
    got = {r["transaction_id"]: r["recent_count"] for r in velocity_count(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [got[f"x{i}"] for i in range(13)] == list(range(13))


def test_count_earlier_in_window_matches_brute_force():
    rng = np.random.default_rng(3)
    t = rng.integers(0, 200_000_000, 300)
    seq = rng.permutation(300)
    probe = rng.random(300) < 0.8
    hist = rng.integers(0, 200_000_000, 50)
    got = count_earlier_in_window(t, seq, probe, 60_000_000, history_t=hist)
    for i in range(300):
        exp = 0
        if probe[i]:
            exp = int(np.sum((seq < seq[i]) & (t >= t[i] - 60_000_000) & (t <= t[i])))
            exp += int(np.sum((hist >= t[i] - 60_000_000) & (hist <= t[i])))
        assert got[i] == exp


def test_counting_out_of_order_arrivals_takes_no_step_per_row():
    """Many equal times and arrivals in any order, against a plain count; then a size that a loop over rows would make slow."""
    rng = np.random.default_rng(8)
    for n in (1, 2, 3, 7, 64, 201):
        ranks, limits = rng.integers(0, n, n), rng.integers(-1, n, (2, n))
        want = [[int((ranks[:i] <= q[i]).sum()) for i in range(n)] for q in limits]
        assert count_earlier_up_to(ranks, limits).tolist() == want
    t = np.arange(1_000_000) + rng.integers(0, 1000, 1_000_000)
    began = time.monotonic()
    counts = count_earlier_in_window(t, np.arange(1_000_000), np.ones(1_000_000, dtype=bool), 50)
    assert 0 < counts.max() <= 1000 and time.monotonic() - began < 20


def test_groups_grow_in_number_not_in_size(spark, monkeypatch):
    rows = [(tid, c, t - dt.timedelta(seconds=90) if s % 17 == 0 else t, s) for tid, c, t, s in _rows(300, seed=11)]
    df = spark.createDataFrame(rows, SCHEMA)
    want = {r["transaction_id"]: r["recent_count"] for r in arrival_velocity(df).collect()}
    monkeypatch.setattr(velocity, "GROUP_ROWS", 5)
    counted = arrival_velocity(df, shard_seconds=60)
    assert {r["transaction_id"]: r["recent_count"] for r in counted.collect()} == want
    assert arrival_velocity(df.limit(0), history=df.withColumnRenamed("event_time", "created_at")).count() == 0


def test_row_ids_have_no_gaps(spark):
    df = spark.range(1000).select((F.col("id") * 7 % 1000).alias("seq"), F.lit("x").alias("id"))
    ids = {r["seq"]: r["id"] for r in assign_row_ids(df.repartition(5), ["seq"], 41).collect()}
    assert ids == {k: 42 + k for k in range(1000)}
    assert assign_row_ids(df.limit(0), ["seq"], 0).count() == 0


def test_arrival_velocity_counts_late_payments_against_earlier_arrivals(spark):
    rows = _rows(300, seed=11)
    # seq order disagrees with event time for a few late payments
    rows = [(tid, c, t - dt.timedelta(seconds=90) if s % 17 == 0 else t, s) for tid, c, t, s in rows]
    hist = [("h1", "A", T0 + dt.timedelta(seconds=30)), ("h2", "A", T0 + dt.timedelta(seconds=100)),
            ("h3", "B", T0 + dt.timedelta(seconds=5))]
    hist_df = spark.createDataFrame(hist, "transaction_id string, customer_id string, created_at timestamp")
    got = {r["transaction_id"]: r["recent_count"]
           for r in arrival_velocity(spark.createDataFrame(rows, SCHEMA), history=hist_df, shard_seconds=60).collect()}
    narrow = {r["transaction_id"]: r["recent_count"]
              for r in arrival_velocity(spark.createDataFrame(rows, SCHEMA), history=hist_df, shard_seconds=3600).collect()}
    assert narrow == got
    for tid, c, t, s in rows:
        lo = t - dt.timedelta(seconds=60)
        exp = sum(1 for tid2, c2, t2, s2 in rows if c2 == c and s2 < s and lo <= t2 <= t)
        exp += sum(1 for _, c2, t2 in hist if c2 == c and lo <= t2 <= t)
        assert got[tid] == exp, tid


def test_count_recent_history_bounds_inclusive(spark):
    probes = spark.createDataFrame([("p1", "A", T0 + dt.timedelta(seconds=60)), ("p2", "Z", T0)],
                                   "transaction_id string, customer_id string, event_time timestamp")
    hist = spark.createDataFrame(
        [(1, "A", T0), (2, "A", T0 - dt.timedelta(microseconds=1)), (3, "A", T0 + dt.timedelta(seconds=60)),
         (4, "A", T0 + dt.timedelta(seconds=61)), (5, "a", T0 + dt.timedelta(seconds=30))],
        "id long, customer_id string, created_at timestamp")
    for shard in (60, 900):
        got = {r["transaction_id"]: r["recent_stored"]
               for r in count_recent_history(probes, hist, shard_seconds=shard).collect()}
        assert got == {"p1": 2, "p2": 0}


def test_busy_customer_spreads_over_tasks(spark):
    """Also when the rows arrive dealt by customer and no table is small enough to broadcast."""
    rows = [(f"h{i}", "HOT", T0 + dt.timedelta(seconds=20 * i), i) for i in range(2000)]
    rows += [(f"q{i}", f"c{i % 50}", T0 + dt.timedelta(seconds=40 * i), 5000 + i) for i in range(1000)]
    df = spark.createDataFrame(rows, SCHEMA).repartition("customer_id")
    history = df.select("customer_id", F.col("event_time").alias("created_at"))
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for counted in (velocity_count(df), count_recent_history(df, history)):
            tasks = counted.where("customer_id = 'HOT'").groupBy(F.spark_partition_id()).count().collect()
            assert len(tasks) >= 5 and max(r["count"] for r in tasks) < 1000
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
