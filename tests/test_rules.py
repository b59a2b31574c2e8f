"""The decision rules on hand-made cases, and property tests of the velocity counters."""

from __future__ import annotations

import datetime as dt

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from paysentry.operators.scoring import decide
from paysentry.operators.velocity import count_earlier_in_window, count_earlier_per_key, key_codes

# (ml_score, recent_count) -> (score, prediction, status, reason)
DECISIONS = [
    (0.50, 0, 0.50, 0, "APPROVED", "ML_MODEL"),
    (0.64, 11, 0.64, 1, "APPROVED", "ML_MODEL"),
    (0.65, 0, 0.65, 1, "REVIEW", "ML_MODEL"),
    (0.85, 0, 0.85, 1, "DECLINED", "ML_MODEL"),
    (1.00, 11, 1.00, 1, "DECLINED", "ML_MODEL"),
    (0.00, 12, 0.15, 0, "APPROVED", "VELOCITY_RULE"),
    (0.50, 12, 0.65, 0, "REVIEW", "VELOCITY_RULE"),
    (0.70, 12, 0.85, 1, "DECLINED", "VELOCITY_RULE"),
    (1.00, 12, 0.99, 1, "DECLINED", "VELOCITY_RULE"),
]


def test_decision_table(spark):
    df = spark.createDataFrame([(i, m, c) for i, (m, c, *_rest) in enumerate(DECISIONS)],
                               "i int, ml_score double, recent_count long")
    got = {r["i"]: r for r in decide(df).collect()}
    for i, (_m, _c, score, pred, status, reason) in enumerate(DECISIONS):
        r = got[i]
        assert abs(r["score"] - score) < 1e-12 and r["prediction"] == pred
        assert r["status"] == status and r["reason"] == reason


def _brute(t, seq, probe, w, hist):
    out = []
    for i in range(len(t)):
        if not probe[i]:
            out.append(0)
            continue
        c = sum(1 for j in range(len(t)) if seq[j] < seq[i] and t[i] - w <= t[j] <= t[i])
        c += sum(1 for h in hist if t[i] - w <= h <= t[i])
        out.append(c)
    return out


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 400), st.booleans()), min_size=0, max_size=60),
       st.lists(st.integers(0, 400), max_size=10), st.integers(0, 120), st.randoms())
def test_count_earlier_in_window_property(rows, hist, window, rnd):
    t = np.array([r[0] for r in rows], dtype=np.int64)
    probe = np.array([r[1] for r in rows], dtype=bool)
    seq = np.arange(len(rows), dtype=np.int64)
    perm = list(range(len(rows)))
    rnd.shuffle(perm)
    seq = seq[perm] if len(rows) else seq
    h = np.array(hist, dtype=np.int64)
    got = count_earlier_in_window(t, seq, probe, window, history_t=h)
    assert got.tolist() == _brute(t.tolist(), seq.tolist(), probe.tolist(), window, hist)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", " a", "A"]), st.integers(0, 300)), max_size=50),
       st.integers(0, 100))
def test_count_earlier_per_key_property(rows, window):
    keys = np.array([r[0] for r in rows], dtype=object)
    t = np.array([r[1] for r in rows], dtype=np.int64)
    seq = np.arange(len(rows), dtype=np.int64)[::-1].copy()
    probe = np.ones(len(rows), dtype=bool)
    codes = key_codes(keys)
    got = count_earlier_per_key(codes, t, seq, probe, window)
    for i in range(len(rows)):
        exp = sum(1 for j in range(len(rows))
                  if keys[j] == keys[i] and seq[j] < seq[i] and t[i] - window <= t[j] <= t[i])
        assert got[i] == exp


def test_utc_truncation_ignores_session_zone(spark):
    from pyspark.sql import functions as F

    from paysentry.functions.timeutil import utc_date, utc_hour

    prev = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        ts = dt.datetime(2026, 3, 2, 23, 45, tzinfo=dt.timezone.utc)
        row = spark.createDataFrame([(ts,)], "t timestamp").select(
            F.unix_micros(utc_hour(F.col("t"))).alias("h"), utc_date(F.col("t")).alias("d")).first()
        assert row["h"] == int(dt.datetime(2026, 3, 2, 23, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
        assert row["d"] == dt.date(2026, 3, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)


def test_keys_far_apart_in_time_stay_separate():
    # two keys a year apart plus many keys in between: numbers must not overflow or mix
    year = 365 * 86_400_000_000
    keys = np.array([f"k{i}" for i in range(5000)] * 2, dtype=object)
    t = np.concatenate([np.arange(5000, dtype=np.int64) * (year // 5000), np.arange(5000, dtype=np.int64) * (year // 5000) + 30_000_000])
    seq = np.arange(10_000, dtype=np.int64)
    codes = key_codes(keys)
    got = count_earlier_per_key(codes, t, seq, np.ones(10_000, dtype=bool), 60_000_000)
    assert got[:5000].tolist() == [0] * 5000 and got[5000:].tolist() == [1] * 5000
