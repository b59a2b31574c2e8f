"""Jobs whose result SQL does not state exactly: checked against brute force or laws."""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from paysentry.operators.ingest import inspect_messages
from paysentry.plans import jobs, pipeline
from paysentry.sources import tables
from tests.test_messages import reference_outcome


def _rank_ok(values, q, got, tolerance=0.01):
    """True when ``got`` is a value whose rank is within tolerance*n of the exact rank q*n."""
    v = np.sort(np.asarray(values, dtype=float))
    n = len(v)
    lo = np.searchsorted(v, got, side="left")
    hi = np.searchsorted(v, got, side="right")
    target = q * n
    return lo - tolerance * n <= target <= hi + tolerance * n


def test_latency_percentiles_rank_error(spark, small_dir):
    d = tables.decisions(spark, small_dir).filter(F.col("processed_at").isNotNull())
    lat = [(r[0] - r[1]) / 1000.0 for r in d.select(F.unix_micros("processed_at"), F.unix_micros("created_at")).collect()]
    row = jobs.latency_percentiles_job(spark, small_dir).first()
    for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
        assert _rank_ok(lat, q, row[name]), name


def test_score_quantiles_by_status(spark, small_dir):
    pdf = tables.decisions(spark, small_dir).select("status", "score").toPandas()
    for r in jobs.score_quantiles_by_status_job(spark, small_dir).collect():
        scores = pdf.loc[pdf["status"] == r["status"], "score"].to_numpy()
        assert r["rows"] == len(scores)
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert _rank_ok(scores, q, r[name]), (r["status"], name)


def test_approx_active_customers_within_five_percent(spark, small_dir):
    pdf = tables.decisions(spark, small_dir).select(F.unix_micros("created_at").alias("t"), "customer_id").toPandas()
    pdf["hour"] = pdf["t"] // 3_600_000_000
    exact = pdf.groupby("hour").agg(rows=("t", "size"), customers=("customer_id", "nunique"))
    got = jobs.approx_active_customers_job(spark, small_dir).select(
        (F.unix_micros("hour") / 3_600_000_000).cast("long").alias("hour"), "rows", "customers").collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact.loc[r["hour"]]
        assert r["rows"] == e["rows"]
        assert abs(r["customers"] - e["customers"]) <= 0.05 * e["customers"]


def test_duplicate_report_conflicts_match_reference(spark, small_dir):
    msgs = tables.payment_messages(spark, small_dir).select("seq", "value").dropDuplicates(["seq"]).collect()
    copies: dict[str, list] = {}
    for r in msgs:
        outcome, fields = reference_outcome(r["value"])
        if outcome == "valid":
            copies.setdefault(fields["transaction_id"], []).append((r["seq"], fields))
    expected = {}
    for tid, rows in copies.items():
        if len(rows) >= 2:
            keys = {tuple(f[k] for k in ("customer_id", "amount", "feature_1", "feature_2", "feature_3"))
                    for _, f in rows}
            expected[tid] = (len(rows), min(s for s, _ in rows), max(s for s, _ in rows), len(keys) > 1)
    got = {r["transaction_id"]: (r["copies"], r["first_seq"], r["last_seq"], r["conflicting"])
           for r in jobs.duplicate_delivery_report_job(spark, small_dir).collect()}
    assert got == expected and any(v[3] for v in got.values())


def test_dead_letters_and_summary_agree(spark, small_dir, scratch):
    dl = jobs.write_dead_letters_job(spark, small_dir, out_dir=scratch)
    msgs = tables.payment_messages(spark, small_dir)
    classified = pipeline.classify_for_scoring(msgs, tables.model_scores(spark, small_dir))
    assert dl.count() == classified.filter("outcome = 'invalid'").count()
    assert dl.filter(F.col("error").isNull() | (F.length("error") == 0)).count() == 0
    summary = jobs.dead_letter_summary_job(spark, small_dir).agg(F.sum("dead_letters")).first()[0]
    assert summary == classified.filter("outcome = 'invalid'").select("seq").distinct().count()


def test_ingest_law_and_publish_round_trip(spark, small_dir, scratch):
    msgs = tables.payment_messages(spark, small_dir)
    typed = jobs.ingest_and_quarantine_job(spark, small_dir, out_dir=scratch)
    quarantined = spark.read.parquet(f"{scratch}/quarantine").count()
    skipped = inspect_messages(msgs).filter("outcome = 'skipped'").count()
    assert typed.count() + quarantined + skipped == msgs.count()
    published = jobs.publish_payments_job(spark, small_dir, out_dir=f"{scratch}/pub").collect()
    recs = {r["seq"]: r for r in tables.payment_records(spark, small_dir).collect()}
    assert len(published) == tables.payment_records(spark, small_dir).count()
    for m in published:
        doc = json.loads(m["value"])
        rec = recs[m["seq"]]
        assert list(doc) == ["transaction_id", "customer_id", "amount", "feature_1", "feature_2", "feature_3"]
        for k, v in doc.items():
            want = rec[k]
            if isinstance(want, float) and not math.isfinite(want):
                want = None
            assert v == want, (k, v, want)


def test_assign_row_ids_properties(spark, small_dir):
    ids = jobs.assign_row_ids_job(spark, small_dir).collect()
    stored_max = tables.decisions(spark, small_dir).agg(F.max("id")).first()[0]
    kept = {r["transaction_id"]: (r["event_time"], r["seq"], r["transaction_id"])
            for r in pipeline.first_per_key(tables.payment_records(spark, small_dir)
                                            .filter("transaction_id IS NOT NULL"),
                                            "transaction_id", ["event_time", "seq", "transaction_id"]).collect()}
    assert len(ids) == len(kept) and len({r["id"] for r in ids}) == len(ids)
    assert min(r["id"] for r in ids) > stored_max
    ordered = sorted(ids, key=lambda r: kept[r["transaction_id"]])
    assert all(a["id"] < b["id"] for a, b in zip(ordered, ordered[1:]))


def test_model_decisions_obey_the_rules(spark, small_dir):
    from paysentry.config import DEFAULT_RULES
    from paysentry.operators.dedup import first_records
    from paysentry.operators.scoring import is_scorable_record
    from paysentry.operators.velocity import velocity_count

    rows = jobs.score_records_with_model_job(spark, small_dir).collect()
    scorable = first_records(tables.payment_records(spark, small_dir)).filter(is_scorable_record(DEFAULT_RULES))
    counts = {r["transaction_id"]: r["recent_count"] for r in velocity_count(scorable).collect()}
    assert rows and len(rows) == len(counts)
    for r in rows:
        band = "DECLINED" if r["score"] >= 0.85 else "REVIEW" if r["score"] >= 0.65 else "APPROVED"
        assert r["status"] == band
        assert 0.0 <= r["score"] <= 1.0
        assert (r["reason"] == "VELOCITY_RULE") == (counts[r["transaction_id"]] >= 12)


def test_backfill_rerun_adds_nothing(spark, small_dir, scratch):
    first = jobs.backfill_payment_records_job(spark, small_dir, table_path=f"{scratch}/t",
                                              reject_path=f"{scratch}/r").count()
    assert first > 0
    again = jobs.backfill_payment_records_job(spark, small_dir, table_path=f"{scratch}/t",
                                              reject_path=f"{scratch}/r2").count()
    assert again == 0


def test_dashboard_panels_match_queries(spark, small_dir):
    as_of = "2026-03-02 00:10:00"
    panels = pd.DataFrame([r.asDict() for r in jobs.dashboard_refresh_job(spark, small_dir, as_of=as_of).collect()])
    totals = {r["status"]: r["total"] for r in jobs.status_totals_job(spark, small_dir).collect()}
    got = panels[panels["panel"] == "status_totals"].set_index("item")["value"].to_dict()
    assert got == {k: float(v) for k, v in totals.items()}
    tpm = jobs.throughput_job(spark, small_dir, as_of=as_of).first()[0]
    assert panels[panels["panel"] == "throughput"]["value"].tolist() == [float(tpm)]


def test_stream_latency_percentiles_rank_error(spark, small_dir, scratch):
    from paysentry.streaming import jobs as stream_jobs

    d = tables.decisions(spark, small_dir).filter(F.col("processed_at").isNotNull())
    lat = [(r[0] - r[1]) / 1000.0 for r in d.select(F.unix_micros("processed_at"), F.unix_micros("created_at")).collect()]
    row = stream_jobs.stream_latency_percentiles_job(spark, small_dir, scratch).first()
    for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
        assert _rank_ok(lat, q, row[name]), name


def _risk_timeline_brute(rows, last_n):
    """Per row, declines among the customer's last_n rows in (created_at, id, transaction_id) order."""
    out = {}
    by_customer = {}
    for r in rows:
        by_customer.setdefault(r[2], []).append(r)
    for group in by_customer.values():
        group.sort(key=lambda r: (r[4], r[0], r[1]))
        for k, r in enumerate(group):
            window = group[max(0, k - last_n + 1):k + 1]
            out[r[1]] = (len(window), sum(1 for w in window if w[3] == "DECLINED"))
    return out


def test_customer_risk_timeline_matches_brute_force_across_partitions(spark):
    import datetime as dt
    from paysentry.plans import tuning
    from paysentry.schemas import DECISION_SCHEMA

    rng = np.random.default_rng(7)
    t0 = dt.datetime(2026, 3, 1)
    rows = []
    statuses = ["DECLINED", "REVIEW", "APPROVED", None]
    # One hot customer holds most rows, so its run spans many range partitions; a few
    # small customers, one null customer, timestamp ties and a null status are mixed in.
    customers = ["HOT"] * 300 + ["A"] * 7 + ["B"] * 25 + [None] * 4
    for i, c in enumerate(customers):
        ts = t0 + dt.timedelta(seconds=int(rng.integers(0, 50)))
        status = statuses[int(rng.integers(0, 4))] if i % 11 else "DECLINED"
        rows.append((i, f"T{i}", c, 1.0, 0.5, 0, status, "ML_MODEL", ts, ts))
    df = spark.createDataFrame([r for r in rows], DECISION_SCHEMA)
    brute_rows = [(r[0], r[1], r[2], r[6], r[8]) for r in rows]
    for last_n in (1, 3, 20):
        want = _risk_timeline_brute(brute_rows, last_n)
        got = tuning.customer_risk_timeline(df, last_n=last_n, partitions=16).collect()
        assert len(got) == len(rows)
        for r in got:
            size, declined = want[r["transaction_id"]]
            assert (r["window_payments"], r["declined_in_window"]) == (size, declined), (last_n, r)
            assert math.isclose(r["declined_share"], declined / size)
