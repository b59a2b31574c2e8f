"""Importing history, score thresholds and model switches on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from paysentry.plans import history, tuning
from paysentry.schemas import DECISION_SCHEMA
from paysentry.sources.csv_export import read_csv_export
from paysentry.sources.decision_table import DecisionTable

HEAD = "id,transaction_id,customer_id,amount,score,prediction,status,reason,created_at,processed_at"
TIMES = "2026-02-27 10:00:00.25,2026-02-27 10:00:01"


def test_import_keeps_good_records_once(spark, scratch):
    t = dt.datetime(2026, 2, 20, tzinfo=dt.timezone.utc)
    stored = spark.createDataFrame([(70, "old", "C", 1.0, 0.1, 0, "APPROVED", None, t, t)], DECISION_SCHEMA)
    lines = [f"9,t9,C,,0.5,0,APPROVED,,{TIMES}", f"4,\"t,4\",\"\",1e2,0.9,1,DECLINED,ML_MODEL,{TIMES}", f"5,t9,C,2,0.5,0,APPROVED,\"\",{TIMES}",
             f"6,old,C,2,0.5,0,APPROVED,,{TIMES}", f"7,T9,C,2,0.5,0,APPROVED,,{TIMES}",
             f"8,bad1,C,2,n/a,0,APPROVED,,{TIMES}", f"10,bad2,C,Infinity,0.5,0,APPROVED,,{TIMES}", f"11,{'x' * 101},C,2,0.5,0,APPROVED,,{TIMES}",
             f"12,bad3,,2,0.5,0,APPROVED,,{TIMES}", f"13,bad4,C,2,0.5,0.5,APPROVED,,{TIMES}", "14,bad5,C,2,0.5,0,APPROVED,,yesterday,",
             f"15,bad6,C,2,1d,0,APPROVED,,{TIMES}", "16,bad7"]
    with open(f"{scratch}/h.csv", "w") as file:
        file.write("\n".join([HEAD, *lines]) + "\n")
    table = DecisionTable(spark, f"{scratch}/t", baseline=stored)
    result = history.import_scored_history(spark, f"{scratch}/h.csv", table, f"{scratch}/r")
    rows = {r["transaction_id"]: r for r in result.appended.collect()}
    assert {k: (r["id"], r["amount"], r["reason"], r["customer_id"]) for k, r in rows.items()} == {
        "t,4": (71, 100.0, "ML_MODEL", ""), "t9": (72, 2.0, "", "C"), "T9": (73, 2.0, None, "C")}
    assert spark.read.parquet(f"{scratch}/t").where("created_at = timestamp'2026-02-27 10:00:00.25Z'").count() == 3
    assert (result.records, result.bad, result.known) == (13, 8, 2)
    again = history.import_scored_history(spark, f"{scratch}/h.csv", table, f"{scratch}/r")
    assert again.appended.count() == 0 and (again.bad, again.known) == (8, 5)
    assert spark.read.parquet(f"{scratch}/r").count() == 8


def test_thresholds_against_a_plain_count(spark):
    rows = [(k / 100, k % 3 == 0, float(k) if k % 7 else None) for k in range(101)] + [(0.2900000001, True, 5.0), (0.57, False, 1.5), (0.0, True, 2.0)]
    scored = spark.createDataFrame([(s, int(f), a) for s, f, a in rows], "ml_score double, label int, amount double")
    got = {r["threshold_pct"]: tuple(r)[1:] for r in tuning.threshold_outcomes(scored).collect()}
    assert got.keys() == set(range(101))
    for pct, told in got.items():
        hit = [(f, a or 0) for s, f, a in rows if s >= pct / 100]
        want = (sum(f for f, _ in hit), sum(not f for f, _ in hit), sum(a for f, a in hit if f), sum(a for f, a in hit if not f))
        assert all(abs(x - y) < 1e-6 for x, y in zip(told, want, strict=True)), pct
    assert tuning.threshold_outcomes(scored.limit(0)).count() == 101


def test_switching_models_swaps_the_statuses(spark):
    t = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    kept = spark.createDataFrame([("a", 0, 1.0), ("b", 12, 2.0), ("c", 0, 4.0), ("d", 0, 8.0)], "transaction_id string, recent_count long, amount double")
    scores = spark.createDataFrame([("a", "new", 0.9, t), ("a", "old", 0.1, t), ("b", "new", 0.7, t), ("b", "old", 0.5, t), ("c", "old", 0.7, t)],
                                   "transaction_id string, model_version string, ml_score double, scored_at timestamp")

    def preview(one, two):
        return sorted(map(tuple, tuning.model_switch_preview(tuning.model_switch_changes(kept, scores, one, two)).collect()), key=str)

    want = [("DECLINED", "APPROVED", 1, 1.0), ("DECLINED", "REVIEW", 1, 2.0), (None, "REVIEW", 1, 4.0), (None, None, 1, 8.0)]
    assert preview("new", "old") == sorted(want, key=str)
    assert preview("old", "new") == sorted(((b, a, n, x) for a, b, n, x in want), key=str)


def test_bad_records_of_a_large_file_stay_apart(spark, scratch):
    # Made-up records: a stray quote, a missing field and a line break within a text.
    lines = [[f"{k},t{k},x", f'{k},t"{k},x', f"{k},t{k}", f'{k},"t\n{k}",x'][k % 4] for k in range(400)]
    with open(f"{scratch}/h.csv", "w") as file:
        file.write("\n".join(["id,transaction_id,customer_id", *lines]) + "\n")
    schema = spark.createDataFrame([], "id string, transaction_id string, customer_id string").schema
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(name) for name in names]
    try:
        for name, value in zip(names, ("300", "1"), strict=True):
            spark.conf.set(name, value)
        records = read_csv_export(spark, f"{scratch}/h.csv", schema, mode="PERMISSIVE")
        assert records.rdd.getNumPartitions() > 10
        want = [(str(k), [f"t{k}", f't"{k}', f"t{k}", f"t\n{k}"][k % 4], None if k % 4 == 2 else "x") for k in range(400)]
        assert sorted(map(tuple, records.collect())) == sorted(want)
    finally:
        for name, value in zip(names, before, strict=True):
            spark.conf.set(name, value)
