"""Panels kept current over the decision stream equal their batch queries."""

from __future__ import annotations

import datetime as dt
import time
from collections import Counter

from paysentry.plans import jobs
from paysentry.schemas import DECISION_SCHEMA
from paysentry.sources import tables
from paysentry.streaming import jobs as stream_jobs
from paysentry.streaming import monitoring as panels
from paysentry.streaming.results import LatestResult

AS_OF = "2026-03-02 00:10:00"


def test_recent_panels_do_not_depend_on_triggers_or_restarts(spark, small_dir, scratch):
    tables.decisions(spark, small_dir).repartition(4).write.parquet(f"{scratch}/decisions")
    for start, batch in ((panels.start_velocity_suspects, jobs.velocity_suspects_job),
                         (panels.start_recent_high_risk, jobs.recent_high_risk_job)):
        expected = batch(spark, small_dir, as_of=AS_OF)
        folder = f"{scratch}/{start.__name__}"
        stream = stream_jobs.read_stream(spark, f"{scratch}/decisions", DECISION_SCHEMA, max_files_per_trigger=1)
        start(stream, folder, AS_OF, available_now=True)
        start(stream, folder, AS_OF, available_now=True)
        got = LatestResult(spark, f"{folder}/result").read(expected.schema)
        assert expected.count() and Counter(got.collect()) == Counter(expected.collect())


def test_monitoring_equals_the_batch_panels(spark, small_dir, scratch):
    got = panels.stream_monitoring_job(spark, small_dir, AS_OF, scratch).filter("panel != 'throughput_per_minute'")
    expected = jobs.dashboard_refresh_job(spark, small_dir, as_of=AS_OF).filter("panel != 'throughput'")
    def rounded(df):
        return Counter((r["panel"], r["item"], round(r["value"], 6)) for r in df.collect())
    assert rounded(got) == rounded(expected)
    minutes = panels.read_panels(spark, scratch).filter("panel = 'throughput_per_minute'")
    assert minutes.count() == jobs.fraud_rate_job(spark, small_dir).count()


def test_running_panel_drops_customers_without_new_decisions(spark, scratch):
    now = dt.datetime.now()
    rows = [(i, f"t{i}", "c", 1.0, 0.9, 1, "DECLINED", None, now, now) for i in range(9)]
    spark.createDataFrame(rows, DECISION_SCHEMA).coalesce(1).write.parquet(f"{scratch}/decisions")
    query = panels.start_velocity_suspects(stream_jobs.decision_stream(spark, f"{scratch}/decisions"), f"{scratch}/panel",
                                           minutes=0.4, interval="1 second")
    result, seen = LatestResult(spark, f"{scratch}/panel/result"), []
    try:
        deadline = time.time() + 90
        while time.time() < deadline and not (seen and seen[-1] == 0 and 9 in seen):
            seen.append(sum(r["tx_count"] for r in result.read(panels.SUSPECT_SCHEMA).collect()))
            time.sleep(0.5)
    finally:
        query.stop()
    assert 9 in seen and seen[-1] == 0
