"""The command line runs a job by name and writes its result."""

from __future__ import annotations

import pyarrow.parquet as pq

from paysentry.__main__ import _job_table, main
from paysentry.plans import jobs


def test_job_table_lists_public_jobs():
    names = _job_table()
    assert "score_payments" in names and "stream_scoring" in names
    assert not any(n.startswith("_") for n in names)


def test_run_writes_result(spark, small_dir, scratch):
    out = f"{scratch}/out"
    assert main(["run", "velocity_suspects", small_dir, "--param", "as_of=2026-03-02 00:10:00",
                 "--param", "minutes=1", "--out", out]) == 0
    expected = [tuple(r) for r in jobs.velocity_suspects_job(spark, small_dir, as_of="2026-03-02 00:10:00").collect()]
    table = pq.read_table(out).to_pylist()
    assert sorted((r["customer_id"], r["tx_count"]) for r in table) == sorted(expected)
