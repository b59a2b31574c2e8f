"""Streams read whole tables however they are stored."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from paysentry.plans import jobs
from paysentry.sources import tables
from paysentry.sources.decision_table import write_scored
from paysentry.streaming import jobs as stream_jobs


@pytest.fixture()
def split_tables(spark, tiny_dir, scratch):
    """The message table as a folder of part files, the decisions as written by ``write_scored``."""
    tables.payment_messages(spark, tiny_dir).repartition(3).write.parquet(f"{scratch}/payment_messages.parquet")
    write_scored(tables.decisions(spark, tiny_dir), f"{scratch}/decisions.parquet")
    os.symlink(os.path.join(tiny_dir, "model_scores.parquet"), f"{scratch}/model_scores.parquet")
    return scratch


def test_message_streams_read_part_files(spark, tiny_dir, split_tables):
    landed = stream_jobs.read_payment_stream_job(spark, split_tables, f"{split_tables}/out")
    assert sorted(r["seq"] for r in landed.collect()) == sorted(
        r["seq"] for r in tables.payment_messages(spark, tiny_dir).collect())
    expected = {r["transaction_id"] for r in jobs.score_message_backlog_job(spark, tiny_dir).collect()}
    scored = stream_jobs.stream_scoring_job(spark, split_tables, f"{split_tables}/scored")
    assert expected and {r["transaction_id"] for r in scored.collect()} == expected


def test_decision_streams_read_partitioned_tables(spark, tiny_dir, split_tables):
    for stream, batch in ((stream_jobs.stream_status_totals_job, jobs.status_totals_job),
                          (stream_jobs.stream_top_risk_customers_job, jobs.top_risk_customers_job)):
        got = stream(spark, split_tables, f"{split_tables}/{stream.__name__}")
        want = batch(spark, tiny_dir).select(*got.columns)
        assert Counter(got.collect()) == Counter(want.collect())


def test_missing_input_is_an_error(spark, scratch):
    with pytest.raises(stream_jobs.StreamInputError):
        stream_jobs.stream_status_totals_job(spark, scratch)
