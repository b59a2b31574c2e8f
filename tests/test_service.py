"""The scoring service: its decisions, and what an interrupt and a restart do to them."""

from __future__ import annotations

import os
import signal
import subprocess
import sys
import time

from pyspark.sql import functions as F
from paysentry.operators.ingest import inspect_messages
from paysentry.sources import tables
from paysentry.sources.decision_table import read_scored
from paysentry.sources.files import has_data_files
from paysentry.streaming.service import run_scoring_service_job


def _serve_until(spark, tables_dir, state, enough):
    """Run the service from the command line and interrupt it once ``enough`` decisions are stored."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    with open(f"{state}.log", "a") as log:
        process = subprocess.Popen([sys.executable, "-m", "paysentry", "serve", tables_dir, state, "--master", "local[4]"],
                                   cwd=root, stdout=log, stderr=log)
    try:
        for _ in range(240):
            time.sleep(1)
            assert process.poll() is None, "the service ended by itself"
            if has_data_files(spark, f"{state}/decisions") and read_scored(spark, f"{state}/decisions").count() >= enough:
                break
        process.send_signal(signal.SIGINT)
        assert process.wait(60) == 0
    finally:
        process.kill()
    return read_scored(spark, f"{state}/decisions").select("transaction_id").collect()


def test_interrupted_service_goes_on_where_it_stopped(spark, tiny_dir, scratch):
    """Half of the messages are there at first; the others land while the service is down."""
    source = f"{scratch}/tables"
    messages = tables.payment_messages(spark, tiny_dir)
    tables.labelled_payments(spark, tiny_dir).write.parquet(f"{source}/labelled_payments.parquet")
    middle = messages.agg(F.expr("percentile(seq, 0.5)")).first()[0]
    valid = inspect_messages(messages).where("outcome = 'valid'")
    for early in (True, False):
        messages.where((F.col("seq") < middle) == early).write.mode("append").parquet(f"{source}/payment_messages.parquet")
        want = {r[0] for r in (valid.where(F.col("seq") < middle) if early else valid).select("transaction_id").collect()}
        stored = [r[0] for r in _serve_until(spark, source, f"{scratch}/state", len(want))]
        assert len(stored) == len(set(stored)) and set(stored) == want
