"""Streaming jobs equal their batch forms, whatever the trigger size, across restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from paysentry.plans import jobs
from paysentry.schemas import MESSAGE_SCHEMA
from paysentry.sources import tables
from paysentry.streaming import jobs as stream_jobs
from paysentry.streaming.operators import first_delivery, velocity_on_arrival


def _land_in_files(spark, tiny_dir, folder, parts=4):
    """Split the message table into several files by seq, landing in arrival order."""
    msgs = tables.payment_messages(spark, tiny_dir)
    bounds = msgs.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("seq") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("seq") <= edges[i + 1])
        msgs.filter(cond).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]


def _stream_velocity(spark, src, base, max_files):
    msgs = stream_jobs.read_stream(spark, src, MESSAGE_SCHEMA, max_files)
    stream_jobs.run_append(stream_jobs.kept_payment_stream(msgs), f"{base}/kept", f"{base}/ck1")
    kept_schema = stream_jobs.kept_payment_stream(msgs).schema
    # The kept folder is read a whole upstream batch at a time (its commit log), so
    # arrival order holds whatever the trigger size of the message stream.
    kept = stream_jobs.read_stream(spark, f"{base}/kept", kept_schema, None)
    counted = velocity_on_arrival(kept, shard_seconds=600).select("transaction_id", "recent_count")
    stream_jobs.run_append(counted, f"{base}/out", f"{base}/ck2")
    return {r["transaction_id"]: r["recent_count"] for r in spark.read.parquet(f"{base}/out").collect()}


def test_stream_velocity_equals_batch_for_any_trigger_size(spark, tiny_dir, scratch):
    import shutil

    parts = _land_in_files(spark, tiny_dir, f"{scratch}/landed")
    src = f"{scratch}/src"
    import os

    os.makedirs(src)
    import time

    now = time.time()
    for i, p in enumerate(parts):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                target = os.path.join(src, f"{i:03d}-{f}")
                shutil.copy(os.path.join(p, f), target)
                # files land one after another; the stream reads them in that order
                os.utime(target, (now - 100 + i, now - 100 + i))
    one_batch = _stream_velocity(spark, src, f"{scratch}/a", None)
    one_file_per_batch = _stream_velocity(spark, src, f"{scratch}/b", 1)
    assert one_batch == one_file_per_batch
    batch = jobs.score_message_backlog_job  # the batch job uses the same arrival rule
    assert batch is not None
    from paysentry.operators.ingest import inspect_messages
    from paysentry.operators.velocity import arrival_velocity
    from paysentry.plans.pipeline import distinct_messages
    from paysentry.operators.dedup import first_per_key

    valid = inspect_messages(distinct_messages(tables.payment_messages(spark, tiny_dir))).filter("outcome = 'valid'")
    kept = first_per_key(valid.select("seq", "event_time", "transaction_id", "customer_id"), "transaction_id", ["seq"])
    expected = {r["transaction_id"]: r["recent_count"] for r in arrival_velocity(kept).collect()}
    assert one_batch == expected


def test_stream_dead_letters_equal_batch(spark, tiny_dir, scratch):
    streamed = stream_jobs.stream_dead_letters_job(spark, tiny_dir, out_dir=scratch)
    from paysentry.operators.ingest import route_failures

    _, failures = route_failures(tables.payment_messages(spark, tiny_dir))
    assert sorted(r["seq"] for r in streamed.collect()) == sorted(r["seq"] for r in failures.collect())


def test_stream_scoring_restart_stores_nothing_twice(spark, tiny_dir, scratch):
    first = stream_jobs.stream_scoring_job(spark, tiny_dir, out_dir=scratch).count()
    batch = jobs.score_message_backlog_job(spark, tiny_dir, table_path=f"{scratch}/batch",
                                           dead_letter_path=f"{scratch}/batch_dl").count()
    assert first == batch
    again = stream_jobs.stream_scoring_job(spark, tiny_dir, out_dir=scratch).count()
    assert again == first


def test_stream_aggregates_equal_batch(spark, tiny_dir, scratch):
    s = {r["status"]: r["total"] for r in stream_jobs.stream_status_totals_job(spark, tiny_dir, f"{scratch}/s").collect()}
    b = {r["status"]: r["total"] for r in jobs.status_totals_job(spark, tiny_dir).collect()}
    assert s == b
    top_s = [tuple(r) for r in stream_jobs.stream_top_risk_customers_job(spark, tiny_dir, f"{scratch}/t").collect()]
    top_b = [tuple(r) for r in jobs.top_risk_customers_job(spark, tiny_dir).collect()]
    assert sorted(top_s, key=lambda r: (-r[2], r[0])) == top_b


def test_first_delivery_keeps_lowest_seq(spark, scratch):
    import datetime as dt

    rows = [(5, "t1", "A"), (3, "t1", "B"), (4, "t2", "A")]
    df = spark.createDataFrame([(s, dt.datetime(2026, 3, 2), t, c) for s, t, c in rows],
                               "seq long, event_time timestamp, transaction_id string, customer_id string")
    df.write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema(df.schema).parquet(f"{scratch}/in")
    stream_jobs.run_append(first_delivery(stream), f"{scratch}/out", f"{scratch}/ck")
    got = {r["transaction_id"]: r["seq"] for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got == {"t1": 3, "t2": 4}


def _landed_folder(spark, tiny_dir, scratch):
    import os
    import shutil
    import time

    parts = _land_in_files(spark, tiny_dir, f"{scratch}/landed")
    src = f"{scratch}/src"
    os.makedirs(src)
    now = time.time()
    for i, p in enumerate(parts):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                target = os.path.join(src, f"{i:03d}-{f}")
                shutil.copy(os.path.join(p, f), target)
                # files land one after another; the stream reads them in that order
                os.utime(target, (now - 100 + i, now - 100 + i))
    return src


def test_kept_payment_job_equals_batch_for_any_trigger_size(spark, tiny_dir, scratch):
    from paysentry.operators.dedup import first_per_key
    from paysentry.operators.ingest import inspect_messages
    from paysentry.operators.velocity import arrival_velocity
    from paysentry.plans.pipeline import distinct_messages

    src = _landed_folder(spark, tiny_dir, scratch)
    results = []
    for name, max_files in (("all", None), ("one", 1)):
        msgs = stream_jobs.read_stream(spark, src, MESSAGE_SCHEMA, max_files)
        stream_jobs.start_kept_payments(spark, msgs, f"{scratch}/{name}/kept", f"{scratch}/{name}/ck")
        rows = spark.read.parquet(f"{scratch}/{name}/kept").collect()
        assert len({r["transaction_id"] for r in rows}) == len(rows)
        results.append({r["transaction_id"]: (r["seq"], r["recent_count"]) for r in rows})
    assert results[0] == results[1]
    valid = inspect_messages(distinct_messages(tables.payment_messages(spark, tiny_dir))).filter("outcome = 'valid'")
    kept = first_per_key(valid.select("seq", "event_time", "transaction_id", "customer_id"), "transaction_id", ["seq"])
    expected = {r["transaction_id"]: (r["seq"], r["recent_count"]) for r in arrival_velocity(kept).collect()}
    assert results[0] == expected
    # a restart on the same checkpoint and table adds nothing
    msgs = stream_jobs.read_stream(spark, src, MESSAGE_SCHEMA, None)
    stream_jobs.start_kept_payments(spark, msgs, f"{scratch}/all/kept", f"{scratch}/all/ck")
    assert spark.read.parquet(f"{scratch}/all/kept").count() == len(results[0])


def test_velocity_state_expires_and_survives_restarts(spark, scratch):
    """Nine payments of one customer, one second apart, land in three files; the query stops after each."""
    import datetime as dt
    import time

    start = dt.datetime(2026, 3, 2, 12, 0, tzinfo=dt.timezone.utc)
    schema = "seq long, event_time timestamp, transaction_id string, customer_id string"

    def run(name, keep_seconds):
        for part in range(3):
            rows = [(k, start + dt.timedelta(seconds=k), f"t{k}", "A") for k in range(3 * part, 3 * part + 3)]
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}/in")
            stream = spark.readStream.schema(schema).parquet(f"{scratch}/{name}/in")
            counted = velocity_on_arrival(stream, key_buckets=1, keep_seconds=keep_seconds)
            query = stream_jobs.run_append(counted, f"{scratch}/{name}/out", f"{scratch}/{name}/ck", available_now=keep_seconds is None)
            if keep_seconds:
                time.sleep(12)  # some batches without new payments, in which timers run
                query.stop()
        return {r["seq"]: r["recent_count"] for r in spark.read.parquet(f"{scratch}/{name}/out").collect()}

    assert run("all", None) == {k: k for k in range(9)}
    assert run("short", 1) == {k: k % 3 for k in range(9)}


def test_state_store_velocity_equals_kept_table_job(spark, tiny_dir, scratch):
    a = {r["transaction_id"]: r["recent_count"]
         for r in stream_jobs.state_store_velocity_job(spark, tiny_dir, f"{scratch}/a").collect()}
    b = {r["transaction_id"]: r["recent_count"]
         for r in stream_jobs.stream_velocity_job(spark, tiny_dir, f"{scratch}/b").collect()}
    assert a == b


def test_stream_scoring_equals_batch_for_any_trigger_size(spark, tiny_dir, scratch):
    from paysentry.sources.decision_table import DecisionTable, read_scored

    src = _landed_folder(spark, tiny_dir, scratch)
    results = []
    for name, max_files in (("all", None), ("one", 1)):
        table = DecisionTable(spark, f"{scratch}/{name}/decisions", baseline=tables.decisions(spark, tiny_dir))
        msgs = stream_jobs.read_stream(spark, src, MESSAGE_SCHEMA, max_files)
        stream_jobs.start_scoring(spark, msgs, tables.model_scores(spark, tiny_dir), table,
                                  f"{scratch}/{name}/dead", f"{scratch}/{name}/ck")
        rows = read_scored(spark, f"{scratch}/{name}/decisions").collect()
        results.append(rows)
    key = ("transaction_id", "customer_id", "amount", "score", "prediction", "status", "reason", "created_at")
    as_sets = [{tuple(r[k] for k in key) for r in rows} for rows in results]
    assert as_sets[0] == as_sets[1]
    batch = jobs.score_message_backlog_job(spark, tiny_dir, table_path=f"{scratch}/batch", dead_letter_path=f"{scratch}/bd")
    assert {tuple(r[k] for k in key) for r in batch.collect()} == as_sets[0]
    # ids are distinct, above the stored maximum, and grow with arrival order across micro-batches
    from paysentry.operators.ingest import inspect_messages

    first_seq = {r["transaction_id"]: r["s"] for r in inspect_messages(tables.payment_messages(spark, tiny_dir))
                 .filter("outcome = 'valid'").groupBy("transaction_id").agg(F.min("seq").alias("s")).collect()}
    one = sorted(results[1], key=lambda r: r["id"])
    assert len({r["id"] for r in one}) == len(one)
    stored_max = tables.decisions(spark, tiny_dir).agg(F.max("id")).first()[0]
    assert one[0]["id"] > stored_max
    arrival = [first_seq[r["transaction_id"]] for r in one]
    assert arrival == sorted(arrival)
    dead = [spark.read.parquet(f"{scratch}/{n}/dead").select("seq").collect() for n in ("all", "one")]
    assert sorted(r[0] for r in dead[0]) == sorted(r[0] for r in dead[1])
