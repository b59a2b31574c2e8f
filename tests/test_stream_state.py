"""Streams that remember keys in state: what they pass, replace and take back over several triggers."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from paysentry.operators.model_scores import latest_model_scores
from paysentry.plans import monitoring
from paysentry.schemas import DECISION_SCHEMA, MESSAGE_SCHEMA, TABLE_SCHEMAS
from paysentry.sources import tables
from paysentry.streaming import awaiting
from paysentry.streaming import jobs as stream_jobs

NOON = dt.datetime(2026, 3, 2, 12, 0, tzinfo=dt.timezone.utc)


def _land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _message(seq, transaction, amount=1.0):
    """A made-up payment message."""
    body = {"transaction_id": transaction, "customer_id": "CUST_1", "amount": amount, "feature_1": 0.1, "feature_2": 0.1, "feature_3": 0.1}
    return (seq, 0, seq, NOON + dt.timedelta(seconds=seq), json.dumps(body).encode())


def _score(transaction, value, second, version="rf-2026.03"):
    return (transaction, version, value, NOON + dt.timedelta(seconds=second))


def test_payments_wait_for_scores_in_either_order(spark, scratch):
    messages, scores = f"{scratch}/messages", f"{scratch}/scores"
    score_schema = TABLE_SCHEMAS["model_scores"]

    def run():
        awaiting.start_awaiting_scores(stream_jobs.message_stream(spark, messages), stream_jobs.read_stream(spark, scores, score_schema),
                                       f"{scratch}/out", f"{scratch}/ck")
        return {r["transaction_id"]: (r["amount"], r["ml_score"]) for r in awaiting.read_scored_payments(spark, f"{scratch}/out").collect()}

    _land(spark, messages, [_message(1, "a"), _message(2, "b"), _message(2, "b")], MESSAGE_SCHEMA)
    _land(spark, scores, [_score("c", 0.3, 1), _score("b", 0.9, 1, "rf-2026.02")], score_schema)
    assert run() == {}
    _land(spark, scores, [_score("a", 0.4, 5), _score("b", None, 5)], score_schema)
    _land(spark, messages, [_message(3, "c"), _message(4, "a", 99.0)], MESSAGE_SCHEMA)
    assert run() == {"a": (1.0, 0.4), "c": (1.0, 0.3)}
    _land(spark, scores, [_score("a", float("nan"), 9), _score("b", 0.0, 9), _score("c", 0.8, 0)], score_schema)
    assert run() == {"b": (1.0, 0.0), "c": (1.0, 0.3)}
    _land(spark, scores, [_score("a", 1.0, 10), _score("a", 1.0, 10)], score_schema)
    assert run() == {"a": (1.0, 1.0), "b": (1.0, 0.0), "c": (1.0, 0.3)}
    assert run() == {"a": (1.0, 1.0), "b": (1.0, 0.0), "c": (1.0, 0.3)}


def test_awaited_scores_equal_a_join_of_whole_tables(spark, tiny_dir, scratch):
    got = awaiting.stream_await_scores_job(spark, tiny_dir, out_dir=f"{scratch}/a")
    kept = stream_jobs.stream_velocity_job(spark, tiny_dir, f"{scratch}/v").select("transaction_id", "customer_id", "event_time")
    scores = latest_model_scores(tables.model_scores(spark, tiny_dir)).filter(F.col("ml_score").isNotNull())
    expected = kept.join(scores, "transaction_id").select("transaction_id", "customer_id", "event_time", "ml_score", "scored_at")
    assert sorted(got.drop("amount").collect()) == sorted(expected.collect()) != []


def test_dedup_passes_each_payment_once_and_none_already_stored(spark, scratch):
    messages, stored = f"{scratch}/messages", f"{scratch}/stored"

    def run():
        stream_jobs.start_dedup(spark, stream_jobs.message_stream(spark, messages), stream_jobs.read_stream(spark, stored, "transaction_id string"),
                                f"{scratch}/out", f"{scratch}/ck")
        return sorted((r["transaction_id"], r["seq"], r["amount"]) for r in spark.read.parquet(f"{scratch}/out").collect())

    _land(spark, stored, [("old",), (None,)], "transaction_id string")
    _land(spark, messages, [_message(5, "a", 5.0), _message(3, "a", 3.0), _message(4, "old")], MESSAGE_SCHEMA)
    assert run() == [("a", 3, 3.0)]
    _land(spark, messages, [_message(1, "a"), _message(6, "b"), _message(7, "old")], MESSAGE_SCHEMA)
    _land(spark, stored, [("a",), ("c",)], "transaction_id string")
    assert run() == [("a", 3, 3.0), ("b", 6, 1.0)]
    _land(spark, messages, [_message(8, "c"), _message(9, "b"), _message(10, "d")], MESSAGE_SCHEMA)
    assert run() == [("a", 3, 3.0), ("b", 6, 1.0), ("d", 10, 1.0)]


def test_a_batch_written_before_a_stop_is_not_written_again(spark, scratch):
    """The handler gets batch 1 again after a stop that came when half of it was stored."""
    schema = stream_jobs.kept_table_schema()
    rows = [(k, NOON + dt.timedelta(seconds=k), f"t{k}", "CUST_1", 1.0, 0.1, 0.1, 0.1) for k in range(6)]
    columns = "seq long, event_time timestamp, transaction_id string, customer_id string, amount double, feature_1 double, feature_2 double, feature_3 double"
    payments = spark.createDataFrame(rows, columns)
    out = f"{scratch}/kept"

    def handler():
        return stream_jobs.append_once(spark, out, schema, stream_jobs._with_velocity, ("event_date",))

    handler()(payments.filter("seq < 2"), 0)
    whole = stream_jobs._with_velocity(payments.filter("seq >= 2").withColumn("batch", F.lit(1).cast("long")),
                                       spark.read.schema(schema).parquet(out))
    whole.filter("seq in (3, 5)").write.mode("append").partitionBy("event_date").parquet(out)
    handler()(payments.filter("seq >= 2"), 1)
    assert sorted((r["seq"], r["recent_count"]) for r in spark.read.parquet(out).collect()) == [(k, k) for k in range(6)]


def test_top_customers_stay_exact_over_many_triggers(spark, tiny_dir, scratch):
    decisions = tables.decisions(spark, tiny_dir)
    decisions.repartition(5, "id").write.parquet(f"{scratch}/decisions")
    stream = stream_jobs.read_stream(spark, f"{scratch}/decisions", DECISION_SCHEMA, 1)
    stream_jobs.run_top_customers(stream, f"{scratch}/top", f"{scratch}/ck")
    got = stream_jobs.LatestResult(spark, f"{scratch}/top").read("customer_id string, total_tx long, fraud_tx long")
    assert sorted(got.collect()) == sorted(monitoring.top_risk_customers(decisions).collect())
