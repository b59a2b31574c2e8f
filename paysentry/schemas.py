"""Declared schemas of every table the engine reads or writes.

Readers always pass these explicitly, so no job depends on schema inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

DECISION_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("prediction", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("processed_at", T.TimestampType()),
])

DECISION_COLUMNS = [f.name for f in DECISION_SCHEMA.fields]

PAYMENT_RECORD_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("feature_1", T.DoubleType()),
    T.StructField("feature_2", T.DoubleType()),
    T.StructField("feature_3", T.DoubleType()),
    T.StructField("event_time", T.TimestampType()),
])

MODEL_SCORE_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("ml_score", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

LABELLED_PAYMENT_SCHEMA = T.StructType([
    T.StructField("example_id", T.LongType()),
    T.StructField("feature_1", T.DoubleType()),
    T.StructField("feature_2", T.DoubleType()),
    T.StructField("feature_3", T.DoubleType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("labelled_at", T.TimestampType()),
])

MESSAGE_PRODUCER_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("producer", T.StringType()),
])

# The six fields of a payment message, as the scoring job types them.
PAYMENT_FIELDS = ["transaction_id", "customer_id", "amount", "feature_1", "feature_2", "feature_3"]
ID_FIELDS = ["transaction_id", "customer_id"]
NUMERIC_FIELDS = ["amount", "feature_1", "feature_2", "feature_3"]
FEATURES = ["feature_1", "feature_2", "feature_3"]

TABLE_SCHEMAS = {
    "payment_messages": MESSAGE_SCHEMA,
    "decisions": DECISION_SCHEMA,
    "payment_records": PAYMENT_RECORD_SCHEMA,
    "model_scores": MODEL_SCORE_SCHEMA,
    "labelled_payments": LABELLED_PAYMENT_SCHEMA,
    "message_producers": MESSAGE_PRODUCER_SCHEMA,
}
