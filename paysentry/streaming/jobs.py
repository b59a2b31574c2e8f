"""Streaming jobs over a folder of landed message files or the decision table.

Each job runs a Structured Streaming query with a checkpoint, so a stopped
job resumes where it ended.  The ``*_job(spark, tables_dir)`` functions run
the query until all available input is processed (``availableNow``) and
return the result read back from the sink; ``start_*`` functions start the
same queries for continuous operation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysentry.config import STATUS_DECLINED, TOP_CUSTOMERS_LIMIT
from paysentry.functions.timeutil import diff_ms, utc_date, utc_minute
from paysentry.operators.dedup import drop_stored
from paysentry.operators.ingest import INVALID, VALID, inspect_messages
from paysentry.operators.velocity import arrival_velocity
from paysentry.plans import pipeline
from paysentry.schemas import DECISION_SCHEMA, MESSAGE_SCHEMA, PAYMENT_FIELDS
from paysentry.session import ensure_checkpoint_dir, new_output_dir, table_path
from paysentry.sources import tables
from paysentry.sources.dead_letters import DEAD_LETTER_COLUMNS, read_dead_letters
from paysentry.sources.decision_table import DecisionTable, read_scored
from paysentry.sources.files import has_data_files
from paysentry.streaming.operators import first_delivery, pass_new_keys, velocity_on_arrival
from paysentry.streaming.results import LatestResult


class StreamInputError(RuntimeError):
    """Raised when the table that a stream should read has no data files."""


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet table, one file or a folder of any depth, with an explicit schema, from the earliest file."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The payment messages landed at ``path``: ``seq, kafka_partition, kafka_offset, event_time, value``."""
    return read_stream(spark, path, MESSAGE_SCHEMA, max_files_per_trigger)


KAFKA_PARTITION_SLOTS = 4096


def kafka_message_stream(spark: SparkSession, servers: str, topic: str = "payments") -> DataFrame:
    """The same envelope from a Kafka topic (needs the Kafka connector on the classpath).

    Offsets repeat across partitions, so ``seq`` is ``offset * 4096 + partition``:
    unique for topics of up to 4096 partitions and increasing within each
    partition, which is all the order Kafka itself guarantees.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", "earliest").load())
    seq = F.col("offset") * F.lit(KAFKA_PARTITION_SLOTS) + F.col("partition")
    return raw.select(seq.alias("seq"), F.col("partition").alias("kafka_partition"),
                      F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("event_time"),
                      F.col("value"))


def decision_stream(spark: SparkSession, path: str) -> DataFrame:
    """The decision table at ``path`` read as a stream (new files are new decisions)."""
    return read_stream(spark, path, DECISION_SCHEMA)


def existing_table(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Path of a stream's input table; stops when it has no data, which a stream would take for no news."""
    path = table_path(tables_dir, name)
    if not has_data_files(spark, path):
        raise StreamInputError(f"no data files at {path}")
    return path


def run_append(df: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Append a stream to a Parquet folder (exactly once) and wait when draining."""
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="3 seconds")
    q = writer.start(out_path)
    if available_now:
        q.awaitTermination()
    return q


def run_complete(df: DataFrame, out_path: str, checkpoint: str, finalize=None, available_now: bool = True):
    """Keep a complete-mode aggregate current: each trigger writes a new ``LatestResult`` at ``out_path``."""
    result = LatestResult(df.sparkSession, out_path)

    def write(batch: DataFrame, epoch: int) -> None:
        result.write(finalize(batch) if finalize else batch, epoch)

    writer = (df.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="3 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def run_top_customers(decisions: DataFrame, out_path: str, checkpoint: str, limit: int = TOP_CUSTOMERS_LIMIT,
                      available_now: bool = True):
    """Keep the customers with most declines current: each trigger writes a new ``LatestResult`` at ``out_path``.

    A refresh sees only the customers that had decisions since the last one, and the last top list.  That is enough, as
    totals never fall: a customer without new decisions can't enter the list.
    """
    totals = customer_totals_stream(decisions)
    result = LatestResult(decisions.sparkSession, out_path)

    def refresh(changed: DataFrame, epoch: int) -> None:
        known = changed.unionByName(result.read(totals.schema, before_epoch=epoch))
        newest = known.groupBy("customer_id").agg(F.max("total_tx").alias("total_tx"), F.max("fraud_tx").alias("fraud_tx"))
        result.write(top_customers(newest, limit), epoch)

    return run_batches(totals, refresh, checkpoint, available_now)


def run_batches(rows: DataFrame, on_batch, checkpoint: str, available_now: bool):
    """Hand the changed rows of every trigger to ``on_batch`` and wait when draining."""
    writer = rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(on_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="3 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    if has_data_files(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


# --- message stream jobs ---------------------------------------------------------------

def read_payment_stream_job(spark, tables_dir, out_dir=None) -> DataFrame:
    """Land every message of the stream unchanged in a Parquet folder and return it."""
    base = out_dir or new_output_dir(spark, "landed")
    run_append(message_stream(spark, existing_table(spark, tables_dir, "payment_messages")), f"{base}/messages", f"{base}/_checkpoint")
    return _read_or_empty(spark, f"{base}/messages", MESSAGE_SCHEMA)


def dead_letter_stream(messages: DataFrame) -> DataFrame:
    return inspect_messages(messages).filter(F.col("outcome") == INVALID).select(*DEAD_LETTER_COLUMNS)


def stream_dead_letters_job(spark, tables_dir, out_dir=None) -> DataFrame:
    """Continuously route invalid messages to a dead-letter folder."""
    base = out_dir or new_output_dir(spark, "stream_dead_letters")
    run_append(dead_letter_stream(message_stream(spark, existing_table(spark, tables_dir, "payment_messages"))), f"{base}/dead_letters", f"{base}/_checkpoint")
    return read_dead_letters(spark, f"{base}/dead_letters")


def kept_payment_stream(messages: DataFrame) -> DataFrame:
    """Valid payments, the first per transaction_id in seq order (state-store operator)."""
    valid = inspect_messages(messages).filter(F.col("outcome") == VALID)
    return first_delivery(valid.select("seq", "event_time", *PAYMENT_FIELDS))


def first_payment_schema() -> T.StructType:
    ids = [T.StructField(c, T.StringType()) for c in ("transaction_id", "customer_id")]
    numbers = [T.StructField(c, T.DoubleType()) for c in ("amount", "feature_1", "feature_2", "feature_3")]
    return T.StructType([MESSAGE_SCHEMA["seq"], MESSAGE_SCHEMA["event_time"], *ids, *numbers, T.StructField("batch", T.LongType())])


def kept_table_schema() -> T.StructType:
    """First payments with their velocity, in folders by the UTC date of the payment."""
    return T.StructType([*first_payment_schema().fields, T.StructField("recent_count", T.LongType()),
                         T.StructField("event_date", T.DateType())])


def first_payments(messages: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Each valid payment of the stream once, unless its id is in the stream ``stored``; run it in update mode."""
    valid = inspect_messages(messages).filter(F.col("outcome") == VALID).select("seq", "event_time", *PAYMENT_FIELDS)
    return pass_new_keys(valid, "transaction_id", "seq", stored)


def append_once(spark: SparkSession, out_path: str, schema: T.StructType, prepare=None, partition_by: tuple[str, ...] = ()):
    """A batch handler that appends rows with the number of their ``batch``, each once.

    Only the first batch after a start can have been written before, wholly or in part, so only that one is compared
    with the table.  ``prepare(rows, earlier)`` may add columns; ``earlier`` is the table as the batches before left it.
    """
    started = False

    def write(rows: DataFrame, epoch: int) -> None:
        nonlocal started
        table = _read_or_empty(spark, out_path, schema)
        rows = rows.withColumn("batch", F.lit(epoch).cast("long"))
        if prepare:
            rows = prepare(rows, table.filter(F.col("batch") < epoch))
        if not started:
            written = table.filter(F.col("batch") == epoch)
            rows = drop_stored(rows, written).select(*schema.fieldNames()).checkpoint()
        rows.select(*schema.fieldNames()).write.mode("append").partitionBy(*partition_by).parquet(out_path)
        started = True

    return write


def _with_velocity(rows: DataFrame, earlier: DataFrame) -> DataFrame:
    history = earlier.select("customer_id", F.col("event_time").alias("created_at"), F.col("event_date").alias("created_date"))
    return arrival_velocity(rows, history=history).withColumn("event_date", utc_date(F.col("event_time")))


def start_kept_payments(spark: SparkSession, messages: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Keep each payment once and count its velocity on arrival, continuously.

    Keyed state in the checkpoint folder remembers the ids already seen, and the kept payments at ``out_path`` are the
    history that new ones are counted against; only the days that new payments fall on are read.  So a trigger costs the
    same however long the stream has run.  The two folders belong together: a restart with both loses and repeats
    nothing, and the result does not depend on the trigger size.
    """
    ensure_checkpoint_dir(spark)
    write = append_once(spark, out_path, kept_table_schema(), _with_velocity, ("event_date",))
    return run_batches(first_payments(messages), write, checkpoint, available_now)


def start_dedup(spark: SparkSession, messages: DataFrame, stored: DataFrame, out_path: str, checkpoint: str,
                available_now: bool = True):
    """Append each payment of the stream to ``out_path`` once, unless the stream ``stored`` had its transaction_id before.

    Stored ids are read once, as they come, and then remembered in the same keyed state as those of the payments.
    """
    ensure_checkpoint_dir(spark)
    return run_batches(first_payments(messages, stored), append_once(spark, out_path, first_payment_schema()), checkpoint,
                        available_now)


def stream_velocity_job(spark, tables_dir, out_dir=None) -> DataFrame:
    """Per kept payment, earlier-arrived payments of its customer within 60 s."""
    base = out_dir or new_output_dir(spark, "stream_velocity")
    start_kept_payments(spark, message_stream(spark, existing_table(spark, tables_dir, "payment_messages")), f"{base}/kept", f"{base}/_checkpoint")
    kept = _read_or_empty(spark, f"{base}/kept", kept_table_schema())
    return kept.select("transaction_id", "customer_id", "event_time", "seq", "recent_count")


def stream_velocity_alerts_job(spark, tables_dir, out_dir=None) -> DataFrame:
    """One alert per kept payment whose arrival count reaches the velocity threshold."""
    from paysentry.functions.rules import velocity_hit

    base = out_dir or new_output_dir(spark, "stream_velocity_alerts")
    start_kept_payments(spark, message_stream(spark, existing_table(spark, tables_dir, "payment_messages")), f"{base}/kept", f"{base}/_checkpoint")
    kept = _read_or_empty(spark, f"{base}/kept", kept_table_schema())
    return (kept.filter(velocity_hit(F.col("recent_count")))
            .select("transaction_id", "customer_id", "recent_count", "event_time"))


def stream_dedup_job(spark, tables_dir, out_dir=None) -> DataFrame:
    """Each payment once, however often redelivered, and never one already stored."""
    base = out_dir or new_output_dir(spark, "stream_dedup")
    start_dedup(spark, message_stream(spark, existing_table(spark, tables_dir, "payment_messages")),
                decision_stream(spark, existing_table(spark, tables_dir, "decisions")), f"{base}/kept", f"{base}/_checkpoint")
    return _read_or_empty(spark, f"{base}/kept", first_payment_schema()).select(*PAYMENT_FIELDS, "seq")


def state_store_velocity_job(spark, tables_dir, out_dir=None) -> DataFrame:
    """The same per-payment velocity with Spark's state store instead of a kept table.

    Two queries joined by a file sink: the first keeps the first delivery per
    id in keyed state, the second counts velocity in state keyed by (event-time
    shard, customer bucket).
    """
    base = out_dir or new_output_dir(spark, "state_store_velocity")
    run_append(kept_payment_stream(message_stream(spark, existing_table(spark, tables_dir, "payment_messages"))), f"{base}/first", f"{base}/_checkpoint_first")
    first_schema = kept_payment_stream(message_stream(spark, existing_table(spark, tables_dir, "payment_messages"))).schema
    counted = velocity_on_arrival(read_stream(spark, f"{base}/first", first_schema)).select(
        "transaction_id", "customer_id", "event_time", "seq", "recent_count")
    run_append(counted, f"{base}/velocity", f"{base}/_checkpoint_velocity")
    return _read_or_empty(spark, f"{base}/velocity", counted.schema)


def start_scoring(spark: SparkSession, messages: DataFrame, model_scores: DataFrame, table: DecisionTable,
                  dead_letter_path: str, checkpoint: str, available_now: bool = True):
    """Continuously score the message stream into the decision table.

    Each micro-batch runs the batch scoring job: new payments are those not in
    the table and not on an earlier valid message, velocity counts the stored
    decisions and earlier new payments, ids continue after the stored maximum.
    The table itself is the de-duplication memory, so a replayed batch after a
    restart stores nothing twice.
    """
    def score_batch(batch: DataFrame, _epoch: int) -> None:
        pipeline.score_message_backlog(batch, model_scores, table, dead_letter_path)

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(score_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="3 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def stream_scoring_job(spark, tables_dir, out_dir=None) -> DataFrame:
    """Score the message stream into a new decision table over the stored decisions; return new rows."""
    base = out_dir or new_output_dir(spark, "stream_scoring")
    table = DecisionTable(spark, f"{base}/decisions", baseline=tables.decisions(spark, tables_dir))
    start_scoring(spark, message_stream(spark, existing_table(spark, tables_dir, "payment_messages")), tables.model_scores(spark, tables_dir), table,
                  f"{base}/dead_letters", f"{base}/_checkpoint")
    if not has_data_files(spark, f"{base}/decisions"):
        return spark.createDataFrame([], DECISION_SCHEMA)
    return read_scored(spark, f"{base}/decisions")


# --- decision stream monitoring ---------------------------------------------------------

def status_totals_stream(decisions: DataFrame) -> DataFrame:
    return decisions.groupBy("status").agg(F.count(F.lit(1)).alias("total"))


def reason_breakdown_stream(decisions: DataFrame) -> DataFrame:
    return decisions.groupBy("reason").agg(F.count(F.lit(1)).alias("total"))


def fraud_rate_stream(decisions: DataFrame) -> DataFrame:
    return (decisions.groupBy(utc_minute(F.col("created_at")).alias("minute"))
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(F.col("status") == STATUS_DECLINED).cast("long").alias("declined"))
            .withColumn("fraud_rate", F.col("declined").cast("double") / F.col("total").cast("double")))


def latency_stream(decisions: DataFrame) -> DataFrame:
    lat = F.when(F.col("processed_at").isNotNull(), diff_ms(F.col("processed_at"), F.col("created_at")))
    return decisions.agg(F.avg(lat).alias("avg_latency_ms"), F.max(lat).alias("max_latency_ms"))


def latency_percentiles_stream(decisions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 of processing latency (mergeable sketches in state)."""
    lat = F.when(F.col("processed_at").isNotNull(), diff_ms(F.col("processed_at"), F.col("created_at")))
    return decisions.agg(F.percentile_approx(lat, [0.5, 0.95, 0.99], accuracy).alias("q"))


def _percentile_columns(batch: DataFrame) -> DataFrame:
    return batch.select(F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


def customer_totals_stream(decisions: DataFrame) -> DataFrame:
    return decisions.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_tx"),
        F.sum(F.when(F.col("status") == STATUS_DECLINED, 1).otherwise(0)).cast("long").alias("fraud_tx"))


def top_customers(batch: DataFrame, limit: int = TOP_CUSTOMERS_LIMIT) -> DataFrame:
    return batch.orderBy(F.desc("fraud_tx"), F.asc("customer_id")).limit(limit)


def throughput_stream(decisions: DataFrame) -> DataFrame:
    return decisions.groupBy(utc_minute(F.col("created_at")).alias("minute")).agg(F.count(F.lit(1)).alias("tx_count"))


def _complete_job(spark, tables_dir, out_dir, name, build, finalize=None) -> DataFrame:
    base = out_dir or new_output_dir(spark, name)
    agg = build(decision_stream(spark, existing_table(spark, tables_dir, "decisions")))
    run_complete(agg, f"{base}/result", f"{base}/_checkpoint", finalize)
    empty = spark.createDataFrame([], agg.schema)
    schema = (finalize(empty) if finalize else empty).schema
    return LatestResult(spark, f"{base}/result").read(schema)


def stream_status_totals_job(spark, tables_dir, out_dir=None):
    return _complete_job(spark, tables_dir, out_dir, "stream_status_totals", status_totals_stream)


def stream_reason_breakdown_job(spark, tables_dir, out_dir=None):
    return _complete_job(spark, tables_dir, out_dir, "stream_reason_breakdown", reason_breakdown_stream)


def stream_fraud_rate_job(spark, tables_dir, out_dir=None):
    return _complete_job(spark, tables_dir, out_dir, "stream_fraud_rate", fraud_rate_stream)


def stream_latency_metrics_job(spark, tables_dir, out_dir=None):
    return _complete_job(spark, tables_dir, out_dir, "stream_latency_metrics", latency_stream)


def stream_top_risk_customers_job(spark, tables_dir, out_dir=None):
    base = out_dir or new_output_dir(spark, "stream_top_risk_customers")
    decisions = decision_stream(spark, existing_table(spark, tables_dir, "decisions"))
    run_top_customers(decisions, f"{base}/result", f"{base}/_checkpoint")
    return LatestResult(spark, f"{base}/result").read(customer_totals_stream(decisions).schema)


def stream_latency_percentiles_job(spark, tables_dir, out_dir=None):
    """Approximate latency percentiles kept current over the decision stream."""
    return _complete_job(spark, tables_dir, out_dir, "stream_latency_percentiles", latency_percentiles_stream,
                         _percentile_columns)


def stream_throughput_job(spark, tables_dir, out_dir=None):
    return _complete_job(spark, tables_dir, out_dir, "stream_throughput", throughput_stream)


# Final results of the streaming jobs in plain SQL (DuckDB dialect), for tests.
READ_PAYMENT_STREAM_SQL = "SELECT seq, kafka_partition, kafka_offset, event_time, value FROM payment_messages"

STREAM_THROUGHPUT_SQL = """
SELECT to_timestamp((epoch_us(created_at) // 60000000) * 60) AS minute, count(*)::BIGINT AS tx_count
FROM decisions GROUP BY 1
"""
