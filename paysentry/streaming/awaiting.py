"""Holding payments until their model score arrives on a stream of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.config import CURRENT_MODEL_VERSION
from paysentry.functions.rules import is_usable_score
from paysentry.operators.ingest import VALID, inspect_messages
from paysentry.schemas import TABLE_SCHEMAS
from paysentry.session import new_output_dir
from paysentry.sources.files import has_data_files
from paysentry.streaming import jobs

SCORED_PAYMENT_SCHEMA = ("transaction_id string, customer_id string, amount double, event_time timestamp, "
                         "ml_score double, scored_at timestamp")


def match_scores(messages: DataFrame, model_scores: DataFrame, model_version: str = CURRENT_MODEL_VERSION) -> DataFrame:
    """Payments with their newest score, whenever either changes; run it in update mode.

    Per transaction_id the state holds the first valid payment in seq order and the newest score of the model version, and
    waits for whichever is missing for as long as it takes.  ``ml_score`` is null when the newest score is unusable: the row then
    takes back an earlier one.
    """
    valid = inspect_messages(messages).filter(F.col("outcome") == VALID)
    payments = valid.select("transaction_id", F.struct("customer_id", "amount", "event_time").alias("payment"), "seq")
    usable = F.when(is_usable_score(F.col("ml_score")), F.col("ml_score"))
    scores = (model_scores.filter((F.col("model_version") == model_version) & F.col("transaction_id").isNotNull())
              .select("transaction_id", F.struct(usable.alias("ml_score"), "scored_at").alias("score"), "scored_at"))
    newest = (payments.unionByName(scores, allowMissingColumns=True).groupBy("transaction_id")
              .agg(F.min_by("payment", "seq").alias("payment"), F.max_by("score", "scored_at").alias("score")))
    return newest.filter(F.col("payment").isNotNull() & F.col("score").isNotNull()).select("transaction_id", "payment.*", "score.*")


def start_awaiting_scores(messages: DataFrame, model_scores: DataFrame, out_path: str, checkpoint: str,
                          model_version: str = CURRENT_MODEL_VERSION, available_now: bool = True):
    """Append every change of a scored payment to ``out_path``; ``read_scored_payments`` gives the present state.

    A trigger that is repeated after a stop appends the same changes again, which readers don't notice.
    """
    def write(changes: DataFrame, epoch: int) -> None:
        changes.withColumn("batch", F.lit(epoch).cast("long")).write.mode("append").parquet(out_path)

    return jobs.run_batches(match_scores(messages, model_scores, model_version), write, checkpoint, available_now)


def read_scored_payments(spark: SparkSession, path: str) -> DataFrame:
    """One row per payment whose newest score is usable."""
    if not has_data_files(spark, path):
        return spark.createDataFrame([], SCORED_PAYMENT_SCHEMA)
    changes = spark.read.schema(f"{SCORED_PAYMENT_SCHEMA}, batch long").parquet(path)
    columns = [c for c in changes.columns if c not in ("transaction_id", "batch")]
    newest = changes.groupBy("transaction_id").agg(F.max_by(F.struct(*columns), "batch").alias("row"))
    return newest.select("transaction_id", "row.*").filter(F.col("ml_score").isNotNull())


def stream_await_scores_job(spark, tables_dir, model_version: str = CURRENT_MODEL_VERSION, out_dir=None) -> DataFrame:
    """Match the message stream with the stream of model scores, whichever comes first."""
    base = out_dir or new_output_dir(spark, "stream_await_scores")
    scores = jobs.read_stream(spark, jobs.existing_table(spark, tables_dir, "model_scores"), TABLE_SCHEMAS["model_scores"])
    start_awaiting_scores(jobs.message_stream(spark, jobs.existing_table(spark, tables_dir, "payment_messages")), scores,
                          f"{base}/changes", f"{base}/_checkpoint", model_version)
    return read_scored_payments(spark, f"{base}/changes")
