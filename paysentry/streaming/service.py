"""The scoring service: a trained model decides every incoming payment until the service is stopped."""

from __future__ import annotations

import signal
import threading
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paysentry.plans import jobs, pipeline
from paysentry.schemas import DECISION_SCHEMA
from paysentry.session import new_output_dir
from paysentry.sources import tables
from paysentry.sources.dead_letters import publish_dead_letters
from paysentry.sources.decision_table import DecisionTable, read_scored
from paysentry.sources.files import has_data_files, make_folder
from paysentry.streaming.jobs import existing_table, kafka_message_stream, message_stream


def start_service(messages: DataFrame, model, table: DecisionTable, dead_letter_path: str, checkpoint: str,
                  available_now: bool = False, publish_failures=None) -> StreamingQuery:
    """Score the message stream with ``model`` into ``table``, which is created if it is missing.

    The stream's place is saved after each micro-batch.  A batch cut short runs again after a restart and stores only what
    the table lacks, so no payment is lost or stored twice.
    """
    make_folder(messages.sparkSession, table.path)

    def decide(batch: DataFrame, _epoch: int) -> None:
        pipeline.decide_classified(pipeline.classify_with_model(batch, model), table, dead_letter_path, publish_failures=publish_failures)

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(decide)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="3 seconds")).start()


def run_until_stopped(query: StreamingQuery) -> None:
    """Wait for the query; an interrupt or a request to terminate stops it in order.  A query that fails raises its error."""
    asked = threading.Event()
    before = {number: signal.signal(number, lambda *_: asked.set()) for number in (signal.SIGINT, signal.SIGTERM)}
    try:
        while query.isActive and not asked.wait(1):
            pass
        if not asked.is_set():
            query.awaitTermination()
        query.stop()
    finally:
        for number, handler in before.items():
            signal.signal(number, handler)


def serve(spark: SparkSession, tables_dir: str, state_dir: str, kafka_servers: str | None = None, topic: str = "payments",
          dead_letter_topic: str = "payments_dlq") -> None:
    """Run the service until it is stopped.

    Messages come from ``payment_messages`` in ``tables_dir``, files that land later included, or from a Kafka topic, whose failures then go to
    ``dead_letter_topic`` as well.  ``state_dir`` holds the model (trained on ``labelled_payments`` if there is none yet), the decision
    table, dead letters and the stream's place; the next run goes on from there.
    """
    model = jobs.load_or_train_model(spark, tables_dir, f"{state_dir}/model")
    if kafka_servers:
        messages, publish = kafka_message_stream(spark, kafka_servers, topic), partial(
            publish_dead_letters, servers=kafka_servers, topic=dead_letter_topic)
    else:
        messages, publish = message_stream(spark, existing_table(spark, tables_dir, "payment_messages")), None
    run_until_stopped(start_service(messages, model, DecisionTable(spark, f"{state_dir}/decisions"), f"{state_dir}/dead_letters",
                                    f"{state_dir}/checkpoint", publish_failures=publish))


def run_scoring_service_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Let the service decide all messages on top of the stored decisions, and return the new ones."""
    base = out_dir or new_output_dir(spark, "service")
    model = jobs.load_or_train_model(spark, tables_dir, f"{base}/model")
    table = DecisionTable(spark, f"{base}/decisions", baseline=tables.decisions(spark, tables_dir))
    messages = message_stream(spark, existing_table(spark, tables_dir, "payment_messages"))
    start_service(messages, model, table, f"{base}/dead_letters", f"{base}/checkpoint", available_now=True).awaitTermination()
    if not has_data_files(spark, table.path):
        return spark.createDataFrame([], DECISION_SCHEMA)
    return read_scored(spark, table.path)
