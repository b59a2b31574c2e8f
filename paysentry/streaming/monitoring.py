"""The monitoring panels kept current over the decision stream, for a dashboard that refreshes every few seconds."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.config import HIGH_RISK_LIMIT, HIGH_RISK_THRESHOLD, SUSPECT_MIN_COUNT
from paysentry.functions.timeutil import as_timestamp
from paysentry.plans import monitoring
from paysentry.schemas import DECISION_SCHEMA
from paysentry.session import new_output_dir
from paysentry.streaming import jobs
from paysentry.streaming.results import LatestResult

SUSPECT_SCHEMA = "customer_id string, tx_count long"


def _clock(spark: SparkSession) -> DataFrame:
    """A stream without rows that still makes every trigger run, so that panels move on when no decision arrives."""
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load().filter(F.col("value") < 0)
    return ticks.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in DECISION_SCHEMA.fields])


def start_recent_panel(decisions: DataFrame, folder: str, panel: Callable[[DataFrame, object], DataFrame],
                       minutes: float, as_of=None, available_now: bool = False, interval: str = "3 seconds"):
    """Keep ``panel(recent decisions, as_of)`` current in ``folder``; ``as_of`` defaults to the time of each refresh.

    The stream's memory is the decisions that are still in the window or ahead of it, however late
    or early they come.  Each refresh writes what is left of it together with the new decisions,
    so neither trigger size nor restarts change the result.  A stream with ``available_now`` stops
    at the end of its input and needs a folder of its own.
    """
    spark = decisions.sparkSession
    memory, result = LatestResult(spark, f"{folder}/recent"), LatestResult(spark, f"{folder}/result")

    def refresh(batch: DataFrame, epoch: int) -> None:
        now = as_of or dt.datetime.now(dt.timezone.utc)
        start = as_timestamp(now) - F.make_dt_interval(secs=F.lit(minutes * 60.0))
        known = memory.read(DECISION_SCHEMA, before_epoch=epoch)
        memory.write(known.unionByName(batch).filter(F.col("created_at") >= start), epoch)
        result.write(panel(memory.read(DECISION_SCHEMA), now), epoch)

    source = decisions if available_now else decisions.unionByName(_clock(spark))
    writer = source.writeStream.option("checkpointLocation", f"{folder}/_checkpoint").foreachBatch(refresh)
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()
    if available_now:
        query.awaitTermination()
    return query


def start_velocity_suspects(decisions: DataFrame, folder: str, as_of=None, minutes: float = 1,
                            min_count: int = SUSPECT_MIN_COUNT, **options):
    """Keep the customers with at least ``min_count`` decisions in the last ``minutes`` current."""
    return start_recent_panel(decisions, folder, lambda d, now: monitoring.velocity_suspects(d, now, minutes, min_count),
                              minutes, as_of, **options)


def start_recent_high_risk(decisions: DataFrame, folder: str, as_of=None, minutes: float = 5,
                           threshold: float = HIGH_RISK_THRESHOLD, limit: int = HIGH_RISK_LIMIT, **options):
    """Keep the ``limit`` riskiest decisions of the last ``minutes`` current."""
    return start_recent_panel(decisions, folder,
                              lambda d, now: monitoring.recent_high_risk(d, now, minutes, threshold, limit),
                              minutes, as_of, **options)


def _decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.decision_stream(spark, jobs.existing_table(spark, tables_dir, "decisions"))


def stream_velocity_suspects_job(spark, tables_dir, as_of=None, minutes=1, min_count=SUSPECT_MIN_COUNT, out_dir=None):
    folder = out_dir or new_output_dir(spark, "stream_velocity_suspects")
    start_velocity_suspects(_decisions(spark, tables_dir), folder, as_of, minutes, min_count, available_now=True)
    return LatestResult(spark, f"{folder}/result").read(SUSPECT_SCHEMA)


def stream_recent_high_risk_job(spark, tables_dir, as_of=None, minutes=5, threshold=HIGH_RISK_THRESHOLD,
                                limit=HIGH_RISK_LIMIT, out_dir=None):
    folder = out_dir or new_output_dir(spark, "stream_recent_high_risk")
    start_recent_high_risk(_decisions(spark, tables_dir), folder, as_of, minutes, threshold, limit, available_now=True)
    return LatestResult(spark, f"{folder}/result").read(DECISION_SCHEMA)


# Panels over all decisions: the aggregate kept in the stream's state, and what its result goes through.
LIFETIME_PANELS = {
    "status_totals": (jobs.status_totals_stream, None),
    "reason_breakdown": (jobs.reason_breakdown_stream, None),
    "latency": (jobs.latency_stream, None),
    "throughput_per_minute": (jobs.throughput_stream, None),
}


def start_monitoring(decisions: DataFrame, folder: str, as_of=None, available_now: bool = False) -> list:
    """Start one stream per panel (each has its own aggregate); ``read_panels`` reads them while they run."""
    queries = [jobs.run_complete(build(decisions), f"{folder}/{name}/result", f"{folder}/{name}/_checkpoint", finish,
                                 available_now)
               for name, (build, finish) in LIFETIME_PANELS.items()]
    top = f"{folder}/top_risk_customers"
    queries.append(jobs.run_top_customers(decisions, f"{top}/result", f"{top}/_checkpoint", available_now=available_now))
    queries.append(start_velocity_suspects(decisions, f"{folder}/velocity_suspects", as_of, available_now=available_now))
    queries.append(start_recent_high_risk(decisions, f"{folder}/recent_high_risk", as_of, available_now=available_now))
    return queries


def read_panels(spark: SparkSession, folder: str) -> DataFrame:
    """The newest state of all panels as ``panel, item, value`` rows."""
    def panel(name: str, schema: str, item, value) -> DataFrame:
        rows = LatestResult(spark, f"{folder}/{name}/result").read(schema)
        return rows.select(F.lit(name).alias("panel"), item.alias("item"), value.cast("double").alias("value"))

    total = F.col("total")
    panels = [
        panel("status_totals", "status string, total long", F.col("status"), total),
        panel("reason_breakdown", "reason string, total long", F.coalesce("reason", F.lit("(none)")), total),
        panel("latency", "avg_latency_ms double", F.lit("avg_latency_ms"), F.col("avg_latency_ms")),
        panel("latency", "max_latency_ms double", F.lit("max_latency_ms"), F.col("max_latency_ms")),
        panel("top_risk_customers", "customer_id string, fraud_tx long", F.col("customer_id"), F.col("fraud_tx")),
        panel("throughput_per_minute", "minute timestamp, tx_count long", F.col("minute").cast("string"), F.col("tx_count")),
        panel("velocity_suspects", SUSPECT_SCHEMA, F.col("customer_id"), F.col("tx_count")),
        panel("recent_high_risk", "transaction_id string, score double", F.col("transaction_id"), F.col("score")),
    ]
    out = panels[0]
    for other in panels[1:]:
        out = out.unionByName(other)
    return out


def stream_monitoring_job(spark, tables_dir, as_of=None, out_dir=None) -> DataFrame:
    """Run all panels over the decisions stored so far and return them."""
    folder = out_dir or new_output_dir(spark, "stream_monitoring")
    start_monitoring(_decisions(spark, tables_dir), folder, as_of, available_now=True)
    return read_panels(spark, folder)
