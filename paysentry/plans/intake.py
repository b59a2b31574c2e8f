"""Reports over the raw message intake: redeliveries, late arrivals, dead letters."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysentry.functions.timeutil import utc_date
from paysentry.operators.ingest import INVALID, SKIPPED, VALID, inspect_messages
from paysentry.plans.pipeline import classify_for_scoring, distinct_messages
from paysentry.schemas import NUMERIC_FIELDS
from paysentry.session import ensure_checkpoint_dir, ensure_package_on_executors


def duplicate_delivery_report(messages: DataFrame) -> DataFrame:
    """Transactions carried by two or more valid messages, and whether the copies differ.

    Landed-twice rows (same seq) are one message.  A single partial aggregate
    per transaction_id: copies, first and last seq, and ``conflicting`` when
    customer_id, amount or a feature is not the same in every copy.
    """
    inspected = inspect_messages(messages).filter(F.col("outcome") == VALID)
    valid = distinct_messages(inspected.select("seq", "transaction_id", "customer_id", *NUMERIC_FIELDS))
    differs = F.lit(False)
    aggs = [F.count(F.lit(1)).alias("copies"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")]
    for c in ["customer_id", *NUMERIC_FIELDS]:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}")]
        differs = differs | (F.col(f"_min_{c}") != F.col(f"_max_{c}"))
    grouped = valid.groupBy("transaction_id").agg(*aggs).filter(F.col("copies") >= 2)
    return grouped.select("transaction_id", "copies", "first_seq", "last_seq", differs.alias("conflicting"))


def late_arrival_report(messages: DataFrame, partitions: int | None = None) -> DataFrame:
    """Messages whose event time is behind a message that arrived earlier (lower seq).

    ``high`` is the running maximum event time over lower seqs, a prefix scan:
    the messages are range-partitioned and sorted by seq and checkpointed; one
    small aggregate gives each partition's maximum; each partition then runs a
    vectorised running maximum seeded with the maximum of all partitions before
    it.  No step puts all messages in one task.
    """
    spark = messages.sparkSession
    ensure_checkpoint_dir(spark)
    ensure_package_on_executors(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    base = distinct_messages(messages.select("seq", "event_time"))
    ordered = (base.withColumn("_t", F.unix_micros("event_time"))
               .repartitionByRange(n, "seq").sortWithinPartitions("seq")
               .withColumn("_pid", F.spark_partition_id())
               .checkpoint(eager=True))
    stats = ordered.groupBy("_pid").agg(F.max("_t").alias("m")).collect()
    part_max = {int(r["_pid"]): int(r["m"]) for r in stats if r["m"] is not None}
    seed = {}
    running = None
    for pid in sorted(part_max):
        seed[pid] = running
        running = part_max[pid] if running is None else max(running, part_max[pid])
    out_schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("event_time", T.TimestampType()),
                               T.StructField("lateness_ms", T.DoubleType())])

    def scan(batches):
        high = None
        for pdf in batches:
            if pdf.empty:
                continue
            if high is None:
                high = seed.get(int(pdf["_pid"].iloc[0]))
            t = pdf["_t"].to_numpy(dtype=np.int64)
            prefix = np.maximum.accumulate(t)
            before = np.empty_like(prefix)
            before[0] = np.iinfo(np.int64).min if high is None else high
            if len(t) > 1:
                before[1:] = prefix[:-1]
            if high is not None:
                before = np.maximum(before, high)
            late = t < before
            if late.any():
                yield pd.DataFrame({"seq": pdf["seq"].to_numpy()[late],
                                    "event_time": pdf["event_time"].to_numpy()[late],
                                    "lateness_ms": (before[late] - t[late]) / 1000.0})
            last = int(prefix[-1])
            high = last if high is None else max(high, last)

    return ordered.select("seq", "event_time", "_t", "_pid").mapInPandas(scan, out_schema)


def error_kind(error) -> F.Column:
    """A short failure category from a dead-letter error text."""
    e = F.lower(error)
    return (F.when(e.contains("no usable model score"), F.lit("no usable score"))
            .when(e.contains("null message value"), F.lit("null value"))
            .when(e.contains("empty message value"), F.lit("empty value"))
            .when(e.contains("utf-8"), F.lit("invalid utf-8"))
            .when(e.contains("single json value"), F.lit("invalid json"))
            .when(e.contains("not an object"), F.lit("not an object"))
            .when(e.contains("missing or null"), F.lit("missing field"))
            .when(e.contains("not a string") | e.contains("not a number"), F.lit("wrong type"))
            .when(e.contains("not finite"), F.lit("non-finite number"))
            .when(e.contains("longer than"), F.lit("id too long"))
            .otherwise(F.lit("other")))


def dead_letter_summary(messages: DataFrame, model_scores: DataFrame) -> DataFrame:
    """Dead-lettered messages per UTC day of event time and failure kind.

    A message is counted under the kind of its first problem; landed-twice
    rows are one message.
    """
    failed = distinct_messages(classify_for_scoring(messages, model_scores).filter(F.col("outcome") == INVALID)
                               .select("seq", "event_time", "error"))
    return (failed.groupBy(utc_date(F.col("event_time")).alias("day"), error_kind(F.substring_index("error", "; ", 1)).alias("kind"))
            .agg(F.count(F.lit(1)).alias("dead_letters")))


def producer_error_report(messages: DataFrame, producers: DataFrame) -> DataFrame:
    """Messages, skipped and invalid ones per producer and UTC day of event time.

    A message without a producer entry, or with a null one, counts under the null producer;
    rows landed twice are one message and one entry.
    """
    outcomes = distinct_messages(inspect_messages(messages).select("seq", "event_time", "outcome"))
    named = outcomes.join(producers.dropDuplicates(["seq"]), "seq", "left")
    return (named.groupBy("producer", utc_date(F.col("event_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("outcome") == SKIPPED).alias("skipped"),
                 F.count_if(F.col("outcome") == INVALID).alias("invalid"))
            .withColumn("invalid_share", F.col("invalid") / F.col("messages")))


# The same result in plain SQL (DuckDB dialect), for tests.
LATE_ARRIVAL_REPORT_SQL = """
WITH m AS (SELECT DISTINCT seq, event_time FROM payment_messages),
h AS (SELECT seq, event_time,
             max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
      FROM m)
SELECT seq, event_time, ((epoch_us(high) - epoch_us(event_time)) / 1000.0)::DOUBLE AS lateness_ms
FROM h WHERE event_time < high
"""
