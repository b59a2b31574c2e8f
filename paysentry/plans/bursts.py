"""Reports over bursts of payments: velocity alerts as incidents, and bursts split over id spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysentry.config import DEFAULT_RULES, DEFAULT_SHARD_SECONDS, DecisionRules
from paysentry.functions.rules import velocity_hit
from paysentry.functions.timeutil import MICROS_PER_SECOND, floor_div, micros
from paysentry.operators.dedup import first_per_key
from paysentry.operators.ingest import VALID, inspect_messages
from paysentry.operators.velocity import arrival_velocity


def kept_payments(messages: DataFrame, rules: DecisionRules = DEFAULT_RULES) -> DataFrame:
    """The first valid message per transaction_id in arrival order, with its ``recent_count`` on arrival."""
    valid = inspect_messages(messages, rules).filter(F.col("outcome") == VALID)
    firsts = first_per_key(valid.select("seq", "event_time", "transaction_id", "customer_id", "amount"),
                           "transaction_id", ["seq"])
    return arrival_velocity(firsts, window_seconds=rules.velocity_window_seconds)


def velocity_incidents(alerts: DataFrame, gap_seconds: int = DEFAULT_RULES.velocity_window_seconds,
                       shard_seconds: int = DEFAULT_SHARD_SECONDS) -> DataFrame:
    """Join a customer's alerts into incidents: one at most ``gap_seconds`` after the last belongs to the same.

    ``alerts`` holds ``customer_id, event_time, recent_count, amount``.  Alerts are first joined
    within shards of event time, so a busy customer is split over many tasks.  What is left per
    customer is at most one piece per gap of time, however many alerts there are; pieces
    that touch across a shard's edge are joined last.
    """
    gap_us = gap_seconds * MICROS_PER_SECOND
    single = alerts.select("customer_id", micros(F.col("event_time")).alias("_from"),
                           micros(F.col("event_time")).alias("_to"), F.lit(1).cast("long").alias("alerts"),
                           F.col("recent_count").alias("peak_count"), F.col("amount").alias("amount_sum"))
    sharded = (single.withColumn("_shard", floor_div(F.col("_from"), shard_seconds * MICROS_PER_SECOND))
               .repartition("customer_id", "_shard"))
    pieces = _join_close(sharded, ["customer_id", "_shard"], gap_us)
    joined = _join_close(pieces.drop("_shard"), ["customer_id"], gap_us)
    return joined.select("customer_id", F.timestamp_micros("_from").alias("started"),
                         F.timestamp_micros("_to").alias("ended"), "alerts", "peak_count", "amount_sum")


def _join_close(spans: DataFrame, keys: list[str], gap_us: int) -> DataFrame:
    """Join spans of one key that start at most ``gap_us`` after the end of the one before."""
    in_time = Window.partitionBy(*keys).orderBy("_from")
    apart = F.col("_from") - F.lag("_to").over(in_time) > gap_us
    numbered = (spans.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int"))
                .withColumn("_run", F.sum("_new").over(in_time.rowsBetween(Window.unboundedPreceding, 0))))
    return (numbered.groupBy(*keys, "_run")
            .agg(F.min("_from").alias("_from"), F.max("_to").alias("_to"), F.sum("alerts").alias("alerts"),
                 F.max("peak_count").alias("peak_count"), F.sum("amount_sum").alias("amount_sum"))
            .drop("_run"))


def same_customer_key(customer_id: Column) -> Column:
    """The id in lower case without outer white space of any kind, no-break spaces included."""
    return F.lower(F.regexp_replace(customer_id, r"(?U)\A\s+|\s+\z", ""))


def velocity_evasion(kept: DataFrame, rules: DecisionRules = DEFAULT_RULES) -> DataFrame:
    """Payments that would trip the velocity rule if all spellings of a customer id counted as one.

    ``kept`` is the result of ``kept_payments``.  Its ``recent_count`` compares ids exactly;
    the same count over ``same_customer_key`` shows which payments escape by spelling alone.
    """
    merged = arrival_velocity(kept.withColumn("_customer", same_customer_key(F.col("customer_id"))), key="_customer",
                              window_seconds=rules.velocity_window_seconds, out_col="merged_count")
    escaped = ~velocity_hit(F.col("recent_count"), rules) & velocity_hit(F.col("merged_count"), rules)
    return merged.filter(escaped).select("transaction_id", "customer_id", "event_time",
                                         F.col("recent_count").alias("exact_count"), "merged_count")
