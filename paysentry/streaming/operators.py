"""Stateful streaming operators.

Streaming DataFrames accept no analytic windows, so the per-payment decisions
that need history keep it in state:

* ``pass_new_keys`` passes each key once, by an aggregate that runs wholly on the JVM; its queries
  run in update mode.
* ``first_delivery`` keeps, per transaction_id, whether a valid payment was
  already passed on; in each micro-batch the lowest ``seq`` of an unseen id
  passes.  Redeliveries hours later are dropped; a late first copy passes.
* ``velocity_on_arrival`` keeps, per (event-time shard, customer bucket), the
  customers and event times of the payments already seen.  Each new payment is counted against
  that state and against payments earlier in its own micro-batch, in ``seq``
  order, so the result does not depend on how the stream is cut into batches.  A timer drops
  state that is no longer touched.

Spark allows one such operator per query, so the two run as two
queries joined by a file sink (the first writes kept payments, the second
reads them as a stream).  State lives in the checkpoint folder and survives
restarts; use the RocksDB state store for large state.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

from paysentry.config import DEFAULT_RULES, DEFAULT_SHARD_SECONDS
from paysentry.functions.timeutil import MICROS_PER_SECOND
from paysentry.operators.velocity import _shard_columns, count_earlier_per_key, key_codes
from paysentry.session import ensure_package_on_executors


def first_delivery(payments: DataFrame, key: str = "transaction_id", seq_col: str = "seq") -> DataFrame:
    """Pass the first payment per key in ``seq`` order, once, across batches and restarts."""
    schema = payments.schema

    def keep_first(_key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            return
        batch = pd.concat(list(pdfs), ignore_index=True)
        if batch.empty:
            return
        state.update((True,))
        yield batch.sort_values(seq_col, kind="stable").head(1)

    ensure_package_on_executors(payments.sparkSession)
    return payments.groupBy(key).applyInPandasWithState(
        keep_first, schema, "seen boolean", "append", GroupStateTimeout.NoTimeout)


def pass_new_keys(rows: DataFrame, key: str, order: str, stored: DataFrame | None = None) -> DataFrame:
    """Pass the first row per key in ``order``, in the trigger that first meets the key; run it in update mode.

    ``stored`` is a stream of rows whose keys count as known from the trigger on that reads them, the same one included.
    The state is an ordinary aggregate: it holds the first row of each key and the times of the first and the latest trigger that
    met it.  Those are equal only in the trigger that brings the key.  A repeated trigger has its old time again.
    """
    cols = rows.columns
    seen = rows.select(F.col(key).alias("_key"), F.struct(*cols).alias("_row"), F.col(order).alias("_order"), F.lit(False).alias("_stored"))
    if stored is not None:
        seen = seen.unionByName(stored.filter(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.lit(True).alias("_stored")),
                                allowMissingColumns=True)
    known = seen.withColumn("_trigger", F.current_timestamp()).groupBy("_key").agg(
        F.min_by("_row", "_order").alias("_row"), F.bool_or("_stored").alias("_stored"),
        F.min("_trigger").alias("_first"), F.max("_trigger").alias("_latest"))
    new = known.filter((F.col("_first") == F.col("_latest")) & ~F.col("_stored"))
    return new.select(*[F.col("_row").getField(c).alias(c) for c in cols])


class _ArrivalCounter(StatefulProcessor):
    """Counts new payments against those seen before in the same shard of time and bucket of customers.

    State that no payment has touched for ``keep_ms`` is dropped by a timer, if it is set.
    """

    def __init__(self, given: list[str], cols: list[str], key: str, window_us: int, keep_ms: int | None, out_col: str):
        self.given, self.cols, self.key, self.window_us, self.keep_ms, self.out_col = given, cols, key, window_us, keep_ms, out_col

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.seen = handle.getValueState("seen", "keys array<string>, times array<bigint>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True)
        batch.columns = self.given  # Spark hands over named tuples, which can't have names with a leading underscore
        seen_keys, seen_t = self.seen.get() if self.seen.exists() else ([], [])
        keys, t = batch[self.key].to_numpy(dtype=object), batch["_t"].to_numpy(dtype=np.int64)
        seen_keys, seen_t = np.asarray(seen_keys, dtype=object), np.asarray(seen_t, dtype=np.int64)
        own = batch["_own"].to_numpy(dtype=bool)
        codes = key_codes(np.concatenate([keys, seen_keys]))
        counts = count_earlier_per_key(codes[:len(keys)], t, batch["_s"].to_numpy(dtype=np.int64), own, self.window_us,
                                       history_codes=codes[len(keys):], history_t=seen_t)
        self.seen.update((np.concatenate([seen_keys, keys]).tolist(), np.concatenate([seen_t, t]).tolist()))
        if self.keep_ms is not None:
            for timer in list(self.handle.listTimers()):
                self.handle.deleteTimer(timer)
            self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self.keep_ms)
        counted = batch.loc[own, self.cols].copy()
        counted[self.out_col] = counts[own]
        yield counted

    def handleExpiredTimer(self, key, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.seen.clear()
        yield from ()

    def close(self) -> None:
        pass


def velocity_on_arrival(payments: DataFrame, key: str = "customer_id", time_col: str = "event_time",
                        seq_col: str = "seq", window_seconds: int = DEFAULT_RULES.velocity_window_seconds,
                        shard_seconds: int = DEFAULT_SHARD_SECONDS, key_buckets: int | None = None,
                        keep_seconds: int | None = None, out_col: str = "recent_count") -> DataFrame:
    """Count, per payment on arrival, the key's earlier-arrived payments within the window.

    State is kept per (event-time shard, hash bucket of the key): the keys and
    event times already seen there.  A busy key is split by shard; quiet keys
    share a bucket, so one pandas call serves many of them.  A query that runs continuously should set
    ``keep_seconds``: a shard's state is dropped once no payment has touched it for so long.  That must exceed the longest delay of a late
    payment, which else would miss the earlier ones.  A query that stops at the end of its input must leave it out, as Spark keeps
    one with timers running.  Needs the RocksDB state store.
    """
    window_us = window_seconds * MICROS_PER_SECOND
    spark = payments.sparkSession
    buckets = key_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sharded = _shard_columns(payments.filter(F.col(key).isNotNull()), time_col, window_us, shard_seconds * MICROS_PER_SECOND,
                             copy_to_next=True)
    sharded = (sharded.withColumn("_s", F.col(seq_col).cast("long"))
               .withColumn("_bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))))
    out_schema = T.StructType([payments.schema[c] for c in payments.columns] + [T.StructField(out_col, T.LongType())])
    ensure_package_on_executors(spark)
    return sharded.groupBy("_shard", "_bucket").transformWithStateInPandas(
        _ArrivalCounter(sharded.columns, payments.columns, key, window_us, keep_seconds and keep_seconds * 1000, out_col),
        out_schema, "Append", "ProcessingTime" if keep_seconds else "None")
