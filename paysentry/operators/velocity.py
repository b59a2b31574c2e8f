"""Per-customer velocity: how many payments a customer made just before this one.

All counters here shard the work by ``(customer_id, event-time shard)`` instead
of by customer alone, so a customer that holds a large share of all payments is
spread over many tasks.  A shard covers ``shard_seconds`` of event time; rows
from the last ``window`` of a shard are copied into the next shard as
read-only context, so every row sees its full trailing window inside its own
shard.  The copy costs ``window / shard`` extra rows (under 2% by default).

Three counters:

* ``velocity_count`` - arrival order is a total order on (event_time, seq, id);
  a range-frame window gives the exact count with one shuffle and one sort.
* ``count_recent_history`` - counts stored decisions in the window before each
  probe; a window over the union of probes and history, no pairwise join.
* ``arrival_velocity`` - arrival order is the message sequence, which can
  disagree with event time for late messages.  The count is two-dimensional
  (earlier seq, event time in window); numpy counts it by merging ever larger
  runs of arrivals, without a step per row.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysentry.config import DEFAULT_RULES, DEFAULT_SHARD_SECONDS
from paysentry.functions.timeutil import MICROS_PER_SECOND, micros
from paysentry.session import ensure_checkpoint_dir, ensure_package_on_executors

#: Payments that one pandas call should count at most, on average.
GROUP_ROWS = 200_000


def _shard_columns(df: DataFrame, time_col: str, window_us: int, shard_us: int, copy_to_next: bool) -> DataFrame:
    """Add ``_t`` (micros), ``_shard`` and ``_own``; copy late-in-shard rows forward.

    A shard is no shorter than the window, so a row is copied into at most the next one.
    """
    if shard_us < window_us:
        raise ValueError("shard_seconds must be at least the velocity window")
    df = df.withColumn("_t", micros(F.col(time_col)))
    home = ((F.col("_t") - F.pmod(F.col("_t"), F.lit(shard_us))) / shard_us).cast("long")
    df = df.withColumn("_home", home)
    offsets = F.array(F.lit(0))
    if copy_to_next:
        near_end = F.col("_t") >= (F.col("_home") + 1) * F.lit(shard_us) - F.lit(window_us)
        offsets = F.when(near_end, F.array(F.lit(0), F.lit(1))).otherwise(offsets)
    df = df.withColumn("_offset", F.explode(offsets))
    return (df.withColumn("_shard", F.col("_home") + F.col("_offset"))
              .withColumn("_own", F.col("_offset") == 0)
              .drop("_home", "_offset"))


def velocity_count(df: DataFrame, key: str = "customer_id", time_col: str = "event_time",
                   tie_order: Sequence[str] = ("seq", "transaction_id"),
                   window_seconds: int = DEFAULT_RULES.velocity_window_seconds,
                   shard_seconds: int = DEFAULT_SHARD_SECONDS,
                   out_col: str = "recent_count") -> DataFrame:
    """Count, for every row, the same key's earlier rows within the trailing window.

    Earlier means before in the order ``(time_col, *tie_order)``; the row itself
    is excluded and the lower bound ``time - window`` is inclusive.  The count
    is "earlier rows" minus "rows older than the window": a row number minus a
    range-frame count, both over one sort of the shard.  Rows are dealt by key and
    shard explicitly: were they dealt by key already, Spark would leave a busy key
    in one task.
    """
    window_us = window_seconds * MICROS_PER_SECOND
    shard_us = shard_seconds * MICROS_PER_SECOND
    cols = df.columns
    x = _shard_columns(df, time_col, window_us, shard_us, copy_to_next=True).repartition(key, "_shard")
    part = Window.partitionBy(key, "_shard")
    by_order = part.orderBy("_t", *tie_order)
    expired = part.orderBy("_t").rangeBetween(Window.unboundedPreceding, -(window_us + 1))
    x = (x.withColumn("_rn", F.row_number().over(by_order))
          .withColumn("_old", F.count(F.lit(1)).over(expired)))
    return (x.filter(F.col("_own"))
             .select(*cols, (F.col("_rn") - 1 - F.col("_old")).cast("long").alias(out_col)))


def time_span_micros(df: DataFrame, time_col: str) -> tuple[int | None, int | None]:
    """Smallest and largest instant of a column in microseconds (one row to the driver)."""
    row = df.agg(F.min(micros(F.col(time_col))).alias("lo"), F.max(micros(F.col(time_col))).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None, None
    return int(row["lo"]), int(row["hi"])


def within_span(history: DataFrame, history_time: str, lo: int | None, hi: int | None, window_us: int,
                date_col: str = "created_date") -> DataFrame:
    """Keep history rows that can fall in the trailing window of an instant from ``lo`` to ``hi`` (microseconds).

    The bounds become literal timestamps, so Parquet skips row groups outside
    the span; when the history carries its UTC date partition
    column, whole date folders outside the span are skipped as well.
    """
    if lo is None or hi is None:
        return history.limit(0)
    cond = ((F.col(history_time) >= F.timestamp_micros(F.lit(lo - window_us)))
            & (F.col(history_time) <= F.timestamp_micros(F.lit(hi))))
    if date_col in history.columns:
        day = 86_400_000_000
        cond = cond & F.col(date_col).between(F.date_from_unix_date(F.lit((lo - window_us) // day)),
                                              F.date_from_unix_date(F.lit(hi // day)))
    return history.filter(cond)


def count_recent_history(probes: DataFrame, history: DataFrame, key: str = "customer_id",
                         probe_time: str = "event_time", history_time: str = "created_at",
                         window_seconds: int = DEFAULT_RULES.velocity_window_seconds,
                         shard_seconds: int = DEFAULT_SHARD_SECONDS,
                         out_col: str = "recent_stored") -> DataFrame:
    """For every probe row, count history rows of its key with time in [t - window, t].

    History is first cut to the probes' time span (a two-value aggregate), which
    Parquet turns into row-group skipping on the stored table.  The count is a
    difference of two running sums over one sort of each shard.
    """
    window_us = window_seconds * MICROS_PER_SECOND
    shard_us = shard_seconds * MICROS_PER_SECOND
    cols = probes.columns
    hist = within_span(history, history_time, *time_span_micros(probes, probe_time), window_us)
    hist = hist.select(F.col(key), F.col(history_time).alias("_ht")).filter(F.col(key).isNotNull())
    p = _shard_columns(probes.withColumn("_h", F.lit(0)), probe_time, window_us, shard_us, copy_to_next=False)
    h = _shard_columns(hist.withColumn("_h", F.lit(1)), "_ht", window_us, shard_us, copy_to_next=True)
    h = h.withColumn("_own", F.lit(False))
    u = p.unionByName(h, allowMissingColumns=True).repartition(key, "_shard")
    part = Window.partitionBy(key, "_shard").orderBy("_t")
    upto = part.rangeBetween(Window.unboundedPreceding, 0)
    older = part.rangeBetween(Window.unboundedPreceding, -(window_us + 1))
    u = (u.withColumn("_upto", F.sum("_h").over(upto))
          .withColumn("_older", F.coalesce(F.sum("_h").over(older), F.lit(0))))
    return (u.filter(F.col("_own"))
             .select(*cols, (F.col("_upto") - F.col("_older")).cast("long").alias(out_col)))


# --- sequence-order velocity --------------------------------------------------

def _range_count_sorted(sorted_t: np.ndarray, t: np.ndarray, window_us: int) -> np.ndarray:
    """Number of values of ``sorted_t`` inside [t - window, t], for each t."""
    return (np.searchsorted(sorted_t, t, side="right")
            - np.searchsorted(sorted_t, t - window_us, side="left")).astype(np.int64)


def count_earlier_up_to(ranks: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """For each row i and each row of ``limits``: how many j < i have ``ranks[j] <= limits[i]``.

    Rows are taken in runs of 1, 2, 4, ...: every second run counts, for each of its
    rows, how many of the run before it are small enough.  All runs of one length are
    sorted and searched at once, so there are log n array steps and none per row.
    ``ranks`` are from 0 to n - 1, ``limits`` from -1 on.
    """
    n = len(ranks)
    counts = np.zeros(limits.shape, dtype=np.int64)
    at, width = np.arange(n, dtype=np.int64), 1
    while width < n:
        run = at // width
        placed = np.sort(run * (n + 1) + ranks, kind="stable")
        second = np.flatnonzero(run & 1)
        first = run[second] - 1  # a whole run, which begins at first * width
        counts[:, second] += np.searchsorted(placed, first * (n + 1) + limits[:, second], side="right") - first * width
        width *= 2
    return counts


def count_earlier_in_window(t: np.ndarray, seq: np.ndarray, probe: np.ndarray, window_us: int,
                            history_t: np.ndarray | None = None) -> np.ndarray:
    """For each probe i: rows j with seq[j] < seq[i] and t[j] in [t[i] - w, t[i]].

    ``history_t`` holds times of rows that precede every row (stored history);
    each of them inside the window counts too.  Rows are visited in ``seq``
    order; when event time never goes backwards the earlier rows are a prefix
    and a binary search gives the count, otherwise ``count_earlier_up_to`` does.
    """
    n = len(t)
    out = np.zeros(n, dtype=np.int64)
    if history_t is not None and len(history_t):
        out += _range_count_sorted(np.sort(history_t), t, window_us)
    if n <= 1:
        return np.where(probe, out, 0)
    order = np.argsort(seq, kind="stable")
    t_vis = t[order]
    if bool(np.all(np.diff(t_vis) >= 0)):
        pos = np.arange(n)
        first_in = np.searchsorted(t_vis, t_vis - window_us, side="left")
        out[order] += pos - first_in
        return np.where(probe, out, 0)
    ranked = np.sort(t)
    upto = np.searchsorted(ranked, t_vis, side="right")
    before = np.searchsorted(ranked, t_vis - window_us, side="left")
    earlier = count_earlier_up_to(np.searchsorted(ranked, t_vis, side="left"), np.stack([upto, before]) - 1)
    out[order] += earlier[0] - earlier[1]
    return np.where(probe, out, 0)


def separate_keys(codes: np.ndarray, t: np.ndarray, window_us: int) -> np.ndarray:
    """Map (key code, time) to one number per row so different keys never share a window.

    Each key gets its own range of numbers, ``code * span + (t - t_min(key))``
    with ``span`` wider than the longest per-key time range plus a window, so a
    count over [x - window, x] only ever sees rows of the same key.  Times are
    measured from each key's own first row, so the numbers stay small even
    when a group mixes keys from far-apart shards.
    """
    if len(t) == 0:
        return t.astype(np.int64)
    t = t.astype(np.int64)
    key_min = pd.Series(t).groupby(codes).transform("min").to_numpy(dtype=np.int64)
    offset = t - key_min
    span = int(offset.max()) + 2 * window_us + 1
    if int(codes.max()) >= (np.iinfo(np.int64).max // span):
        raise OverflowError("too many keys in one group for the time range; raise key_buckets")
    return codes.astype(np.int64) * span + offset


def key_codes(*columns) -> np.ndarray:
    """One integer code per distinct combination of the given key columns."""
    if len(columns) == 1:
        return pd.factorize(np.asarray(columns[0], dtype=object))[0].astype(np.int64)
    frame = pd.DataFrame({f"k{i}": c for i, c in enumerate(columns)})
    return frame.groupby(list(frame.columns), sort=False, dropna=False).ngroup().to_numpy(dtype=np.int64)


def count_earlier_per_key(codes: np.ndarray, t: np.ndarray, seq: np.ndarray, probe: np.ndarray, window_us: int,
                          history_codes: np.ndarray | None = None,
                          history_t: np.ndarray | None = None) -> np.ndarray:
    """``count_earlier_in_window`` for many keys at once, in one vectorised pass.

    ``codes`` identify the key of each row (``history_codes`` those of the
    history rows, in the same coding).  Rows are visited by (key, seq); within
    a key the counting is unchanged, and keys never see each other's rows.
    """
    n = len(t)
    hc = history_codes if history_codes is not None else np.zeros(0, dtype=np.int64)
    ht = history_t if history_t is not None else np.zeros(0, dtype=np.int64)
    sep = separate_keys(np.concatenate([codes, hc]), np.concatenate([t.astype(np.int64), ht.astype(np.int64)]),
                        window_us)
    own_sep, hist_sep = sep[:n], sep[n:]
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    # visiting order (key, seq) as ranks 0..n-1: no arithmetic on the raw values
    order = np.lexsort((seq, codes))
    order_key = np.empty(n, dtype=np.int64)
    order_key[order] = np.arange(n, dtype=np.int64)
    return count_earlier_in_window(own_sep, order_key, probe, window_us, history_t=hist_sep)


def arrival_velocity(payments: DataFrame, history: DataFrame | None = None, key: str = "customer_id",
                     time_col: str = "event_time", seq_col: str = "seq",
                     history_time: str = "created_at",
                     window_seconds: int = DEFAULT_RULES.velocity_window_seconds,
                     shard_seconds: int = DEFAULT_SHARD_SECONDS,
                     key_buckets: int | None = None,
                     out_col: str = "recent_count") -> DataFrame:
    """Count, per payment, earlier-arrived payments and stored history in the window.

    ``recent_count`` = payments of the same key with a lower ``seq`` and event
    time in [t - window, t], plus ``history`` rows of the key with
    ``history_time`` in that range.  A late payment is counted against what had
    arrived before it, as a stream would decide it on arrival.

    Work is grouped by a hash of (key, event-time shard) into ``key_buckets``
    groups; one pandas call counts all
    (key, shard) pairs of a group at once, and a busy key is still split by
    shard, so no group holds more than one shard of any key.  By default there are
    as many groups as shuffle partitions, and more when a group would exceed
    ``GROUP_ROWS`` rows on average.  The payments are stored in the checkpoint folder first, as they are
    read to find their number and time span, then to count.
    """
    window_us = window_seconds * MICROS_PER_SECOND
    shard_us = shard_seconds * MICROS_PER_SECOND
    spark = payments.sparkSession
    cols = payments.columns
    ensure_checkpoint_dir(spark)
    pay = payments.filter(F.col(key).isNotNull()).checkpoint()
    instant = micros(F.col(time_col))
    rows, lo, hi = pay.agg(F.count(F.lit(1)), F.min(instant), F.max(instant)).first()
    buckets = key_buckets or max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // GROUP_ROWS))
    h = None
    if history is not None:
        h = within_span(history, history_time, lo, hi, window_us)
        h = h.select(F.col(key), F.col(history_time).alias("_ht")).filter(F.col(key).isNotNull())
    p = _shard_columns(pay, time_col, window_us, shard_us, copy_to_next=True)
    p = p.withColumn("_s", F.col(seq_col).cast("long")).withColumn("_hist", F.lit(False))
    if h is not None:
        h = _shard_columns(h, "_ht", window_us, shard_us, copy_to_next=True)
        h = (h.withColumn("_own", F.lit(False)).withColumn("_hist", F.lit(True))
              .withColumn("_s", F.lit(None).cast("long")).drop("_ht"))
        u = p.unionByName(h, allowMissingColumns=True)
    else:
        u = p
    u = u.withColumn("_bucket", F.pmod(F.xxhash64(F.col(key), F.col("_shard")), F.lit(buckets)))
    # instants travel as microseconds: pandas would shift those in a repeated autumn hour
    instants = [c for c in cols if isinstance(payments.schema[c].dataType, T.TimestampType)]
    u = u.withColumns({c: F.unix_micros(c) for c in instants})
    in_schema = u.schema
    out_schema = T.StructType([in_schema[c] for c in cols] + [T.StructField(out_col, T.LongType())])

    def count_group(pdf: pd.DataFrame) -> pd.DataFrame:
        is_hist = pdf["_hist"].to_numpy(dtype=bool)
        pay = pdf.loc[~is_hist]
        own = pay["_own"].to_numpy(dtype=bool)
        codes = key_codes(pdf[key].to_numpy(dtype=object), pdf["_shard"].to_numpy(dtype=np.int64))
        counts = count_earlier_per_key(codes[~is_hist], pay["_t"].to_numpy(dtype=np.int64),
                                       pay["_s"].to_numpy(dtype=np.int64), own, window_us,
                                       history_codes=codes[is_hist],
                                       history_t=pdf.loc[is_hist, "_t"].to_numpy(dtype=np.int64))
        res = pay.loc[own, cols].copy()
        res[out_col] = counts[own]
        return res

    ensure_package_on_executors(spark)
    counted = u.groupBy("_bucket").applyInPandas(count_group, out_schema)
    return counted.withColumns({c: F.timestamp_micros(c) for c in instants})


# The same results in plain SQL (DuckDB dialect), for tests.  KEPT_RECORDS_SQL
# is the shared first step: the first record per transaction_id in arrival order.
KEPT_RECORDS_SQL = """
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY event_time, seq, transaction_id) AS rn
    FROM payment_records
    WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND event_time IS NOT NULL)
  WHERE rn = 1)
"""

VELOCITY_COUNT_SQL = "WITH " + KEPT_RECORDS_SQL + """
SELECT k.transaction_id, k.customer_id, k.event_time, count(e.transaction_id)::BIGINT AS recent_count
FROM kept k LEFT JOIN kept e
  ON e.customer_id = k.customer_id
 AND e.event_time >= k.event_time - INTERVAL 60 SECOND
 AND (e.event_time < k.event_time
      OR (e.event_time = k.event_time AND (e.seq < k.seq OR (e.seq = k.seq AND e.transaction_id < k.transaction_id))))
GROUP BY k.transaction_id, k.customer_id, k.event_time
"""

COUNT_RECENT_HISTORY_SQL = "WITH " + KEPT_RECORDS_SQL + """
SELECT k.transaction_id, k.customer_id, k.event_time, count(d.id)::BIGINT AS recent_stored
FROM kept k LEFT JOIN decisions d
  ON d.customer_id = k.customer_id
 AND d.created_at BETWEEN k.event_time - INTERVAL 60 SECOND AND k.event_time
GROUP BY k.transaction_id, k.customer_id, k.event_time
"""
