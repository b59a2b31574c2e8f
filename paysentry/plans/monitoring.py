"""Monitoring and investigation queries over the decision table.

Each function takes the decision table as a DataFrame and returns a lazy
result; Catalyst prunes the scan to the columns used and pushes the time and
customer filters into Parquet.  Windows trail an explicit ``as_of`` instant
(default: now) that is also their inclusive upper bound.

Beside each query, a ``*_SQL`` constant states the same result in plain SQL
(DuckDB dialect, tables as views named after them) for tests; ``{as_of}``
stands for the UTC instant of the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysentry.config import (HIGH_RISK_LIMIT, HIGH_RISK_THRESHOLD, REASON_VELOCITY, STATUS_APPROVED,
                              STATUS_DECLINED, STATUS_REVIEW, SUSPECT_MIN_COUNT, TOP_CUSTOMERS_LIMIT)
from paysentry.functions.timeutil import (MICROS_PER_DAY, MICROS_PER_MINUTE, as_timestamp, diff_ms,
                                          floor_div, micros, utc_date, utc_hour, utc_minute)
from paysentry.schemas import DECISION_COLUMNS


def _trailing(as_of, minutes: float):
    end = as_timestamp(as_of)
    start = end - F.make_dt_interval(secs=F.lit(float(minutes) * 60.0))
    return start, end


def _in_window(decisions: DataFrame, start, end) -> DataFrame:
    """Rows with created_at in [start, end]; on a date-partitioned table only the dates spanned are read."""
    cond = F.col("created_at").between(start, end)
    if "created_date" in decisions.columns:
        cond = cond & F.col("created_date").between(utc_date(start), utc_date(end))
    return decisions.filter(cond)


def recent_activity(decisions: DataFrame, as_of=None, minutes: float = 5) -> DataFrame:
    """Decision rows created in [as_of - minutes, as_of], both bounds inclusive."""
    start, end = _trailing(as_of, minutes)
    return _in_window(decisions, start, end).select(*DECISION_COLUMNS)


RECENT_ACTIVITY_SQL = """
SELECT id, transaction_id, customer_id, amount, score, prediction, status, reason, created_at, processed_at
FROM decisions
WHERE created_at BETWEEN TIMESTAMPTZ '{as_of}' - INTERVAL 5 MINUTE AND TIMESTAMPTZ '{as_of}'
"""


def status_totals(decisions: DataFrame) -> DataFrame:
    """Lifetime number of decisions per status."""
    return decisions.groupBy("status").agg(F.count(F.lit(1)).alias("total"))


STATUS_TOTALS_SQL = "SELECT status, count(*)::BIGINT AS total FROM decisions GROUP BY status"


def throughput(decisions: DataFrame, as_of=None, seconds: int = 60) -> DataFrame:
    """One row: decisions created in the last ``seconds`` up to ``as_of``; 0 when none."""
    start, end = _trailing(as_of, seconds / 60.0)
    return _in_window(decisions, start, end).agg(F.count(F.lit(1)).alias("tx_last_min"))


THROUGHPUT_SQL = """
SELECT count(*)::BIGINT AS tx_last_min FROM decisions
WHERE created_at BETWEEN TIMESTAMPTZ '{as_of}' - INTERVAL 60 SECOND AND TIMESTAMPTZ '{as_of}'
"""


def system_health(decisions: DataFrame, as_of=None) -> DataFrame:
    """One row: lifetime declined, review and approved counts and decisions in the last minute."""
    start, end = _trailing(as_of, 1)
    st = F.col("status")
    return decisions.agg(
        F.count_if(st == STATUS_DECLINED).cast("long").alias("declined"),
        F.count_if(st == STATUS_REVIEW).cast("long").alias("review"),
        F.count_if(st == STATUS_APPROVED).cast("long").alias("approved"),
        F.count_if(F.col("created_at").between(start, end)).cast("long").alias("tpm"))


SYSTEM_HEALTH_SQL = """
SELECT count(*) FILTER (WHERE status = 'DECLINED')::BIGINT AS declined,
       count(*) FILTER (WHERE status = 'REVIEW')::BIGINT AS review,
       count(*) FILTER (WHERE status = 'APPROVED')::BIGINT AS approved,
       count(*) FILTER (WHERE created_at BETWEEN TIMESTAMPTZ '{as_of}' - INTERVAL 60 SECOND
                                             AND TIMESTAMPTZ '{as_of}')::BIGINT AS tpm
FROM decisions
"""


def reason_breakdown(decisions: DataFrame) -> DataFrame:
    """Decisions per reason over every status; a null reason is its own group."""
    return decisions.groupBy("reason").agg(F.count(F.lit(1)).alias("total"))


REASON_BREAKDOWN_SQL = "SELECT reason, count(*)::BIGINT AS total FROM decisions GROUP BY reason"


def _latency_ms():
    return diff_ms(F.col("processed_at"), F.col("created_at"))


def latency_metrics(decisions: DataFrame) -> DataFrame:
    """Mean and maximum of processed_at - created_at in ms, over rows with processed_at."""
    lat = F.when(F.col("processed_at").isNotNull(), _latency_ms())
    return decisions.agg(F.avg(lat).alias("avg_latency_ms"), F.max(lat).alias("max_latency_ms"))


LATENCY_METRICS_SQL = """
SELECT avg((epoch_us(processed_at) - epoch_us(created_at)) / 1000.0)::DOUBLE AS avg_latency_ms,
       max((epoch_us(processed_at) - epoch_us(created_at)) / 1000.0)::DOUBLE AS max_latency_ms
FROM decisions WHERE processed_at IS NOT NULL
"""


def latency_percentiles(decisions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 of the latency in ms (rank error about 1/accuracy)."""
    lat = F.when(F.col("processed_at").isNotNull(), _latency_ms())
    q = F.percentile_approx(lat, [0.5, 0.95, 0.99], accuracy)
    return decisions.agg(q.alias("q")).select(F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                                              F.col("q")[2].alias("p99"))


def score_quantiles_by_status(decisions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact row count and approximate score quartiles per status."""
    q = F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy)
    return (decisions.groupBy("status").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("status", "rows", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75")))


def approx_active_customers(decisions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct customers per UTC hour (HyperLogLog++, mergeable)."""
    return (decisions.groupBy(utc_hour(F.col("created_at")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("customer_id", rsd).alias("customers")))


def velocity_suspects(decisions: DataFrame, as_of=None, minutes: float = 1,
                      min_count: int = SUSPECT_MIN_COUNT) -> DataFrame:
    """Customers with at least ``min_count`` decisions in the window, busiest first."""
    recent = recent_activity(decisions, as_of, minutes)
    return (recent.groupBy("customer_id").agg(F.count(F.lit(1)).alias("tx_count"))
            .filter(F.col("tx_count") >= min_count)
            .orderBy(F.desc("tx_count"), F.asc("customer_id")))


VELOCITY_SUSPECTS_SQL = """
SELECT customer_id, count(*)::BIGINT AS tx_count FROM decisions
WHERE created_at BETWEEN TIMESTAMPTZ '{as_of}' - INTERVAL 1 MINUTE AND TIMESTAMPTZ '{as_of}'
GROUP BY customer_id HAVING count(*) >= 8
ORDER BY tx_count DESC, customer_id
"""


def customer_lifetime(decisions: DataFrame, customer_id: str) -> DataFrame:
    """One row for one customer: rows, declines and mean score; (0, null, null) if unknown."""
    mine = decisions.filter(F.col("customer_id") == F.lit(customer_id))
    return mine.agg(F.count(F.lit(1)).alias("total_tx"),
                    F.sum(F.when(F.col("status") == STATUS_DECLINED, 1).otherwise(0)).cast("long").alias("fraud_tx"),
                    F.avg("score").alias("avg_score"))


CUSTOMER_LIFETIME_SQL = """
SELECT count(*)::BIGINT AS total_tx,
       sum(CASE WHEN status = 'DECLINED' THEN 1 ELSE 0 END)::BIGINT AS fraud_tx,
       avg(score)::DOUBLE AS avg_score
FROM decisions WHERE customer_id = '{customer_id}'
"""


def recent_high_risk(decisions: DataFrame, as_of=None, minutes: float = 5,
                     threshold: float = HIGH_RISK_THRESHOLD, limit: int = HIGH_RISK_LIMIT) -> DataFrame:
    """The highest-scoring recent decisions at or above the threshold (top-k, no full sort)."""
    recent = recent_activity(decisions, as_of, minutes).filter(F.col("score") >= F.lit(threshold))
    return recent.orderBy(F.desc("score"), F.asc("transaction_id")).limit(limit)


RECENT_HIGH_RISK_SQL = """
SELECT id, transaction_id, customer_id, amount, score, prediction, status, reason, created_at, processed_at
FROM decisions
WHERE created_at BETWEEN TIMESTAMPTZ '{as_of}' - INTERVAL 5 MINUTE AND TIMESTAMPTZ '{as_of}'
  AND score >= 0.8
ORDER BY score DESC, transaction_id LIMIT 50
"""


def customer_risk_totals(decisions: DataFrame) -> DataFrame:
    """Rows and declined rows per customer."""
    return decisions.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_tx"),
        F.sum(F.when(F.col("status") == STATUS_DECLINED, 1).otherwise(0)).cast("long").alias("fraud_tx"))


def top_risk_customers(decisions: DataFrame, limit: int = TOP_CUSTOMERS_LIMIT) -> DataFrame:
    """The customers with most declined decisions, ties broken by customer_id."""
    return customer_risk_totals(decisions).orderBy(F.desc("fraud_tx"), F.asc("customer_id")).limit(limit)


TOP_RISK_CUSTOMERS_SQL = """
SELECT customer_id, count(*)::BIGINT AS total_tx,
       sum(CASE WHEN status = 'DECLINED' THEN 1 ELSE 0 END)::BIGINT AS fraud_tx
FROM decisions GROUP BY customer_id ORDER BY fraud_tx DESC, customer_id LIMIT 10
"""


def full_dataset(decisions: DataFrame, status: str = "ALL", limit: int = 0) -> DataFrame:
    """All decisions newest first; ``status`` 'ALL' and ``limit`` 0 switch the filter and limit off."""
    df = decisions.select(*DECISION_COLUMNS)
    if status and status != "ALL":
        df = df.filter(F.col("status") == F.lit(status))
    df = df.orderBy(F.desc("created_at"), F.asc("transaction_id"))
    if limit and limit > 0:
        df = df.limit(int(limit))
    return df


FULL_DATASET_SQL = """
SELECT id, transaction_id, customer_id, amount, score, prediction, status, reason, created_at, processed_at
FROM decisions ORDER BY created_at DESC, transaction_id
"""


def customer_history(decisions: DataFrame, customer_id: str) -> DataFrame:
    """All decisions of one customer (exact match), newest first."""
    return (decisions.filter(F.col("customer_id") == F.lit(customer_id)).select(*DECISION_COLUMNS)
            .orderBy(F.desc("created_at"), F.asc("transaction_id")))


CUSTOMER_HISTORY_SQL = """
SELECT id, transaction_id, customer_id, amount, score, prediction, status, reason, created_at, processed_at
FROM decisions WHERE customer_id = '{customer_id}' ORDER BY created_at DESC, transaction_id
"""


def minute_counts(decisions: DataFrame) -> DataFrame:
    """Rows and declined rows per UTC minute of created_at."""
    return (decisions.groupBy(utc_minute(F.col("created_at")).alias("minute"))
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(F.col("status") == STATUS_DECLINED).cast("long").alias("declined")))


def fraud_rate(decisions: DataFrame) -> DataFrame:
    """Declined share per UTC minute that has decisions."""
    m = minute_counts(decisions)
    return m.select("minute", "total", "declined",
                    (F.col("declined").cast("double") / F.col("total").cast("double")).alias("fraud_rate"))


FRAUD_RATE_SQL = """
SELECT to_timestamp((epoch_us(created_at) // 60000000) * 60) AS minute,
       count(*)::BIGINT AS total,
       count(*) FILTER (WHERE status = 'DECLINED')::BIGINT AS declined,
       (count(*) FILTER (WHERE status = 'DECLINED'))::DOUBLE / count(*)::DOUBLE AS fraud_rate
FROM decisions GROUP BY 1
"""


def fraud_spike_alerts(decisions: DataFrame, factor: float = 2.0, lookback_minutes: int = 60) -> DataFrame:
    """Minutes whose declined share exceeds ``factor`` times the preceding lookback's share.

    The baseline pools all rows of the ``lookback_minutes`` strictly before
    the minute.  Minutes are grouped by UTC day, and each day also sees the
    last ``lookback_minutes`` before it, so the range window never runs
    in a single partition.
    """
    lookback_us = lookback_minutes * MICROS_PER_MINUTE
    m = minute_counts(decisions).withColumn("_t", micros(F.col("minute")))
    m = m.withColumn("_home", floor_div(F.col("_t"), MICROS_PER_DAY))
    last_day = floor_div(F.col("_t") + F.lit(lookback_us), MICROS_PER_DAY)
    m = m.withColumn("_offset", F.explode(F.sequence(F.lit(0).cast("long"), (last_day - F.col("_home")).cast("long"))))
    m = m.withColumn("_day", F.col("_home") + F.col("_offset"))
    w = Window.partitionBy("_day").orderBy("_t").rangeBetween(-lookback_us, -1)
    m = (m.withColumn("_bt", F.sum("total").over(w)).withColumn("_bd", F.sum("declined").over(w))
          .filter((F.col("_offset") == 0) & (F.col("_bt") > 0)))
    rate = F.col("declined").cast("double") / F.col("total").cast("double")
    baseline = F.col("_bd").cast("double") / F.col("_bt").cast("double")
    return (m.select("minute", rate.alias("rate"), baseline.alias("baseline"))
            .filter(F.col("rate") > F.lit(float(factor)) * F.col("baseline")))


FRAUD_SPIKE_ALERTS_SQL = """
WITH m AS (
  SELECT epoch_us(created_at) // 60000000 AS mi, count(*) AS total,
         count(*) FILTER (WHERE status = 'DECLINED') AS declined
  FROM decisions GROUP BY 1),
b AS (
  SELECT m.mi, m.total, m.declined, sum(p.total) AS bt, sum(p.declined) AS bd
  FROM m JOIN m p ON p.mi >= m.mi - 60 AND p.mi < m.mi
  GROUP BY m.mi, m.total, m.declined)
SELECT to_timestamp(mi * 60) AS minute, declined::DOUBLE / total AS rate, bd::DOUBLE / bt AS baseline
FROM b WHERE bt > 0 AND declined::DOUBLE / total > 2.0 * (bd::DOUBLE / bt)
"""


def daily_status_summary(decisions: DataFrame) -> DataFrame:
    """Per UTC day and status: rows, sum of non-null amounts, velocity-rule hits."""
    return (decisions.groupBy(utc_date(F.col("created_at")).alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("total"), F.sum("amount").alias("amount_sum"),
                 F.count_if(F.col("reason") == REASON_VELOCITY).cast("long").alias("velocity_hits")))


DAILY_STATUS_SUMMARY_SQL = """
SELECT (DATE '1970-01-01' + CAST(epoch_us(created_at) // 86400000000 AS INTEGER)) AS day, status,
       count(*)::BIGINT AS total, sum(amount)::DOUBLE AS amount_sum,
       count(*) FILTER (WHERE reason = 'VELOCITY_RULE')::BIGINT AS velocity_hits
FROM decisions GROUP BY 1, 2
"""


def scoring_audit_events(decisions: DataFrame) -> DataFrame:
    """One audit event per decision: score, status, reason and latency in ms."""
    return decisions.select("transaction_id", "score", "status", "reason", _latency_ms().alias("latency_ms"))


SCORING_AUDIT_EVENTS_SQL = """
SELECT transaction_id, score, status, reason,
       ((epoch_us(processed_at) - epoch_us(created_at)) / 1000.0)::DOUBLE AS latency_ms
FROM decisions
"""


def velocity_audit(decisions: DataFrame, rules=None, shard_seconds: int | None = None) -> DataFrame:
    """Stored decisions whose reason disagrees with a recount of the velocity rule.

    Rows are ordered by (created_at, id); the recount is the customer's earlier
    rows with created_at in the trailing window.  Null reasons are not judged.
    """
    from paysentry.config import DEFAULT_RULES, DEFAULT_SHARD_SECONDS, REASON_MODEL
    from paysentry.operators.velocity import velocity_count

    rules = rules or DEFAULT_RULES
    base = decisions.select("id", "transaction_id", "customer_id", "reason", "created_at")
    counted = velocity_count(base, time_col="created_at", tie_order=("id",),
                             window_seconds=rules.velocity_window_seconds,
                             shard_seconds=shard_seconds or DEFAULT_SHARD_SECONDS)
    hit = F.col("recent_count") >= rules.velocity_min_count
    wrong = (((F.col("reason") == REASON_VELOCITY) & ~hit) | ((F.col("reason") == REASON_MODEL) & hit))
    return counted.filter(wrong).select("id", "transaction_id", "reason", "recent_count")


VELOCITY_AUDIT_SQL = """
WITH c AS (
  SELECT d.id, d.transaction_id, d.reason,
         (SELECT count(*) FROM decisions e
          WHERE e.customer_id = d.customer_id
            AND (e.created_at < d.created_at OR (e.created_at = d.created_at AND e.id < d.id))
            AND e.created_at >= d.created_at - INTERVAL 60 SECOND)::BIGINT AS recent_count
  FROM decisions d)
SELECT id, transaction_id, reason, recent_count FROM c
WHERE (reason = 'VELOCITY_RULE' AND recent_count < 12) OR (reason = 'ML_MODEL' AND recent_count >= 12)
"""

EXPORT_FULL_DATASET_SQL = FULL_DATASET_SQL + " LIMIT 10000"
