"""Reports for tuning the decision: rule pressure per customer, threshold changes, model drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysentry.config import DEFAULT_RULES, DEFAULT_SHARD_SECONDS, REASON_VELOCITY, STATUS_DECLINED, DecisionRules
from paysentry.functions.rules import boosted_score, classify_status, is_usable_score
from paysentry.functions.timeutil import utc_date, utc_hour
from paysentry.operators.model_scores import latest_model_scores
from paysentry.operators.velocity import velocity_count
from paysentry.session import ensure_checkpoint_dir


def threshold_outcomes(scored: DataFrame) -> DataFrame:
    """What each score threshold from 0 to 100 percent would have caught and stopped, by confirmed outcomes.

    ``scored`` holds ``ml_score``, ``label`` and ``amount``.  Examples are summed by the highest threshold that
    they reach, so only 101 rows are compared with each other.
    """
    near = F.floor(F.col("ml_score") * 100).cast("int")
    reached = F.greatest(*[F.when(F.col("ml_score") >= (near + k) / F.lit(100.0), near + k) for k in (-1, 0, 1)])

    def of(label: int, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("label") == label, value)), F.lit(0))

    sums = scored.groupBy(F.least(reached, F.lit(100)).alias("reached")).agg(
        of(1, F.lit(1)).alias("f"), of(0, F.lit(1)).alias("g"), of(1, F.col("amount")).alias("fa"), of(0, F.col("amount")).alias("ga"))
    every = scored.sparkSession.range(101).select(F.col("id").cast("int").alias("threshold_pct"))
    return every.join(F.broadcast(sums), F.col("reached") >= F.col("threshold_pct"), "left").groupBy("threshold_pct").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(name) for c, kind, name in (
            ("f", "long", "fraud_caught"), ("g", "long", "genuine_stopped"), ("fa", "double", "fraud_amount"), ("ga", "double", "genuine_amount"))])


def model_switch_changes(kept: DataFrame, model_scores: DataFrame, model_version: str, other_version: str,
                         rules: DecisionRules = DEFAULT_RULES) -> DataFrame:
    """Each kept payment with its ``status`` under one model version and ``other_status`` under the other.

    ``kept`` is the result of ``bursts.kept_payments``.  A status is null when that version has no usable score, as the payment
    would be dead-lettered.
    """
    out = kept
    for name, version in (("status", model_version), ("other_status", other_version)):
        scores = latest_model_scores(model_scores, version).select(F.col("transaction_id").alias("_id"), F.col("ml_score").alias("_ml"))
        score = boosted_score(F.col("_ml"), F.col("recent_count"), rules)
        out = out.join(scores, F.col("transaction_id") == F.col("_id"), "left").withColumn(
            name, F.when(F.col("_ml").isNotNull(), classify_status(score, rules))).drop("_id", "_ml")
    return out


def model_switch_preview(changes: DataFrame) -> DataFrame:
    """Payments and their amounts for each pair of statuses in ``model_switch_changes``."""
    return changes.groupBy("status", "other_status").agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount_sum"))


def customer_velocity_profile(decisions: DataFrame, rules=DEFAULT_RULES,
                              shard_seconds: int = DEFAULT_SHARD_SECONDS) -> DataFrame:
    """Per customer and UTC hour: payments, peak trailing-window count, rule hits.

    The trailing count is recounted over the stored decisions in (created_at,
    id) order, as the velocity audit does; ``would_trip`` counts rows whose
    recount reaches the threshold and ``velocity_hits`` rows stored with the
    velocity reason.  Shows how close each customer's bursts run to the rule.
    """
    base = decisions.select("id", "customer_id", "reason", "created_at")
    counted = velocity_count(base, time_col="created_at", tie_order=("id",),
                             window_seconds=rules.velocity_window_seconds, shard_seconds=shard_seconds)
    return (counted.groupBy("customer_id", utc_hour(F.col("created_at")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.max("recent_count").alias("peak_recent_count"),
                 F.count_if(F.col("recent_count") >= rules.velocity_min_count).cast("long").alias("would_trip"),
                 F.count_if(F.col("reason") == REASON_VELOCITY).cast("long").alias("velocity_hits")))


CUSTOMER_VELOCITY_PROFILE_SQL = """
WITH c AS (
  SELECT d.customer_id, d.reason, d.created_at,
         (SELECT count(*) FROM decisions e
          WHERE e.customer_id = d.customer_id
            AND (e.created_at < d.created_at OR (e.created_at = d.created_at AND e.id < d.id))
            AND e.created_at >= d.created_at - INTERVAL 60 SECOND)::BIGINT AS recent_count
  FROM decisions d)
SELECT customer_id, to_timestamp((epoch_us(created_at) // 3600000000) * 3600) AS hour,
       count(*)::BIGINT AS payments, max(recent_count)::BIGINT AS peak_recent_count,
       count(*) FILTER (WHERE recent_count >= 12)::BIGINT AS would_trip,
       count(*) FILTER (WHERE reason = 'VELOCITY_RULE')::BIGINT AS velocity_hits
FROM c GROUP BY 1, 2
"""


def threshold_what_if(decisions: DataFrame, decline_threshold: float = 0.8,
                      review_threshold: float = 0.6) -> DataFrame:
    """How stored statuses would move under other status bands (same final scores).

    One row per (status, new_status) pair present, with its row count, so the
    desk sees how many payments a threshold change would decline or release.
    """
    s = F.col("score")
    new_status = (F.when(s >= F.lit(decline_threshold), F.lit("DECLINED"))
                  .when(s >= F.lit(review_threshold), F.lit("REVIEW"))
                  .otherwise(F.lit("APPROVED")))
    return (decisions.groupBy("status", new_status.alias("new_status"))
            .agg(F.count(F.lit(1)).alias("total")))


THRESHOLD_WHAT_IF_SQL = """
SELECT status,
       CASE WHEN score >= 0.8 THEN 'DECLINED' WHEN score >= 0.6 THEN 'REVIEW' ELSE 'APPROVED' END AS new_status,
       count(*)::BIGINT AS total
FROM decisions GROUP BY 1, 2
"""


def model_version_drift(model_scores: DataFrame) -> DataFrame:
    """Per UTC day of scoring and model version: rows, usable scores, their mean and prediction rate.

    Compares the current and the older model's behaviour day by day.
    """
    ok = is_usable_score(F.col("ml_score"))
    usable = F.when(ok, F.col("ml_score"))
    return (model_scores.groupBy(utc_date(F.col("scored_at")).alias("day"), "model_version")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(usable).alias("usable"),
                 F.avg(usable).alias("mean_score"),
                 F.avg(F.when(ok, (F.col("ml_score") > 0.5).cast("double"))).alias("prediction_rate")))


MODEL_VERSION_DRIFT_SQL = """
SELECT (DATE '1970-01-01' + CAST(epoch_us(scored_at) // 86400000000 AS INTEGER)) AS day, model_version,
       count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE ml_score IS NOT NULL AND NOT isnan(ml_score) AND ml_score BETWEEN 0 AND 1)::BIGINT
         AS usable,
       avg(ml_score) FILTER (WHERE ml_score IS NOT NULL AND NOT isnan(ml_score) AND ml_score BETWEEN 0 AND 1)::DOUBLE
         AS mean_score,
       avg(CASE WHEN ml_score > 0.5 THEN 1.0 ELSE 0.0 END)
         FILTER (WHERE ml_score IS NOT NULL AND NOT isnan(ml_score) AND ml_score BETWEEN 0 AND 1)::DOUBLE
         AS prediction_rate
FROM model_scores GROUP BY 1, 2
"""



# Above this many boundary rows the lookup table is left to the planner instead of broadcast.
MAX_BROADCAST_BOUNDARY_ROWS = 1_000_000


def customer_risk_timeline(decisions: DataFrame, last_n: int = 20, partitions: int | None = None) -> DataFrame:
    """Per decision: the share of DECLINED among the customer's last ``last_n`` decisions.

    Decisions are ordered per customer by (created_at, id, transaction_id); the
    window holds the current decision and up to ``last_n - 1`` before it.  A
    rising share marks a customer drifting into fraud.

    The count is a difference of running decline totals, D(k) - D(k - last_n),
    computed without putting one customer in one task: the rows are
    range-partitioned on (customer, time), so a busy customer spans several
    partitions; each (customer, partition) piece is ranked and summed locally,
    and a small per-(customer, partition) table of piece sizes gives each piece
    its offset; only pieces that continue across a partition edge have one, at
    most one per partition, so the offsets are broadcast and the rows never
    shuffle after ranking.  D(k - last_n) comes from ``lag`` inside the piece,
    or, for the first ``last_n`` rows of a piece continuing an earlier one,
    from the last ``last_n`` rows of the pieces that continue into a later
    partition: at most partitions x last_n rows, also broadcast.
    """
    if last_n < 1:
        raise ValueError("last_n must be at least 1")
    spark = decisions.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["created_at", "id", "transaction_id"]
    base = decisions.select("customer_id", "id", "transaction_id", "created_at", "status",
                            F.when(F.col("status") == STATUS_DECLINED, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("_d"))
    # The range partitioner places a row by its key alone, so _pid is the same on any
    # recomputation; the ranked pieces are checkpointed once and read by both branches below.
    ordered = base.repartitionByRange(n, "customer_id", *order).withColumn("_pid", F.spark_partition_id())
    piece = Window.partitionBy("customer_id", "_pid").orderBy(*order)
    local = (ordered
             .withColumn("_lk", F.row_number().over(piece))
             .withColumn("_ld", F.sum("_d").over(piece.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .withColumn("_lag", F.lag("_ld", last_n).over(piece))
             .checkpoint(eager=True))

    # One row per (customer, partition) piece: its size, declines and what came before it.
    earlier = Window.partitionBy("customer_id").orderBy("_pid")
    before = earlier.rowsBetween(Window.unboundedPreceding, -1)
    pieces = (local.groupBy("customer_id", "_pid")
              .agg(F.count(F.lit(1)).alias("_c"), F.sum("_d").alias("_s"))
              .select(F.col("customer_id").alias("_pc"), F.col("_pid").alias("_pp"), "_c",
                      F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_ok"),
                      F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_od"),
                      F.lead("_pid").over(earlier).isNotNull().alias("_more")))
    # Only a partition's first customer can continue an earlier piece (_ok > 0) and only its last
    # can continue into a later one (_more): each table has at most one row per partition.
    continued = F.broadcast(pieces.filter(F.col("_ok") > 0).select("_pc", "_pp", "_ok", "_od"))
    more = F.broadcast(pieces.filter(F.col("_more")).select("_pc", "_pp", "_c", "_ok", "_od"))

    def on_piece(df):
        return [df["customer_id"].eqNullSafe(F.col("_pc")), df["_pid"] == F.col("_pp")]

    placed = (local.join(continued, on=on_piece(local), how="left")
              .select("customer_id", "id", "transaction_id", "created_at", "status", "_lk", "_lag",
                      F.coalesce(F.col("_od"), F.lit(0)).alias("_od"),
                      (F.coalesce(F.col("_ok"), F.lit(0)) + F.col("_lk")).alias("_k"),
                      (F.coalesce(F.col("_od"), F.lit(0)) + F.col("_ld")).alias("_dk")))
    # The last last_n rows of each piece that continues later, keyed by the index that needs them.
    boundary = (local.join(more, on=on_piece(local))
                .filter(F.col("_c") - F.col("_lk") < last_n)
                .select(F.col("customer_id").alias("_bc"), (F.col("_ok") + F.col("_lk") + last_n).alias("_bk"),
                        (F.col("_od") + F.col("_ld")).alias("_bd")))
    if n * last_n <= MAX_BROADCAST_BOUNDARY_ROWS:
        boundary = F.broadcast(boundary)
    joined = placed.join(boundary, on=[F.col("customer_id").eqNullSafe(F.col("_bc")), F.col("_k") == F.col("_bk")],
                         how="left")

    k = F.col("_k")
    prior = (F.when(k <= last_n, F.lit(0))
             .when(F.col("_lk") > last_n, F.col("_od") + F.col("_lag"))
             .otherwise(F.col("_bd")))
    window_payments = F.least(k, F.lit(last_n))
    declined = F.col("_dk") - prior
    return joined.select("customer_id", "id", "transaction_id", "created_at", "status",
                         window_payments.alias("window_payments"), declined.alias("declined_in_window"),
                         (declined / window_payments).alias("declined_share"))


CUSTOMER_RISK_TIMELINE_SQL = """
SELECT customer_id, id, transaction_id, created_at, status,
       least(row_number() OVER w, 20)::BIGINT AS window_payments,
       sum(CASE WHEN status = 'DECLINED' THEN 1 ELSE 0 END)
         OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)::BIGINT AS declined_in_window,
       (sum(CASE WHEN status = 'DECLINED' THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
         / least(row_number() OVER w, 20)::DOUBLE AS declined_share
FROM decisions
WINDOW w AS (PARTITION BY customer_id ORDER BY created_at, id, transaction_id)
"""
