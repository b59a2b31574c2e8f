"""The fraud decision: model score, prediction, velocity boost and status.

``decide`` applies the rules to any frame that has ``ml_score`` and
``recent_count``; ``score_payment_records`` builds that frame from typed
payment records and logged model scores, and ``decision_rows`` shapes the
result like the stored decision table.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Iterator, Tuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysentry.config import CURRENT_MODEL_VERSION, DEFAULT_RULES, DEFAULT_SHARD_SECONDS, DecisionRules
from paysentry.functions.messages import is_finite
from paysentry.functions.rules import (binary_prediction, boosted_score, classify_status, decision_reason,
                                       velocity_hit)
from paysentry.operators.dedup import first_records
from paysentry.operators.model_scores import latest_model_scores
from paysentry.operators.velocity import velocity_count
from paysentry.schemas import FEATURES


def decide(df: DataFrame, rules: DecisionRules = DEFAULT_RULES, ml_col: str = "ml_score",
           count_col: str = "recent_count") -> DataFrame:
    """Add ``prediction``, ``score``, ``reason`` and ``status``.

    The prediction uses the model score before any boost, so a boosted 0.5 is
    REVIEW with prediction 0.
    """
    ml = F.col(ml_col)
    cnt = F.col(count_col)
    return (df.withColumn("prediction", binary_prediction(ml, rules))
              .withColumn("score", boosted_score(ml, cnt, rules))
              .withColumn("reason", decision_reason(cnt, rules))
              .withColumn("status", classify_status(F.col("score"), rules)))


def apply_velocity_rule(df: DataFrame, rules: DecisionRules = DEFAULT_RULES, ml_col: str = "ml_score",
                        count_col: str = "recent_count") -> DataFrame:
    """Add the boosted ``score`` and its ``reason``."""
    return (df.withColumn("score", boosted_score(F.col(ml_col), F.col(count_col), rules))
              .withColumn("reason", decision_reason(F.col(count_col), rules)))


def decision_rows(df: DataFrame, processed_at: Column | None = None, with_id: bool = False) -> DataFrame:
    """Shape decided payments like the decision table.

    ``created_at`` is the payment's event time and ``processed_at`` the time of
    the decision.
    """
    cols = []
    if with_id:
        cols.append(F.col("id").cast("long"))
    cols += [F.col("transaction_id"), F.col("customer_id"), F.col("amount").cast("double"),
             F.col("score").cast("double"), F.col("prediction").cast("int"), F.col("status"),
             F.col("reason"), F.col("event_time").alias("created_at"),
             (processed_at if processed_at is not None else F.current_timestamp()).alias("processed_at")]
    return df.select(*cols)


def is_scorable_record(rules: DecisionRules = DEFAULT_RULES) -> Column:
    """Ids present and short enough, amount and features present and finite."""
    cond = F.lit(True)
    for c in ("transaction_id", "customer_id"):
        cond = cond & F.col(c).isNotNull() & (F.char_length(F.col(c)) <= rules.max_id_length)
    for c in ["amount", *FEATURES]:
        cond = cond & is_finite(F.col(c))
    return cond


def with_usable_score(df: DataFrame, model_scores: DataFrame,
                      model_version: str = CURRENT_MODEL_VERSION) -> DataFrame:
    """Attach the usable latest model score; rows without one are left out.

    Both sides are grouped by transaction_id upstream, so the join reuses that
    hash partitioning; AQE may broadcast the score side when it turns out small.
    """
    scores = latest_model_scores(model_scores, model_version).filter(F.col("ml_score").isNotNull())
    return df.join(scores.select("transaction_id", "ml_score"), "transaction_id", "inner")


def score_payment_records(records: DataFrame, model_scores: DataFrame, rules: DecisionRules = DEFAULT_RULES,
                          model_version: str = CURRENT_MODEL_VERSION,
                          shard_seconds: int = DEFAULT_SHARD_SECONDS) -> DataFrame:
    """Full decision for typed payment records, with scores from the model log.

    Keeps the first record per transaction_id in arrival order (event_time,
    seq, transaction_id), drops records that cannot be scored, counts the
    velocity over the remaining ones and applies the rules.  Returns the
    decided records with ``ml_score`` and ``recent_count`` still attached.
    """
    kept = first_records(records)
    remaining = with_usable_score(kept.filter(is_scorable_record(rules)), model_scores, model_version)
    counted = velocity_count(remaining, window_seconds=rules.velocity_window_seconds,
                             shard_seconds=shard_seconds)
    return decide(counted, rules)


def kept_records_with_velocity(records: DataFrame, model_scores: DataFrame,
                               rules: DecisionRules = DEFAULT_RULES,
                               model_version: str = CURRENT_MODEL_VERSION,
                               shard_seconds: int = DEFAULT_SHARD_SECONDS) -> DataFrame:
    """Velocity counted over all kept records, then records without a usable score left out."""
    kept = first_records(records)
    counted = velocity_count(kept, window_seconds=rules.velocity_window_seconds, shard_seconds=shard_seconds)
    return with_usable_score(counted, model_scores, model_version)


def velocity_alerts(df: DataFrame, rules: DecisionRules = DEFAULT_RULES) -> DataFrame:
    """One alert per payment whose recent count trips the velocity rule."""
    return df.filter(velocity_hit(F.col("recent_count"), rules))


# --- pluggable scorers ------------------------------------------------------------

FeatureTransform = Callable[[Column, Column, Column], tuple[Column, Column, Column]]
ColumnScorer = Callable[[Column, Column, Column], Column]


def identity_transform(x1: Column, x2: Column, x3: Column) -> tuple[Column, Column, Column]:
    return x1, x2, x3


def linear_rule_scorer(x1: Column, x2: Column, x3: Column) -> Column:
    """A transparent scorer: clip(x1 + 0.5 x2 + 0.2 x3 - 0.4, 0, 1), in doubles."""
    raw = x1 + x2 * F.lit(0.5) + x3 * F.lit(0.2) - F.lit(0.4)
    return F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0))


def column_scorer(transform: FeatureTransform = identity_transform,
                  scorer: ColumnScorer = linear_rule_scorer) -> Callable[[DataFrame], DataFrame]:
    """A scorer built from column expressions; it stays inside code generation."""
    def apply(df: DataFrame) -> DataFrame:
        z = transform(*[F.col(c) for c in FEATURES])
        return df.withColumn("ml_score", scorer(*z).cast("double"))
    return apply


def python_model_scorer(model, transform=None) -> Callable[[DataFrame], DataFrame]:
    """Wrap any object with ``predict_proba`` (and optionally a ``transform``) as a scorer.

    The objects are shipped to the executors once per task and called on Arrow
    batches through an iterator pandas UDF, never row by row.
    """
    def predict(batches: Iterator[Tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for f1, f2, f3 in batches:
            x = np.column_stack([f1.to_numpy(dtype=float), f2.to_numpy(dtype=float), f3.to_numpy(dtype=float)])
            if transform is not None:
                x = transform.transform(x)
            proba = np.asarray(model.predict_proba(x), dtype=float)
            yield pd.Series(proba[:, 1])

    udf = F.pandas_udf(predict, returnType=T.DoubleType())

    def apply(df: DataFrame) -> DataFrame:
        from paysentry.session import ensure_package_on_executors

        ensure_package_on_executors(df.sparkSession)
        return df.withColumn("ml_score", udf(*[F.col(c) for c in FEATURES]))
    return apply


def score_with(df: DataFrame, scorer: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a scorer (any ``DataFrame -> DataFrame`` adding ``ml_score``)."""
    return scorer(df)


# The same results in plain SQL (DuckDB dialect), for tests.
_LATEST_USABLE_SQL = """
ms AS (
  SELECT transaction_id, ml_score FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY scored_at DESC) AS rn
    FROM model_scores WHERE model_version = 'rf-2026.03')
  WHERE rn = 1 AND ml_score IS NOT NULL AND NOT isnan(ml_score) AND ml_score BETWEEN 0 AND 1)
"""

_KEPT_SQL = """
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY event_time, seq, transaction_id) AS rn
    FROM payment_records
    WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND event_time IS NOT NULL)
  WHERE rn = 1)
"""

_EARLIER_IN_WINDOW = """
  ON e.customer_id = k.customer_id
 AND e.event_time >= k.event_time - INTERVAL 60 SECOND
 AND (e.event_time < k.event_time
      OR (e.event_time = k.event_time AND (e.seq < k.seq OR (e.seq = k.seq AND e.transaction_id < k.transaction_id))))
"""

VELOCITY_RULE_SQL = "WITH " + _KEPT_SQL + "," + _LATEST_USABLE_SQL + """,
counted AS (
  SELECT k.transaction_id, count(e.transaction_id)::BIGINT AS recent_count
  FROM kept k LEFT JOIN kept e """ + _EARLIER_IN_WINDOW + """
  GROUP BY k.transaction_id)
SELECT c.transaction_id, c.recent_count, ms.ml_score,
       CASE WHEN c.recent_count >= 12 THEN least(ms.ml_score + 0.15e0, 0.99e0) ELSE ms.ml_score END AS score,
       CASE WHEN c.recent_count >= 12 THEN 'VELOCITY_RULE' ELSE 'ML_MODEL' END AS reason
FROM counted c JOIN ms USING (transaction_id)
"""

VELOCITY_ALERT_EVENTS_SQL = "WITH " + _KEPT_SQL + "," + _LATEST_USABLE_SQL + """,
counted AS (
  SELECT k.transaction_id, k.customer_id, k.event_time, count(e.transaction_id)::BIGINT AS recent_count
  FROM kept k LEFT JOIN kept e """ + _EARLIER_IN_WINDOW + """
  GROUP BY k.transaction_id, k.customer_id, k.event_time)
SELECT c.transaction_id, c.customer_id, c.recent_count, c.event_time
FROM counted c JOIN ms USING (transaction_id) WHERE c.recent_count >= 12
"""

# score_payments without processed_at, which is the time of the run.
SCORE_PAYMENTS_SQL = "WITH " + _KEPT_SQL + "," + _LATEST_USABLE_SQL + """,
rem AS (
  SELECT k.*, ms.ml_score FROM kept k JOIN ms USING (transaction_id)
  WHERE length(k.transaction_id) <= 100 AND length(k.customer_id) <= 100
    AND isfinite(k.amount) AND isfinite(k.feature_1) AND isfinite(k.feature_2) AND isfinite(k.feature_3)),
counted AS (
  SELECT k.transaction_id, count(e.transaction_id)::BIGINT AS recent_count
  FROM rem k LEFT JOIN rem e """ + _EARLIER_IN_WINDOW + """
  GROUP BY k.transaction_id),
decided AS (
  SELECT r.*, c.recent_count,
         CASE WHEN c.recent_count >= 12 THEN least(r.ml_score + 0.15e0, 0.99e0) ELSE r.ml_score END AS score
  FROM rem r JOIN counted c USING (transaction_id))
SELECT transaction_id, customer_id, amount, score,
       CASE WHEN ml_score > 0.5 THEN 1 ELSE 0 END AS prediction,
       CASE WHEN score >= 0.85 THEN 'DECLINED' WHEN score >= 0.65 THEN 'REVIEW' ELSE 'APPROVED' END AS status,
       CASE WHEN recent_count >= 12 THEN 'VELOCITY_RULE' ELSE 'ML_MODEL' END AS reason,
       event_time AS created_at
FROM decided
"""

CUSTOM_SCORER_SQL = """
SELECT transaction_id,
       least(greatest(feature_1 + feature_2 * 0.5e0 + feature_3 * 0.2e0 - 0.4e0, 0e0), 1e0) AS ml_score
FROM payment_records
WHERE isfinite(feature_1) AND isfinite(feature_2) AND isfinite(feature_3)
"""
