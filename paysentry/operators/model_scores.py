"""Selecting the model score the decision uses for each transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.config import CURRENT_MODEL_VERSION
from paysentry.functions.rules import binary_prediction, classify_status, is_usable_score


def latest_model_scores(model_scores: DataFrame, model_version: str = CURRENT_MODEL_VERSION) -> DataFrame:
    """One row per transaction with a score of the given model version.

    Keeps the latest ``scored_at``; ``ml_score`` is null when that latest score
    is unusable (null, NaN or outside [0, 1]).  The aggregate is partial, so
    repeated log rows collapse map-side before the shuffle on transaction_id.
    """
    latest = (model_scores
              .filter(F.col("model_version") == F.lit(model_version))
              .groupBy("transaction_id")
              .agg(F.max("scored_at").alias("scored_at"),
                   F.max_by("ml_score", "scored_at").alias("ml_score")))
    score = F.col("ml_score")
    return latest.select("transaction_id", F.when(is_usable_score(score), score).alias("ml_score"), "scored_at")


def usable_scores(model_scores: DataFrame, model_version: str = CURRENT_MODEL_VERSION) -> DataFrame:
    """Every logged score of a model version that is usable, repeats kept."""
    return model_scores.filter((F.col("model_version") == F.lit(model_version))
                               & is_usable_score(F.col("ml_score")))


def predictions_of_scores(model_scores: DataFrame, model_version: str = CURRENT_MODEL_VERSION) -> DataFrame:
    """0/1 prediction for every usable logged score (strictly above one half)."""
    s = usable_scores(model_scores, model_version)
    return s.select("transaction_id", "ml_score", binary_prediction(F.col("ml_score")).alias("prediction"))


def status_of_scores(model_scores: DataFrame, model_version: str = CURRENT_MODEL_VERSION) -> DataFrame:
    """Status band for every usable logged score, taken as the final score."""
    s = usable_scores(model_scores, model_version)
    return s.select("transaction_id", F.col("ml_score").alias("score"),
                    classify_status(F.col("ml_score")).alias("status"))


# The same results in plain SQL (DuckDB dialect), for tests.
LATEST_MODEL_SCORES_SQL = """
SELECT transaction_id,
       CASE WHEN ml_score IS NOT NULL AND NOT isnan(ml_score) AND ml_score BETWEEN 0 AND 1
            THEN ml_score END AS ml_score,
       scored_at
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY scored_at DESC) AS rn
      FROM model_scores WHERE model_version = 'rf-2026.03')
WHERE rn = 1
"""

BINARY_PREDICTION_SQL = """
SELECT transaction_id, ml_score, CASE WHEN ml_score > 0.5 THEN 1 ELSE 0 END AS prediction
FROM model_scores
WHERE model_version = 'rf-2026.03' AND ml_score IS NOT NULL AND NOT isnan(ml_score) AND ml_score BETWEEN 0 AND 1
"""

CLASSIFY_STATUS_SQL = """
SELECT transaction_id, ml_score AS score,
       CASE WHEN ml_score >= 0.85 THEN 'DECLINED' WHEN ml_score >= 0.65 THEN 'REVIEW' ELSE 'APPROVED' END AS status
FROM model_scores
WHERE model_version = 'rf-2026.03' AND ml_score IS NOT NULL AND NOT isnan(ml_score) AND ml_score BETWEEN 0 AND 1
"""
