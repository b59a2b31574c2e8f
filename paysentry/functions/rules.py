"""The decision rules as column expressions.

The rules work on doubles with no rounding, so a boosted 0.7 reaches 0.85 and
is declined, and a score of exactly 0.5 predicts 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysentry.config import (DEFAULT_RULES, REASON_MODEL, REASON_VELOCITY, STATUS_APPROVED,
                              STATUS_DECLINED, STATUS_REVIEW, DecisionRules)


def is_usable_score(score: Column) -> Column:
    """A model score the decision can use: non-null, not NaN, within [0, 1]."""
    return F.coalesce(score.isNotNull() & ~F.isnan(score) & score.between(0.0, 1.0), F.lit(False))


def binary_prediction(score: Column, rules: DecisionRules = DEFAULT_RULES) -> Column:
    """1 when the model score is strictly above the threshold, else 0."""
    return F.when(score > F.lit(rules.prediction_threshold), F.lit(1)).otherwise(F.lit(0))


def velocity_hit(recent_count: Column, rules: DecisionRules = DEFAULT_RULES) -> Column:
    return recent_count >= F.lit(rules.velocity_min_count)


def boosted_score(ml_score: Column, recent_count: Column, rules: DecisionRules = DEFAULT_RULES) -> Column:
    """The final score: boosted and capped when the velocity rule trips.

    The cap applies to boosted scores only, so a model score of 1.0 becomes the
    cap when boosted.
    """
    boosted = F.least(ml_score + F.lit(rules.velocity_boost), F.lit(rules.velocity_cap))
    return F.when(velocity_hit(recent_count, rules), boosted).otherwise(ml_score)


def decision_reason(recent_count: Column, rules: DecisionRules = DEFAULT_RULES) -> Column:
    return F.when(velocity_hit(recent_count, rules), F.lit(REASON_VELOCITY)).otherwise(F.lit(REASON_MODEL))


def classify_status(score: Column, rules: DecisionRules = DEFAULT_RULES) -> Column:
    """DECLINED at or above the decline band, REVIEW at or above the review band, else APPROVED."""
    return (F.when(score >= F.lit(rules.decline_threshold), F.lit(STATUS_DECLINED))
            .when(score >= F.lit(rules.review_threshold), F.lit(STATUS_REVIEW))
            .otherwise(F.lit(STATUS_APPROVED)))


def rule_label(f1: Column, f2: Column, f3: Column) -> Column:
    """Rule label of a feature triple: 1 when f1 + 0.5 f2 + 0.2 f3 > 0.9, null on bad input.

    The additions run left to right in doubles.
    """
    from paysentry.functions.messages import is_finite

    total = (f1 + f2 * F.lit(0.5)) + f3 * F.lit(0.2)
    ok = is_finite(f1) & is_finite(f2) & is_finite(f3)
    return F.when(ok, F.when(total > F.lit(0.9), F.lit(1)).otherwise(F.lit(0)))
