"""Thresholds and defaults of the fraud decision, kept in one place.

Every operator takes its thresholds as parameters whose defaults come from
``DEFAULT_RULES``; change them per call or build another ``DecisionRules``.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class DecisionRules:
    """Thresholds of the hybrid model-plus-velocity decision."""

    # A model score strictly above this gives prediction 1.
    prediction_threshold: float = 0.5
    # Trailing window of the velocity rule, in seconds (lower bound inclusive).
    velocity_window_seconds: int = 60
    # Earlier payments inside the window needed to trip the velocity rule.
    velocity_min_count: int = 12
    # Amount added to the model score when the rule trips, and the cap after it.
    velocity_boost: float = 0.15
    velocity_cap: float = 0.99
    # Status bands on the final score, both inclusive.
    decline_threshold: float = 0.85
    review_threshold: float = 0.65
    # Longest accepted transaction_id / customer_id, in characters.
    max_id_length: int = 100


DEFAULT_RULES = DecisionRules()

# Reason codes written to the decision table.
REASON_MODEL = "ML_MODEL"
REASON_VELOCITY = "VELOCITY_RULE"

# Status values written to the decision table.
STATUS_DECLINED = "DECLINED"
STATUS_REVIEW = "REVIEW"
STATUS_APPROVED = "APPROVED"

# Model version whose scores the decision uses by default.
CURRENT_MODEL_VERSION = "rf-2026.03"

# Monitoring defaults: high-risk threshold and row limit, suspects threshold.
HIGH_RISK_THRESHOLD = 0.8
HIGH_RISK_LIMIT = 50
SUSPECT_MIN_COUNT = 8
TOP_CUSTOMERS_LIMIT = 10

# Event-time shard used to split a busy customer's history over many tasks.
# Must be at least the velocity window; rows in the last window of a shard are
# copied into the next shard as context.
DEFAULT_SHARD_SECONDS = 900
