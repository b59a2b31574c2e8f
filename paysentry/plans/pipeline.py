"""Batch scoring jobs: message backlog, record backfill, ingestion, reconciliation.

These jobs write to the decision table, the dead-letter folder or a typed
payment table.  New decision rows are materialised (checkpointed to the
shared work folder) before they are appended, because the same table was read
to decide which rows are new.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.config import CURRENT_MODEL_VERSION, DEFAULT_RULES, DEFAULT_SHARD_SECONDS, DecisionRules
from paysentry.functions.timeutil import utc_date
from paysentry.operators.dedup import RECORD_ARRIVAL_ORDER, drop_stored, first_per_key
from paysentry.operators.ids import assign_row_ids, max_stored_id
from paysentry.operators.ingest import INVALID, SKIPPED, VALID, inspect_messages
from paysentry.operators.model import predict_fraud_score
from paysentry.operators.model_scores import latest_model_scores
from paysentry.operators.scoring import decide, decision_rows
from paysentry.operators.velocity import arrival_velocity, count_recent_history, velocity_count
from paysentry.schemas import FEATURES, MESSAGE_SCHEMA, PAYMENT_FIELDS
from paysentry.session import ensure_checkpoint_dir
from paysentry.sources.dead_letters import DEAD_LETTER_COLUMNS, read_dead_letters, write_dead_letters
from paysentry.sources.files import has_data_files

NO_SCORE_ERROR = "no usable model score"


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message: rows landed twice share their ``seq`` and are copies."""
    return messages.dropDuplicates(["seq"])


def classify_for_scoring(messages: DataFrame, model_scores: DataFrame,
                         rules: DecisionRules = DEFAULT_RULES,
                         model_version: str = CURRENT_MODEL_VERSION) -> DataFrame:
    """Inspect messages and attach the usable model score of valid payments.

    A valid payment without a usable score becomes invalid with its own error,
    so it goes to the dead letters instead of being decided.  Messages that are
    not valid have no transaction id to join on; each gets a unique key that
    matches no score, so they spread over all tasks instead of meeting in the
    one that null keys would hash to.
    """
    inspected = inspect_messages(messages, rules)
    scores = latest_model_scores(model_scores, model_version).select(
        F.col("transaction_id").alias("_score_id"), "ml_score")
    join_key = F.when(F.col("outcome") == VALID, F.col("transaction_id")).otherwise(
        F.concat(F.lit("\u0000"), F.col("seq").cast("string")))
    joined = (inspected.withColumn("_join_key", join_key)
              .join(scores, F.col("_join_key") == F.col("_score_id"), "left")
              .drop("_join_key", "_score_id"))
    no_score = (F.col("outcome") == VALID) & F.col("ml_score").isNull()
    return (joined.withColumn("error", F.when(no_score, F.lit(NO_SCORE_ERROR)).otherwise(F.col("error")))
                  .withColumn("outcome", F.when(no_score, F.lit(INVALID)).otherwise(F.col("outcome"))))


def classify_with_model(messages: DataFrame, model, rules: DecisionRules = DEFAULT_RULES) -> DataFrame:
    """Inspect messages and score the valid payments with a trained model; none lacks a score."""
    inspected = inspect_messages(messages, rules).fillna(0.0, subset=FEATURES)  # the model takes no nulls, which only others have
    scored = predict_fraud_score(model, inspected).drop("prediction")
    return scored.withColumn("ml_score", F.when(F.col("outcome") == VALID, F.col("ml_score")))


def new_payments_in_arrival_order(classified: DataFrame, stored: DataFrame) -> DataFrame:
    """Valid, scored payments: the first per transaction_id by seq, minus stored ids."""
    valid = classified.filter(F.col("outcome") == VALID)
    firsts = first_per_key(valid.select("seq", "event_time", *PAYMENT_FIELDS, "ml_score"),
                           "transaction_id", ["seq"])
    return drop_stored(firsts, stored)


def decide_new_payments(new_payments: DataFrame, stored: DataFrame, rules: DecisionRules = DEFAULT_RULES,
                        shard_seconds: int = DEFAULT_SHARD_SECONDS, start_after: int | None = None) -> DataFrame:
    """Count velocity against stored decisions and earlier new payments, decide, give ids."""
    counted = arrival_velocity(new_payments, history=stored, window_seconds=rules.velocity_window_seconds,
                               shard_seconds=shard_seconds)
    decided = decide(counted, rules)
    start = max_stored_id(stored) if start_after is None else start_after
    with_ids = assign_row_ids(decided, ["seq"], start)
    return decision_rows(with_ids, with_id=True)


@dataclass
class BacklogResult:
    """Outputs of one scoring run."""

    new_decisions: DataFrame
    dead_letters: DataFrame
    stored_rows: int


def score_message_backlog(messages: DataFrame, model_scores: DataFrame, table, dead_letter_path: str,
                          rules: DecisionRules = DEFAULT_RULES, model_version: str = CURRENT_MODEL_VERSION,
                          shard_seconds: int = DEFAULT_SHARD_SECONDS) -> BacklogResult:
    """Score every stored message once: append new decisions, dead-letter the failures.

    ``table`` is a ``DecisionTable``.  Running it again on the updated table
    adds no decisions and no dead letters.
    """
    return decide_classified(classify_for_scoring(messages, model_scores, rules, model_version), table, dead_letter_path,
                             rules, shard_seconds)


def decide_classified(classified: DataFrame, table, dead_letter_path: str, rules: DecisionRules = DEFAULT_RULES,
                      shard_seconds: int = DEFAULT_SHARD_SECONDS, publish_failures=None) -> BacklogResult:
    """Decide the new payments among classified messages and store them; dead-letter the failures.

    ``publish_failures`` also gets the new dead letters, before they are stored: after a stop in between it gets them again.
    """
    spark = classified.sparkSession
    ensure_checkpoint_dir(spark)
    stored = table.read()
    # Rows landed twice share their seq and are identical: the valid copies
    # collapse in the per-id de-duplication, the failures are de-duplicated by
    # seq, so no step shuffles all messages just to drop copies.
    classified = classified.checkpoint(eager=True)
    new_payments = new_payments_in_arrival_order(classified, stored)
    decided = decide_new_payments(new_payments, stored, rules, shard_seconds).checkpoint(eager=True)
    failures = (classified.filter(F.col("outcome") == INVALID).select(*DEAD_LETTER_COLUMNS)
                .dropDuplicates(["seq"]))
    already = read_dead_letters(spark, dead_letter_path).select("seq")
    fresh_failures = failures.join(already, "seq", "left_anti")
    if publish_failures:
        publish_failures(fresh_failures)
    write_dead_letters(fresh_failures, dead_letter_path)
    n = table.append(decided)
    return BacklogResult(decided, read_dead_letters(spark, dead_letter_path), n)


def redrive_dead_letters(dead_letters: DataFrame, model_scores: DataFrame, table, still_failing_path: str,
                         model_version: str, rules: DecisionRules = DEFAULT_RULES) -> BacklogResult:
    """Score dead-lettered payments with another model version's scores and store their decisions.

    Messages that fail again go to ``still_failing_path``; a rerun stores nothing new.
    """
    messages = dead_letters.select(*MESSAGE_SCHEMA.fieldNames())
    return score_message_backlog(messages, model_scores, table, still_failing_path, rules, model_version)


def intake_reconciliation(messages: DataFrame, model_scores: DataFrame, stored: DataFrame,
                          rules: DecisionRules = DEFAULT_RULES,
                          model_version: str = CURRENT_MODEL_VERSION) -> DataFrame:
    """Per UTC day of event_time: messages, stored, duplicates, dead letters, skipped.

    Every distinct message lands in exactly one bucket, so
    messages = stored + duplicates + dead_letters + skipped.
    """
    classified = classify_for_scoring(messages, model_scores, rules, model_version)
    outcomes = distinct_messages(classified.select("seq", "event_time", "outcome", "transaction_id"))
    valid = outcomes.filter(F.col("outcome") == VALID)
    firsts = first_per_key(valid.select("seq", "transaction_id"), "transaction_id", ["seq"])
    new_ids = drop_stored(firsts, stored).select("seq", F.lit(True).alias("_new"))
    tagged = outcomes.select("seq", "event_time", "outcome").join(new_ids, "seq", "left")
    kind = (F.when(F.col("outcome") == SKIPPED, F.lit("skipped"))
            .when(F.col("outcome") == INVALID, F.lit("dead_letters"))
            .when(F.col("_new").isNotNull(), F.lit("stored"))
            .otherwise(F.lit("duplicates")))
    t = tagged.withColumn("kind", kind)
    return (t.groupBy(utc_date(F.col("event_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("kind") == "stored").cast("long").alias("stored"),
                 F.count_if(F.col("kind") == "duplicates").cast("long").alias("duplicates"),
                 F.count_if(F.col("kind") == "dead_letters").cast("long").alias("dead_letters"),
                 F.count_if(F.col("kind") == "skipped").cast("long").alias("skipped")))


def record_problems(rules: DecisionRules = DEFAULT_RULES):
    """Reason a typed payment record cannot be scored (null when it can)."""
    from paysentry.functions.messages import is_finite

    checks = []
    for c in ("transaction_id", "customer_id"):
        checks.append(F.when(F.col(c).isNull(), F.lit(f"missing {c}")))
        checks.append(F.when(F.char_length(F.col(c)) > rules.max_id_length,
                             F.lit(f"{c} longer than {rules.max_id_length} characters")))
    for c in ("amount", "feature_1", "feature_2", "feature_3"):
        checks.append(F.when(~is_finite(F.col(c)), F.lit(f"{c} missing or not finite")))
    arr = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return F.when(F.size(arr) > 0, F.array_join(arr, "; "))


def backfill_payment_records(records: DataFrame, model_scores: DataFrame, table, reject_path: str,
                             rules: DecisionRules = DEFAULT_RULES, model_version: str = CURRENT_MODEL_VERSION,
                             shard_seconds: int = DEFAULT_SHARD_SECONDS) -> BacklogResult:
    """Score typed payment records and append the ones not yet stored.

    Unusable records (bad ids, missing or non-finite numbers, no usable score)
    go to the reject folder with a reason.  Arrival order is (event_time, seq,
    transaction_id); the velocity count adds stored decisions in the window to
    earlier candidates in the window.
    """
    ensure_checkpoint_dir(records.sparkSession)
    stored = table.read()
    scores = latest_model_scores(model_scores, model_version).select(
        F.col("transaction_id").alias("_score_id"), "ml_score")
    checked = records.withColumn("problem", record_problems(rules))
    # records without an id get a unique key that matches no score, so they do
    # not all meet in the one task that null keys hash to
    join_key = F.coalesce(F.col("transaction_id"), F.concat(F.lit("\u0000"), F.col("seq").cast("string")))
    checked = (checked.withColumn("_join_key", join_key)
               .join(scores, F.col("_join_key") == F.col("_score_id"), "left")
               .drop("_join_key", "_score_id"))
    checked = checked.withColumn("problem", F.coalesce(
        F.col("problem"), F.when(F.col("ml_score").isNull(), F.lit(NO_SCORE_ERROR))))
    checked = checked.checkpoint(eager=True)
    usable = checked.filter(F.col("problem").isNull()).drop("problem")
    candidates = first_per_key(usable, "transaction_id", list(RECORD_ARRIVAL_ORDER))
    new = drop_stored(candidates, stored)
    counted = velocity_count(new, window_seconds=rules.velocity_window_seconds, shard_seconds=shard_seconds, out_col="_own_count")
    counted = count_recent_history(counted, stored, window_seconds=rules.velocity_window_seconds,
                                   shard_seconds=shard_seconds, out_col="_stored_count")
    counted = counted.withColumn("recent_count", F.col("_own_count") + F.col("_stored_count"))
    decided = decide(counted, rules)
    with_ids = assign_row_ids(decided, list(RECORD_ARRIVAL_ORDER), max_stored_id(stored))
    rows = decision_rows(with_ids, with_id=True).checkpoint(eager=True)
    rejects = checked.filter(F.col("problem").isNotNull()).drop("ml_score")
    if has_data_files(records.sparkSession, reject_path):  # a rerun rejects nothing twice
        known = records.sparkSession.read.parquet(reject_path).select("seq").distinct()
        rejects = rejects.join(known, "seq", "left_anti").select(*rejects.columns).checkpoint(eager=True)
    rejects.write.mode("append").parquet(reject_path)
    n = table.append(rows)
    spark = records.sparkSession
    return BacklogResult(rows, spark.read.parquet(reject_path), n)


def ingest_and_quarantine(messages: DataFrame, payments_path: str, quarantine_path: str,
                          rules: DecisionRules = DEFAULT_RULES) -> DataFrame:
    """Decode and validate messages into a typed payment table; quarantine the invalid ones.

    Every message row is kept as it came (repeats included); skipped documents
    produce nothing.  Returns the typed payments as written.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    inspected = inspect_messages(messages, rules).checkpoint(eager=True)
    payments = inspected.filter(F.col("outcome") == VALID).select(*PAYMENT_FIELDS, "event_time", "seq")
    payments.write.mode("append").parquet(payments_path)
    write_dead_letters(inspected.filter(F.col("outcome") == INVALID), quarantine_path)
    return messages.sparkSession.read.schema(payments.schema).parquet(payments_path)
