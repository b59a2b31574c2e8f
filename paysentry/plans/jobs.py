"""Runnable jobs: each reads the service's tables from a folder and returns its result.

Every job has the signature ``job(spark, tables_dir, **parameters)``.  The
folder holds one Parquet table per name (``payment_messages``, ``decisions``,
``payment_records``, ``model_scores``, ``labelled_payments``).  Jobs that write
(exports, dead letters, decision appends, model artifacts) take an output
folder; by default they use a fresh folder under the shared work folder named
by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.config import CURRENT_MODEL_VERSION, DEFAULT_RULES, DEFAULT_SHARD_SECONDS
from paysentry.functions.rules import velocity_hit
from paysentry.operators import model as ML
from paysentry.operators.dedup import first_records, insert_new_only
from paysentry.operators.ids import assign_row_ids, max_stored_id
from paysentry.operators.ingest import decode_messages, route_failures, validate_payments
from paysentry.operators.model_scores import latest_model_scores, predictions_of_scores, status_of_scores
from paysentry.operators.scoring import (apply_velocity_rule, column_scorer, decide, decision_rows,
                                         is_scorable_record, kept_records_with_velocity, score_payment_records,
                                         velocity_alerts)
from paysentry.operators.velocity import count_recent_history, velocity_count
from paysentry.plans import bursts, drift, intake, monitoring, pipeline, tuning
from paysentry.schemas import DECISION_COLUMNS, DECISION_SCHEMA, FEATURES
from paysentry.session import new_output_dir
from paysentry.sources import tables
from paysentry.sources.csv_export import export_csv, read_csv_export
from paysentry.sources.dead_letters import read_dead_letters, write_dead_letters
from paysentry.sources.decision_table import (
    DecisionTable,
    arrange_table,
    lookup_customer_window,
    read_scored,
    write_scored,
)
from paysentry.sources.files import path_exists
from paysentry.sources.publish import payment_messages_from_records, write_messages


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or new_output_dir(spark, name)


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message table, spread over all cores for JSON decoding."""
    return tables.spread(tables.payment_messages(spark, tables_dir))


# --- model scores -------------------------------------------------------------------

def latest_model_scores_job(spark, tables_dir, model_version=CURRENT_MODEL_VERSION) -> DataFrame:
    """Usable latest score of one model version per transaction."""
    return latest_model_scores(tables.model_scores(spark, tables_dir), model_version)


def binary_prediction_job(spark, tables_dir, model_version=CURRENT_MODEL_VERSION) -> DataFrame:
    """0/1 prediction of every usable logged score."""
    return predictions_of_scores(tables.model_scores(spark, tables_dir), model_version)


def classify_status_job(spark, tables_dir, model_version=CURRENT_MODEL_VERSION) -> DataFrame:
    """Status band of every usable logged score."""
    return status_of_scores(tables.model_scores(spark, tables_dir), model_version)


# --- payment records ----------------------------------------------------------------

def velocity_count_job(spark, tables_dir, shard_seconds=DEFAULT_SHARD_SECONDS) -> DataFrame:
    """Earlier payments of the same customer within 60 s, for every kept record."""
    records = tables.payment_records(spark, tables_dir)
    counted = velocity_count(first_records(records), shard_seconds=shard_seconds)
    return counted.select("transaction_id", "customer_id", "event_time", "recent_count")


def velocity_rule_job(spark, tables_dir, shard_seconds=DEFAULT_SHARD_SECONDS) -> DataFrame:
    """Velocity-boosted score and reason for kept records with a usable model score."""
    df = kept_records_with_velocity(tables.payment_records(spark, tables_dir),
                                    tables.model_scores(spark, tables_dir), shard_seconds=shard_seconds)
    return apply_velocity_rule(df).select("transaction_id", "recent_count", "ml_score", "score", "reason")


def velocity_alert_events_job(spark, tables_dir, shard_seconds=DEFAULT_SHARD_SECONDS) -> DataFrame:
    """One alert per kept, scored record that trips the velocity rule."""
    df = kept_records_with_velocity(tables.payment_records(spark, tables_dir),
                                    tables.model_scores(spark, tables_dir), shard_seconds=shard_seconds)
    return velocity_alerts(df).select("transaction_id", "customer_id", "recent_count", "event_time")


def score_payments_job(spark, tables_dir, shard_seconds=DEFAULT_SHARD_SECONDS) -> DataFrame:
    """Full decision for every scorable kept payment record."""
    decided = score_payment_records(tables.payment_records(spark, tables_dir),
                                    tables.model_scores(spark, tables_dir), shard_seconds=shard_seconds)
    return decision_rows(decided)


def custom_scorer_job(spark, tables_dir, scorer=None) -> DataFrame:
    """Score records with a pluggable scorer (default: identity transform, linear rule scorer)."""
    recs = tables.payment_records(spark, tables_dir).filter(ML.features_finite())
    scorer = scorer or column_scorer()
    return scorer(recs).select("transaction_id", "ml_score")


def count_recent_history_job(spark, tables_dir, shard_seconds=DEFAULT_SHARD_SECONDS) -> DataFrame:
    """Stored decisions of the customer in the 60 s before each kept record."""
    kept = first_records(tables.payment_records(spark, tables_dir))
    probes = kept.select("transaction_id", "customer_id", "event_time")
    return count_recent_history(probes, tables.decisions(spark, tables_dir), shard_seconds=shard_seconds)


def assign_row_ids_job(spark, tables_dir) -> DataFrame:
    """Ids above the stored maximum, increasing with arrival order, for kept records."""
    kept = first_records(tables.payment_records(spark, tables_dir), required=("transaction_id",))
    start = max_stored_id(tables.decisions(spark, tables_dir))
    return assign_row_ids(kept, ["event_time", "seq", "transaction_id"], start).select("transaction_id", "id")


def insert_new_only_job(spark, tables_dir) -> DataFrame:
    """First row per new transaction_id, minus ids already stored."""
    recs = tables.payment_records(spark, tables_dir)
    return insert_new_only(recs, tables.decisions(spark, tables_dir)).select(
        "transaction_id", "customer_id", "amount", *FEATURES, "event_time", "seq")


def backfill_payment_records_job(spark, tables_dir, table_path=None, reject_path=None,
                                 shard_seconds=DEFAULT_SHARD_SECONDS) -> DataFrame:
    """Score payment records and append the new ones to a decision table over the stored decisions."""
    table = DecisionTable(spark, _out(spark, table_path, "decisions"), baseline=tables.decisions(spark, tables_dir))
    res = pipeline.backfill_payment_records(tables.payment_records(spark, tables_dir),
                                            tables.model_scores(spark, tables_dir), table,
                                            _out(spark, reject_path, "rejects"), shard_seconds=shard_seconds)
    return res.new_decisions


def publish_payments_job(spark, tables_dir, out_dir=None) -> DataFrame:
    """Serialise payment records as JSON messages, write them, and read them back."""
    msgs = payment_messages_from_records(tables.payment_records(spark, tables_dir))
    path = _out(spark, out_dir, "published")
    write_messages(msgs, path)
    return spark.read.schema(msgs.schema).parquet(path)


# --- messages -----------------------------------------------------------------------

def decode_messages_job(spark, tables_dir) -> DataFrame:
    return decode_messages(_messages(spark, tables_dir))


def validate_payments_job(spark, tables_dir) -> DataFrame:
    return validate_payments(_messages(spark, tables_dir))


def route_failures_job(spark, tables_dir, out_dir=None) -> DataFrame:
    """Write valid payments for scoring and failures to the dead letters; return the failures."""
    base = _out(spark, out_dir, "routed")
    payments, failures = route_failures(_messages(spark, tables_dir))
    payments.write.mode("append").parquet(f"{base}/payments")
    write_dead_letters(failures, f"{base}/dead_letters")
    return read_dead_letters(spark, f"{base}/dead_letters").select("seq", "value", "error")


def write_dead_letters_job(spark, tables_dir, out_dir=None) -> DataFrame:
    """Invalid messages and valid ones without a usable score, written to the dead-letter folder."""
    classified = pipeline.classify_for_scoring(_messages(spark, tables_dir),
                                               tables.model_scores(spark, tables_dir))
    path = _out(spark, out_dir, "dead_letters")
    write_dead_letters(classified.filter(F.col("outcome") == "invalid"), path)
    return read_dead_letters(spark, path)


def ingest_and_quarantine_job(spark, tables_dir, out_dir=None) -> DataFrame:
    base = _out(spark, out_dir, "ingest")
    return pipeline.ingest_and_quarantine(_messages(spark, tables_dir),
                                          f"{base}/payments", f"{base}/quarantine")


def duplicate_delivery_report_job(spark, tables_dir) -> DataFrame:
    return intake.duplicate_delivery_report(_messages(spark, tables_dir))


def late_arrival_report_job(spark, tables_dir) -> DataFrame:
    return intake.late_arrival_report(tables.payment_messages(spark, tables_dir))


def dead_letter_summary_job(spark, tables_dir) -> DataFrame:
    return intake.dead_letter_summary(_messages(spark, tables_dir),
                                      tables.model_scores(spark, tables_dir))


def intake_reconciliation_job(spark, tables_dir) -> DataFrame:
    return pipeline.intake_reconciliation(_messages(spark, tables_dir),
                                          tables.model_scores(spark, tables_dir),
                                          tables.decisions(spark, tables_dir))


def score_message_backlog_job(spark, tables_dir, table_path=None, dead_letter_path=None,
                              shard_seconds=DEFAULT_SHARD_SECONDS) -> DataFrame:
    """Score all stored messages into a decision table over the stored decisions."""
    table = DecisionTable(spark, _out(spark, table_path, "decisions"), baseline=tables.decisions(spark, tables_dir))
    res = pipeline.score_message_backlog(_messages(spark, tables_dir),
                                         tables.model_scores(spark, tables_dir), table,
                                         _out(spark, dead_letter_path, "dead_letters"),
                                         shard_seconds=shard_seconds)
    return res.new_decisions


def redrive_dead_letters_job(spark, tables_dir, model_version, table_path=None, out_dir=None) -> DataFrame:
    """Decide dead-lettered payments with another model version's scores; return the new decisions."""
    base = _out(spark, out_dir, "redrive")
    table = DecisionTable(spark, _out(spark, table_path, "decisions"), baseline=tables.decisions(spark, tables_dir))
    dead = write_dead_letters_job(spark, tables_dir, f"{base}/dead_letters")
    return pipeline.redrive_dead_letters(dead, tables.model_scores(spark, tables_dir), table,
                                         f"{base}/still_failing", model_version).new_decisions


def producer_error_report_job(spark, tables_dir) -> DataFrame:
    return intake.producer_error_report(_messages(spark, tables_dir), tables.message_producers(spark, tables_dir))


def velocity_incidents_job(spark, tables_dir) -> DataFrame:
    """Velocity alerts of the message backlog, one row per customer burst."""
    kept = bursts.kept_payments(_messages(spark, tables_dir))
    return bursts.velocity_incidents(kept.filter(velocity_hit(F.col("recent_count"))))


def velocity_evasion_job(spark, tables_dir) -> DataFrame:
    """Payments of the message backlog that escape the velocity rule by spelling the customer id differently."""
    return bursts.velocity_evasion(bursts.kept_payments(_messages(spark, tables_dir)))


# --- decision table -----------------------------------------------------------------

def read_scored_job(spark, tables_dir) -> DataFrame:
    """The decision table with its declared schema; stops when it is missing."""
    from paysentry.session import table_path

    return read_scored(spark, table_path(tables_dir, "decisions"))


def write_scored_job(spark, tables_dir, out_dir=None) -> DataFrame:
    """Append the stored decisions to a new date-partitioned table and read it back."""
    path = _out(spark, out_dir, "scored")
    write_scored(tables.decisions(spark, tables_dir), path)
    if not path_exists(spark, path):
        return spark.createDataFrame([], DECISION_SCHEMA).withColumn("created_date", F.lit(None).cast("date"))
    from paysentry.sources.decision_table import STORED_SCHEMA

    return spark.read.schema(STORED_SCHEMA).parquet(path)


def lookup_customer_window_job(spark, tables_dir, customer_id, start, end, table_path=None) -> DataFrame:
    """One customer's decisions between two times, from a decision table arranged for such lookups.

    Without ``table_path`` the stored decisions are arranged in a new table first.
    """
    if table_path is None:
        table_path = _out(spark, None, "arranged")
        if write_scored(tables.decisions(spark, tables_dir), table_path) == 0:
            return spark.createDataFrame([], DECISION_SCHEMA)
        arrange_table(spark, table_path, least_files=1)
    return lookup_customer_window(spark, table_path, customer_id, start, end)


def _decisions(spark, tables_dir):
    return tables.decisions(spark, tables_dir)


def recent_activity_job(spark, tables_dir, as_of=None, minutes=5):
    return monitoring.recent_activity(_decisions(spark, tables_dir), as_of, minutes)


def status_totals_job(spark, tables_dir):
    return monitoring.status_totals(_decisions(spark, tables_dir))


def throughput_job(spark, tables_dir, as_of=None):
    return monitoring.throughput(_decisions(spark, tables_dir), as_of)


def system_health_job(spark, tables_dir, as_of=None):
    return monitoring.system_health(_decisions(spark, tables_dir), as_of)


def reason_breakdown_job(spark, tables_dir):
    return monitoring.reason_breakdown(_decisions(spark, tables_dir))


def latency_metrics_job(spark, tables_dir):
    return monitoring.latency_metrics(_decisions(spark, tables_dir))


def latency_percentiles_job(spark, tables_dir):
    return monitoring.latency_percentiles(_decisions(spark, tables_dir))


def score_quantiles_by_status_job(spark, tables_dir):
    return monitoring.score_quantiles_by_status(_decisions(spark, tables_dir))


def approx_active_customers_job(spark, tables_dir):
    return monitoring.approx_active_customers(_decisions(spark, tables_dir))


def velocity_suspects_job(spark, tables_dir, as_of=None, minutes=1, min_count=8):
    return monitoring.velocity_suspects(_decisions(spark, tables_dir), as_of, minutes, min_count)


def customer_lifetime_job(spark, tables_dir, customer_id="CUST_1"):
    return monitoring.customer_lifetime(_decisions(spark, tables_dir), customer_id)


def recent_high_risk_job(spark, tables_dir, as_of=None, minutes=5):
    return monitoring.recent_high_risk(_decisions(spark, tables_dir), as_of, minutes)


def top_risk_customers_job(spark, tables_dir):
    return monitoring.top_risk_customers(_decisions(spark, tables_dir))


def full_dataset_job(spark, tables_dir, status="ALL", limit=0):
    return monitoring.full_dataset(_decisions(spark, tables_dir), status, limit)


def fraud_rate_job(spark, tables_dir):
    return monitoring.fraud_rate(_decisions(spark, tables_dir))


def fraud_spike_alerts_job(spark, tables_dir, factor=2.0, lookback_minutes=60):
    return monitoring.fraud_spike_alerts(_decisions(spark, tables_dir), factor, lookback_minutes)


def customer_history_job(spark, tables_dir, customer_id="CUST_1"):
    return monitoring.customer_history(_decisions(spark, tables_dir), customer_id)


def daily_status_summary_job(spark, tables_dir):
    return monitoring.daily_status_summary(_decisions(spark, tables_dir))


def scoring_audit_events_job(spark, tables_dir):
    return monitoring.scoring_audit_events(_decisions(spark, tables_dir))


def velocity_audit_job(spark, tables_dir, shard_seconds=DEFAULT_SHARD_SECONDS):
    return monitoring.velocity_audit(_decisions(spark, tables_dir), shard_seconds=shard_seconds)


def customer_velocity_profile_job(spark, tables_dir, shard_seconds=DEFAULT_SHARD_SECONDS):
    return tuning.customer_velocity_profile(_decisions(spark, tables_dir), shard_seconds=shard_seconds)


def threshold_what_if_job(spark, tables_dir, decline_threshold=0.8, review_threshold=0.6):
    return tuning.threshold_what_if(_decisions(spark, tables_dir), decline_threshold, review_threshold)


def customer_risk_timeline_job(spark, tables_dir, last_n=20):
    return tuning.customer_risk_timeline(_decisions(spark, tables_dir), last_n=last_n)


def model_version_drift_job(spark, tables_dir):
    return tuning.model_version_drift(tables.model_scores(spark, tables_dir))


def dashboard_refresh_job(spark, tables_dir, as_of=None, minutes=5):
    """One monitoring refresh as (panel, item, value) rows.

    Panels: status totals, throughput, reason breakdown, latency, velocity
    suspects, recent high-risk decisions and top customers.  Each panel reads
    only the columns it needs and the time panels prune by created_at.
    """
    d = _decisions(spark, tables_dir)
    panels = [
        monitoring.status_totals(d).select(F.lit("status_totals").alias("panel"), F.col("status").alias("item"),
                                           F.col("total").cast("double").alias("value")),
        monitoring.throughput(d, as_of).select(F.lit("throughput").alias("panel"), F.lit("tx_last_min").alias("item"),
                                               F.col("tx_last_min").cast("double").alias("value")),
        monitoring.reason_breakdown(d).select(F.lit("reason_breakdown").alias("panel"),
                                              F.coalesce(F.col("reason"), F.lit("(none)")).alias("item"),
                                              F.col("total").cast("double").alias("value")),
        monitoring.latency_metrics(d).select(F.lit("latency").alias("panel"),
                                             F.explode(F.create_map(F.lit("avg_latency_ms"), F.col("avg_latency_ms"),
                                                                    F.lit("max_latency_ms"), F.col("max_latency_ms")))
                                             .alias("item", "value")),
        monitoring.velocity_suspects(d, as_of, 1).select(F.lit("velocity_suspects").alias("panel"),
                                                         F.col("customer_id").alias("item"),
                                                         F.col("tx_count").cast("double").alias("value")),
        monitoring.recent_high_risk(d, as_of, minutes).select(F.lit("recent_high_risk").alias("panel"), F.col("transaction_id").alias("item"),
                F.col("score").alias("value")),
        monitoring.top_risk_customers(d).select(F.lit("top_risk_customers").alias("panel"),
                                                F.col("customer_id").alias("item"),
                                                F.col("fraud_tx").cast("double").alias("value")),
    ]
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    return out


def customer_investigation_job(spark, tables_dir, customer_id="CUST_1", out_dir=None):
    """One customer's full history with lifetime totals on every row, exported as CSV.

    The totals are a one-row aggregate joined back on customer_id (broadcast:
    exactly one row); the history is sorted newest first in parallel.
    """
    d = _decisions(spark, tables_dir)
    history = monitoring.customer_history(d, customer_id)
    totals = (d.filter(F.col("customer_id") == F.lit(customer_id)).groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("total_tx"),
                   F.sum(F.when(F.col("status") == "DECLINED", 1).otherwise(0)).cast("long").alias("fraud_tx"),
                   F.avg("score").alias("avg_score")))
    report = (history.join(F.broadcast(totals), "customer_id", "left")
              .select(*DECISION_COLUMNS, "total_tx", "fraud_tx", "avg_score")
              .orderBy(F.desc("created_at"), F.asc("transaction_id")))
    return _export(spark, report, out_dir, "customer_investigation.csv")


# --- exports ------------------------------------------------------------------------

def _export(spark, df: DataFrame, out_dir, filename: str) -> DataFrame:
    folder = _out(spark, out_dir, "exports")
    path = export_csv(df, folder, filename)
    if path is None:
        return df
    return read_csv_export(spark, path, df.schema)


def export_csv_job(spark, tables_dir, out_dir=None):
    """Export the decision table as one CSV file and read it back."""
    return _export(spark, _decisions(spark, tables_dir).select(*DECISION_COLUMNS), out_dir, "decisions.csv")


def export_customer_history_job(spark, tables_dir, customer_id="CUST_1", out_dir=None):
    return _export(spark, monitoring.customer_history(_decisions(spark, tables_dir), customer_id), out_dir,
                   "customer_history.csv")


def export_reason_breakdown_job(spark, tables_dir, out_dir=None):
    return _export(spark, monitoring.reason_breakdown(_decisions(spark, tables_dir)), out_dir,
                   "fraud_source_breakdown.csv")


def export_top_risk_customers_job(spark, tables_dir, out_dir=None):
    return _export(spark, monitoring.top_risk_customers(_decisions(spark, tables_dir)), out_dir,
                   "top_risk_customers.csv")


def export_high_risk_transactions_job(spark, tables_dir, as_of=None, minutes=5, out_dir=None):
    return _export(spark, monitoring.recent_high_risk(_decisions(spark, tables_dir), as_of, minutes), out_dir,
                   "high_risk_transactions.csv")


def export_velocity_alerts_job(spark, tables_dir, as_of=None, minutes=1, min_count=8, out_dir=None):
    return _export(spark, monitoring.velocity_suspects(_decisions(spark, tables_dir), as_of, minutes, min_count),
                   out_dir, "velocity_alerts.csv")


def export_full_dataset_job(spark, tables_dir, status="ALL", limit=10000, out_dir=None):
    return _export(spark, monitoring.full_dataset(_decisions(spark, tables_dir), status, limit), out_dir,
                   "full_scored_transactions.csv")


# --- model --------------------------------------------------------------------------

def _usable(spark, tables_dir):
    return ML.usable_examples(tables.labelled_payments(spark, tables_dir))


def trained_model(spark, tables_dir, seed=ML.DEFAULT_SEED):
    """A forest trained on the training side of the labelled payments as they are now."""
    split = ML.train_test_split(_usable(spark, tables_dir), seed)
    return ML.train_fraud_model(split.filter(~F.col("is_test")), seed)


def _scored_test(spark, tables_dir, model, seed=ML.DEFAULT_SEED):
    split = ML.train_test_split(_usable(spark, tables_dir), seed)
    test = split.filter(F.col("is_test"))
    return ML.predict_fraud_score(model, test).select("example_id", "label", "ml_score")


def threshold_outcomes_job(spark, tables_dir):
    """Fraud caught and genuine payments stopped at each score threshold, measured on the held-out examples."""
    scored = _scored_test(spark, tables_dir, trained_model(spark, tables_dir))
    return tuning.threshold_outcomes(scored.join(tables.labelled_payments(spark, tables_dir).select("example_id", "amount"), "example_id"))


def model_switch_preview_job(spark, tables_dir, model_version, other_version, changes_path=None):
    """Payments by their status under two model versions; ``changes_path`` gets each one whose status would change."""
    kept = bursts.kept_payments(tables.payment_messages(spark, tables_dir))
    changes = tuning.model_switch_changes(kept, tables.model_scores(spark, tables_dir), model_version, other_version)
    if changes_path:
        changes.filter(~F.col("status").eqNullSafe(F.col("other_status"))).write.parquet(changes_path)
    return tuning.model_switch_preview(changes)


def label_by_rule_job(spark, tables_dir):
    return ML.label_by_rule(tables.labelled_payments(spark, tables_dir)).select("example_id", "rule_label")


def train_test_split_job(spark, tables_dir, seed=ML.DEFAULT_SEED):
    return ML.train_test_split(_usable(spark, tables_dir), seed).select("example_id", "is_test")


def standardize_features_job(spark, tables_dir):
    usable = _usable(spark, tables_dir)
    params = ML.fit_standardizer(usable)
    return ML.standardize(usable, params).select("example_id", "z_1", "z_2", "z_3")


def train_fraud_model_job(spark, tables_dir, seed=ML.DEFAULT_SEED):
    return _scored_test(spark, tables_dir, trained_model(spark, tables_dir, seed), seed)


def evaluate_fraud_model_job(spark, tables_dir, seed=ML.DEFAULT_SEED):
    return ML.evaluate(_scored_test(spark, tables_dir, trained_model(spark, tables_dir, seed), seed))


def _records_with_features(spark, tables_dir):
    return tables.payment_records(spark, tables_dir).filter(ML.features_finite())


def predict_fraud_score_job(spark, tables_dir):
    model = trained_model(spark, tables_dir)
    return ML.predict_fraud_score(model, _records_with_features(spark, tables_dir)).select(
        "transaction_id", "ml_score", "prediction")


def load_or_train_model(spark, tables_dir, model_path):
    """Load the artifact at ``model_path``; train and save it first when it is missing."""
    if not ML.has_model(spark, model_path):
        ML.save_model(trained_model(spark, tables_dir), model_path)
    return ML.load_model(model_path)


def load_or_train_model_job(spark, tables_dir, model_path=None):
    path = model_path or f"{new_output_dir(spark, 'model')}/fraud_forest"
    model = load_or_train_model(spark, tables_dir, path)
    return ML.predict_fraud_score(model, _records_with_features(spark, tables_dir)).select(
        "transaction_id", "ml_score", "prediction")


def train_and_save_model_job(spark, tables_dir, model_path=None):
    """Train (or reuse) the saved forest and score the held-out examples with the saved artifact."""
    path = model_path or f"{new_output_dir(spark, 'model')}/fraud_forest"
    model = load_or_train_model(spark, tables_dir, path)
    return _scored_test(spark, tables_dir, model)


def retrain_and_promote_model_job(spark, tables_dir, cutoff, model_path=None, seed=ML.DEFAULT_SEED):
    """Retrain on all labels and put the new model into use at ``model_path`` unless the older one is better."""
    path = model_path or f"{new_output_dir(spark, 'model')}/fraud_forest"
    return ML.retrain_and_promote(tables.labelled_payments(spark, tables_dir), cutoff, path, seed)


def feature_drift_job(spark, tables_dir):
    """Distance per day and feature between incoming payments and the training examples."""
    return drift.feature_drift(_messages(spark, tables_dir), _usable(spark, tables_dir))


def score_records_with_model_job(spark, tables_dir, model_path=None, shard_seconds=DEFAULT_SHARD_SECONDS):
    """Full decisions for payment records with the forest's score in place of logged scores."""
    model = (load_or_train_model(spark, tables_dir, model_path) if model_path
             else trained_model(spark, tables_dir))
    records = tables.payment_records(spark, tables_dir)
    kept = first_records(records).filter(is_scorable_record(DEFAULT_RULES))
    scored = ML.predict_fraud_score(model, kept).drop("prediction")
    counted = velocity_count(scored, shard_seconds=shard_seconds)
    decided = decide(counted)
    return decision_rows(decided).drop("processed_at")
