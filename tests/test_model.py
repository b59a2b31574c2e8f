"""Fraud model: seeded split, accuracy floor, one artifact that scores identically after reload."""

from __future__ import annotations
from paysentry.plans import jobs


def test_trained_forest_is_accurate_and_reloads_identically(spark, small_dir, scratch):
    scored = jobs.train_fraud_model_job(spark, small_dir)
    rows = scored.collect()
    assert rows and all(0.0 <= r["ml_score"] <= 1.0 for r in rows)
    ev = jobs.evaluate_fraud_model_job(spark, small_dir).first()
    assert ev["accuracy"] >= 0.9 and ev["auc"] >= 0.9
    path = f"{scratch}/model"
    first = {r["transaction_id"]: r["ml_score"] for r in jobs.load_or_train_model_job(spark, small_dir, path).collect()}
    second = {r["transaction_id"]: r["ml_score"] for r in jobs.load_or_train_model_job(spark, small_dir, path).collect()}
    assert first == second
