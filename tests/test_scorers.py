"""Pluggable scorers: column expressions, any object with predict_proba, the trained pipeline."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from paysentry.operators.scoring import column_scorer, decide, python_model_scorer


def _features(spark):
    return spark.createDataFrame([("t1", 0.1, 0.2, 0.3), ("t2", 0.9, 0.8, 0.7)],
                                 "transaction_id string, feature_1 double, feature_2 double, feature_3 double")


def test_python_model_sees_transformed_features(spark):
    """Made-up model: the fraud probability is the mean of the features, halved by the transform."""
    class Halver:
        def transform(self, x):
            return np.asarray(x) / 2

    class MeanModel:
        def predict_proba(self, x):
            fraud = np.asarray(x).mean(axis=1)
            return np.column_stack([1 - fraud, fraud])

    rows = spark.createDataFrame([("low", 0.25, 0.5, 0.75), ("high", 1.5, 1.75, 2.0)],
                                 "transaction_id string, feature_1 double, feature_2 double, feature_3 double")
    decided = decide(python_model_scorer(MeanModel(), Halver())(rows).withColumn("recent_count", F.lit(0)))
    got = {r["transaction_id"]: (r["ml_score"], r["prediction"], r["status"]) for r in decided.collect()}
    assert got == {"low": (0.25, 0, "APPROVED"), "high": (0.875, 1, "DECLINED")}


def test_swapping_the_scorer_changes_only_the_score(spark):
    df = _features(spark)
    a = column_scorer()(df)
    b = column_scorer(scorer=lambda x1, x2, x3: F.lit(0.5))(df)
    assert a.drop("ml_score").collect() == b.drop("ml_score").collect()
    assert {r["ml_score"] for r in b.collect()} == {0.5}
    swapped = column_scorer(transform=lambda x1, x2, x3: (x3, x2, x1))(df).collect()
    assert swapped[0]["ml_score"] != a.collect()[0]["ml_score"]
