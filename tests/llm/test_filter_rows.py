"""Filters judge rows by their own text: shared, repeated and missing ids, and label tables with more columns. All texts are made up for the test."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from paysentry.llm import quality, toxicity

WORDS = [f"word{k}" for k in range(40)]


def _tables(spark, bad_word, label):
    rng = np.random.default_rng(2)

    def text(*extra):
        return " ".join(rng.permutation([*rng.choice(WORDS, 20), *extra]))

    bad, good = text(*[bad_word] * 8), text()
    rows = [(k, text(*[bad_word] * 8) if k % 4 == 0 else text()) for k in range(400)]
    odd = [(900, bad), (900, good), (901, bad), (901, bad), (902, good), (902, good), (None, bad), (None, good), (903, None), (903, "")]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string").withColumn("_dropped_id", F.lit(1))
    good_label = int(label == "quality")
    marks = spark.createDataFrame([(7, k, good_label if k % 4 else 1 - good_label) for k in range(0, 400, 3)],
                                  f"batch long, doc_id long, {label} int")
    want = [(k, None) for k in range(400) if k % 4] + [(900, good), (902, good), (902, good), (None, good), (903, None), (903, "")]
    return table, marks, want


def _same(kept, table, want):
    assert kept.columns == table.columns
    rows = [(r["doc_id"], r["text"] if r["doc_id"] is None or r["doc_id"] >= 900 else None) for r in kept.collect()]
    assert sorted(rows, key=str) == sorted(want, key=str)


def test_toxic_rows_go_by_their_own_text(spark):
    table, labels, want = _tables(spark, "nastyword", "toxic")
    _same(toxicity.remove_toxic(table, labels), table, want)


def test_poor_rows_go_by_their_own_text(spark):
    table, labels, want = _tables(spark, "SPAM!!", "quality")
    _same(quality.keep_good(table, labels), table, want)
