"""How many whole texts go to a Python worker at once."""

from __future__ import annotations

import corpus_pipeline
from paysentry.llm.common import TEXTS_AT_ONCE

NAME = "spark.sql.execution.arrow.maxRecordsPerBatch"


def test_stages_send_few_texts_at_once(spark, scratch, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", scratch)  # no text is encoded here
    docs = spark.createDataFrame([(1, "one made-up text for the test")], "doc_id long, text string")
    before = spark.conf.get(NAME)
    try:
        for given, want in (("10000", TEXTS_AT_ONCE), ("0", TEXTS_AT_ONCE), ("100", 100)):
            spark.conf.set(NAME, given)
            corpus_pipeline.encode(spark, docs, "")
            assert int(spark.conf.get(NAME)) == want
    finally:
        spark.conf.set(NAME, before)
