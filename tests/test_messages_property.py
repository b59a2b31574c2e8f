"""Property test: Spark's message validation agrees with the strict reference on generated bodies."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paysentry.operators.ingest import inspect_messages
from paysentry.schemas import MESSAGE_SCHEMA
from tests.test_messages import reference_outcome

FIELDS = ["transaction_id", "customer_id", "amount", "feature_1", "feature_2", "feature_3"]

# Generated values for the test, covering every JSON type and numbers written as text.
values = st.one_of(
    st.none(), st.booleans(), st.integers(-10**20, 10**20),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=8), st.text(min_size=99, max_size=102),
    st.sampled_from(["12.5", "-0", "1e3", "1.5d", "abc", "NaN", " 7", "0.10", "00", "1E+2"]),
    st.lists(st.integers(), max_size=2), st.dictionaries(st.text(max_size=3), st.integers(), max_size=2),
)

documents = st.one_of(
    st.fixed_dictionaries({}, optional={f: values for f in FIELDS}),
    st.fixed_dictionaries({f: values for f in FIELDS}, optional={"currency": st.text(max_size=5)}),
    st.sampled_from([{}, [], None, 0, 0.0, "", False, [1], 1, "x", True]),
)


def _body(doc, junk: str, indent: bool) -> bytes:
    text = json.dumps(doc, indent=2 if indent else None, ensure_ascii=False)
    return (text + junk).encode("utf-8")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.tuples(documents, st.sampled_from(["", " ", "\n", " x", "}", ",1"]), st.booleans()),
                min_size=1, max_size=60))
def test_generated_bodies_match_reference(spark, cases):
    rows = [(i, 0, i, dt.datetime(2026, 3, 2), _body(doc, junk, indent)) for i, (doc, junk, indent) in enumerate(cases)]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    got = {r["seq"]: r for r in inspect_messages(df).collect()}
    for i, (_doc, _junk, _indent) in enumerate(cases):
        outcome, fields = reference_outcome(rows[i][4])
        assert got[i]["outcome"] == outcome, rows[i][4]
        if fields:
            for k, v in fields.items():
                assert got[i][k] == v, (rows[i][4], k)
