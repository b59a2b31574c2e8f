"""Decoding and validation of raw payment messages.

Hand-made bodies cover each rule; a strict reference written with Python's
json module checks every message of the sample tables.
"""

from __future__ import annotations

import json
import math
import re

import pytest
from pyspark.sql import functions as F

from paysentry.operators.ingest import decode_messages, inspect_messages, route_failures, validate_payments
from paysentry.schemas import MESSAGE_SCHEMA
from paysentry.sources import tables

NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
GOOD = {"transaction_id": "t-1", "customer_id": "CUST_1", "amount": 12.5,
        "feature_1": 0.3, "feature_2": 0.2, "feature_3": 0.4}


def _no_constants(name):
    raise ValueError(name)


def reference_outcome(value: bytes | None):
    """Strict reading of one body: ('skipped'|'invalid'|'valid', fields)."""
    if value is None or len(value) == 0:
        return "invalid", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid", None
    try:
        doc = json.loads(text, parse_constant=_no_constants)
    except ValueError:
        return "invalid", None
    if doc in ({}, [], None, "", False) or (type(doc) in (int, float) and doc == 0):
        return "skipped", None
    if not isinstance(doc, dict):
        return "invalid", None
    out = {}
    for k in ("transaction_id", "customer_id"):
        v = doc.get(k)
        if not isinstance(v, str) or len(v) > 100:
            return "invalid", None
        out[k] = v
    for k in ("amount", "feature_1", "feature_2", "feature_3"):
        v = doc.get(k)
        if isinstance(v, bool):
            v = 1.0 if v else 0.0
        elif isinstance(v, (int, float)):
            v = float(v)
        elif isinstance(v, str) and NUMBER.fullmatch(v):
            v = float(v)
        else:
            return "invalid", None
        if not math.isfinite(v):
            return "invalid", None
        out[k] = v
    return "valid", out


# Made-up message bodies for the test, each exercising one rule.
CASES = [
    (json.dumps(GOOD).encode(), "valid"),
    (json.dumps({**GOOD, "currency": "EUR", "note": "x, y"}).encode(), "valid"),
    (json.dumps({**GOOD, "amount": 12}).encode(), "valid"),
    (json.dumps({**GOOD, "amount": "12.5"}).encode(), "valid"),
    (json.dumps({**GOOD, "amount": True}).encode(), "valid"),
    (json.dumps({**GOOD, "amount": -3.0}).encode(), "valid"),
    (json.dumps(GOOD, indent=2).encode(), "valid"),
    (b'  ' + json.dumps(GOOD).encode() + b'\n', "valid"),
    (json.dumps({**GOOD, "customer_id": " CUST_1 "}).encode(), "valid"),
    (b'{"transaction_id": "t", "customer_id": "c", "amount": 1, "feature_1": 0.1, "feature_2": 0.2, '
     b'"feature_3": 0.3, "amount": 2}', "valid"),
    (json.dumps({**GOOD, "amount": None}).encode(), "invalid"),
    (json.dumps({k: v for k, v in GOOD.items() if k != "feature_2"}).encode(), "invalid"),
    (json.dumps({**GOOD, "customer_id": 7}).encode(), "invalid"),
    (json.dumps({**GOOD, "amount": "abc"}).encode(), "invalid"),
    (json.dumps({**GOOD, "amount": "1.5d"}).encode(), "invalid"),
    (json.dumps({**GOOD, "amount": "NaN"}).encode(), "invalid"),
    (json.dumps({**GOOD, "amount": [1]}).encode(), "invalid"),
    (json.dumps({**GOOD, "transaction_id": "x" * 101}).encode(), "invalid"),
    (json.dumps({**GOOD, "transaction_id": "x" * 100}).encode(), "valid"),
    (b'{"transaction_id": "t", "customer_id": "c", "amount": NaN, "feature_1": 0.1, "feature_2": 0.2, '
     b'"feature_3": 0.3}', "invalid"),
    (b'{"transaction_id": "t", "customer_id": "c", "amount": 1e400, "feature_1": 0.1, "feature_2": 0.2, '
     b'"feature_3": 0.3}', "invalid"),
    (json.dumps(GOOD).encode() + b" trailing", "invalid"),
    (b"[1]", "invalid"),
    (b"{bad", "invalid"),
    (b"\xff\xfe{}", "invalid"),
    (b"", "invalid"),
    (None, "invalid"),
    (b"1]x", "invalid"),
    (b"{}", "skipped"), (b"[]", "skipped"), (b"null", "skipped"), (b"0", "skipped"),
    (b"0.0", "skipped"), (b'""', "skipped"), (b"false", "skipped"), (b" { } ", "skipped"),
    (b"1", "invalid"), (b'"x"', "invalid"), (b"true", "invalid"),
]


@pytest.fixture(scope="module")
def hand_made(spark):
    import datetime as dt

    rows = [(i, 0, i, dt.datetime(2026, 3, 2, 0, 0, i % 60), v) for i, (v, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_hand_made_outcomes(hand_made):
    got = {r["seq"]: r["outcome"] for r in inspect_messages(hand_made).select("seq", "outcome").collect()}
    for i, (value, expected) in enumerate(CASES):
        assert got[i] == expected, (value, got[i], expected)
        assert reference_outcome(value)[0] == expected, value


def test_repeated_key_keeps_last_value(hand_made):
    row = [r for r in validate_payments(hand_made).collect() if r["seq"] == 9][0]
    assert row["is_valid"] and row["amount"] == 2.0


def test_boolean_and_text_numbers_are_coerced(hand_made):
    rows = {r["seq"]: r for r in validate_payments(hand_made).collect()}
    assert rows[3]["amount"] == 12.5 and rows[4]["amount"] == 1.0
    assert rows[8]["customer_id"] == " CUST_1 "


def test_route_failures_loses_nothing(hand_made):
    payments, failures = route_failures(hand_made)
    skipped = sum(1 for _, e in CASES if e == "skipped")
    assert payments.count() + failures.count() + skipped == len(CASES)
    assert failures.filter(F.col("error").isNull() | (F.length("error") == 0)).count() == 0
    assert payments.join(failures, "seq").count() == 0


def test_decode_keeps_undecodable_aside(hand_made):
    rows = {r["seq"]: r for r in decode_messages(hand_made).collect()}
    assert 28 not in rows and 29 not in rows
    assert rows[21]["doc"] is None and rows[21]["decode_error"]
    assert rows[26]["doc"] is None and rows[26]["decode_error"]
    assert rows[0]["doc"] is not None and rows[0]["decode_error"] is None
    assert rows[13]["doc"] is not None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sample_messages_match_strict_reference(spark, scale):
    from tests.conftest import data_dir

    msgs = tables.payment_messages(spark, data_dir(scale))
    got = {r["seq"]: r for r in inspect_messages(msgs).select("seq", "value", "outcome", "transaction_id",
                                                               "customer_id", "amount", "feature_1",
                                                               "feature_2", "feature_3").collect()}
    assert got
    for seq, r in got.items():
        outcome, fields = reference_outcome(r["value"])
        assert r["outcome"] == outcome, (seq, r["value"][:200] if r["value"] else None)
        if fields:
            for k, v in fields.items():
                assert r[k] == v, (seq, k, r[k], v)
