"""Decoding, validation and routing of raw payment messages.

Each message ends in exactly one of three outcomes:

* ``valid``   - a JSON object whose six payment fields have the right types;
* ``skipped`` - a falsy document ({}, [], null, 0, "", false), dropped without output;
* ``invalid`` - anything else, routed to the dead-letter output with an error text.

All checks are built-in column expressions, so they run inside whole-stage
code generation, need no shuffle and work unchanged on a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.config import DEFAULT_RULES, DecisionRules
from paysentry.functions import messages as M
from paysentry.schemas import ID_FIELDS, PAYMENT_FIELDS

VALID = "valid"
SKIPPED = "skipped"
INVALID = "invalid"


def inspect_messages(messages: DataFrame, rules: DecisionRules = DEFAULT_RULES,
                     keep_skipped: bool = True) -> DataFrame:
    """Add ``doc``, ``outcome``, ``error`` and the six typed payment fields.

    The typed fields are null unless the message is valid.  ``doc`` is the
    decoded text when it holds exactly one JSON value.  With
    ``keep_skipped=False`` falsy documents are dropped before any field is read.
    """
    value = F.col("value")
    df = messages.withColumn("_text", M.utf8_text(value))
    df = df.withColumn("_doc_ok", M.is_single_json_value(F.col("_text")))
    df = df.withColumn("_falsy", F.col("_doc_ok") & M.is_falsy_document(F.col("_text")))
    if not keep_skipped:
        df = df.filter(~F.col("_falsy"))
    df = df.withColumn("_object", F.col("_doc_ok") & ~F.col("_falsy") & M.is_json_object(F.col("_text")))
    # The one-element explode is a barrier for predicate pushdown: a later
    # filter on the outcome is evaluated above it instead of copying the JSON
    # parse into every field reference below it.
    df = df.withColumn("_fields", F.explode(F.array(F.when(F.col("_object"), M.payment_variants(F.col("_text"))))))
    # Each field's JSON type and coerced value are computed once, in their own
    # projections, and reused by the checks and the typed output.
    f = F.col("_fields")
    df = df.select("*", *[M.json_type(f.getField(n)).alias(f"_ty_{n}") for n in PAYMENT_FIELDS])
    df = df.select("*", *[(M.coerce_id(f.getField(n), F.col(f"_ty_{n}")) if n in ID_FIELDS
                           else M.coerce_number(f.getField(n), F.col(f"_ty_{n}"))).alias(f"_v_{n}")
                          for n in PAYMENT_FIELDS])
    problems = [M.field_problem(n, f.getField(n).isNotNull(), F.col(f"_ty_{n}"), F.col(f"_v_{n}"),
                                rules.max_id_length) for n in PAYMENT_FIELDS]
    df = df.withColumn("_problems", F.when(F.col("_object"),
                                           F.filter(F.array(*problems), lambda p: p.isNotNull())))
    error = (F.when(value.isNull(), F.lit("null message value"))
             .when(F.length(value) == 0, F.lit("empty message value"))
             .when(F.col("_text").isNull(), F.lit("message value is not valid UTF-8"))
             .when(~F.col("_doc_ok"), F.lit("message value is not a single JSON value"))
             .when(F.col("_falsy"), F.lit(None).cast("string"))
             .when(~F.col("_object"), F.lit("JSON document is not an object"))
             .when(F.size("_problems") > 0, F.array_join("_problems", "; ")))
    outcome = (F.when(error.isNotNull(), F.lit(INVALID))
               .when(F.col("_falsy"), F.lit(SKIPPED))
               .otherwise(F.lit(VALID)))
    df = df.withColumn("error", error).withColumn("outcome", outcome)
    valid = F.col("outcome") == VALID
    typed = [F.when(valid, F.col(f"_v_{n}")).alias(n) for n in PAYMENT_FIELDS]
    doc = F.when(F.col("_doc_ok"), F.col("_text")).alias("doc")
    keep = [c for c in messages.columns]
    out = df.select(*keep, doc, "outcome", "error", *typed)
    # A second one-element explode: filters on the outcome stay above it and
    # do not repeat the field checks.
    return out.select(F.explode(F.array(F.struct(*out.columns))).alias("_r")).select("_r.*")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode message bodies as UTF-8 JSON, dropping falsy documents.

    One row per message that is not a falsy document: ``doc`` holds the text of
    a well-formed document; ``decode_error`` says why the body could not be
    decoded (bad UTF-8, not exactly one JSON value, null or empty body).
    """
    value = F.col("value")
    text = M.utf8_text(value)
    df = messages.select("seq", "event_time", value.alias("_value"), text.alias("_text"))
    df = df.withColumn("_doc_ok", M.is_single_json_value(F.col("_text")))
    df = df.filter(~(F.col("_doc_ok") & M.is_falsy_document(F.col("_text"))))
    decode_error = (F.when(F.col("_doc_ok"), F.lit(None).cast("string"))
                    .when(F.col("_value").isNull(), F.lit("null message value"))
                    .when(F.length("_value") == 0, F.lit("empty message value"))
                    .when(F.col("_text").isNull(), F.lit("message value is not valid UTF-8"))
                    .otherwise(F.lit("message value is not a single JSON value")))
    return df.select("seq", "event_time",
                     F.when(F.col("_doc_ok"), F.col("_text")).alias("doc"),
                     decode_error.alias("decode_error"))


def validate_payments(messages: DataFrame, rules: DecisionRules = DEFAULT_RULES) -> DataFrame:
    """Check messages against the payment schema; one row per message not skipped.

    The six fields are typed (ids exactly as written, numbers coerced to
    double) and null unless ``is_valid``.
    """
    df = inspect_messages(messages, rules, keep_skipped=False)
    return df.select("seq", "event_time", *PAYMENT_FIELDS, (F.col("outcome") == VALID).alias("is_valid"))


def valid_payments(inspected: DataFrame) -> DataFrame:
    """The valid payments of an inspected message frame, with their envelope."""
    return inspected.filter(F.col("outcome") == VALID)


def failed_messages(inspected: DataFrame) -> DataFrame:
    """The invalid messages of an inspected message frame (never the skipped ones)."""
    return inspected.filter(F.col("outcome") == INVALID)


def route_failures(messages: DataFrame, rules: DecisionRules = DEFAULT_RULES) -> tuple[DataFrame, DataFrame]:
    """Split messages into (payments to score, failures for the dead-letter output).

    No message is in both outputs; skipped documents are in neither.  The
    failure output keeps the raw value and names the problem in ``error``.
    """
    inspected = inspect_messages(messages, rules)
    payments = valid_payments(inspected).select(*messages.columns, *PAYMENT_FIELDS)
    failures = failed_messages(inspected).select(*messages.columns, "error")
    return payments, failures
