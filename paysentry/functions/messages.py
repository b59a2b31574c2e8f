"""Expressions that decode and validate raw payment messages.

A message body is bytes.  It is accepted as a document when it is valid UTF-8
holding exactly one JSON value (white space around it allowed).  Spark's JSON
readers stop after the first value and ignore what follows, so the check wraps
the text twice: ``[text]`` must be an array of one element and ``[text,0]``
an array of two.  Both wrappings read identically up to the end of the text,
so if the outer array closed inside the text both counts would be equal;
trailing text, a second value or an early closing bracket therefore break one
of the two counts.

Payment fields are read with ``from_json`` into ``variant`` columns: the JSON
reader keeps the last value of a repeated key, and ``schema_of_variant`` tells
a JSON string from a number, so ``"7"`` and ``7`` are told apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysentry.config import DEFAULT_RULES
from paysentry.schemas import ID_FIELDS, PAYMENT_FIELDS

# JSON white space: space, tab, line feed, carriage return.
JSON_WHITESPACE = " \t\n\r"

# A number in JSON syntax (RFC 8259), used for numbers written as text.
JSON_NUMBER_PATTERN = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Spark accepts single-quoted JSON unless told not to.
STRICT_JSON = {"allowSingleQuotes": "false"}

# Payment fields read as variants, so their JSON type stays visible.
_VARIANT_FIELDS = T.StructType([T.StructField(name, T.VariantType()) for name in PAYMENT_FIELDS])

# Spark type names that schema_of_variant gives for JSON numbers.
_NUMBER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]


def utf8_text(value: Column) -> Column:
    """The body as text, or null when it is null or not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def is_single_json_value(text: Column) -> Column:
    """True when the text holds exactly one JSON value and nothing else."""
    one = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_JSON))
    two = F.size(F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<string>", STRICT_JSON))
    return F.coalesce((one == 1) & (two == 2), F.lit(False))


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(JSON_WHITESPACE))


def is_falsy_document(text: Column) -> Column:
    """True for a valid document that is {}, [], null, false, "" or a zero number.

    Only meaningful on text that passed ``is_single_json_value``.
    """
    t = _trimmed(text)
    zero_number = t.rlike(JSON_NUMBER_PATTERN) & (t.try_cast("double") == F.lit(0.0))
    return F.coalesce(
        t.isin("null", "false", '""')
        | t.rlike(r"^\{[ \t\n\r]*\}$")
        | t.rlike(r"^\[[ \t\n\r]*\]$")
        | zero_number,
        F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when a valid document is a JSON object."""
    return F.coalesce(_trimmed(text).startswith("{"), F.lit(False))


def payment_variants(text: Column) -> Column:
    """A struct of the six payment fields as variants (null when absent)."""
    return F.from_json(text, _VARIANT_FIELDS, STRICT_JSON)


def json_type(v: Column) -> Column:
    """Spark's name for the JSON type held by a variant: STRING, BIGINT, ..."""
    return F.schema_of_variant(v)


def coerce_id(v: Column, typ: Column | None = None) -> Column:
    """The id text when the JSON value is a string, else null."""
    typ = json_type(v) if typ is None else typ
    return F.when(typ == "STRING", F.variant_get(v, "$", "string"))


def coerce_number(v: Column, typ: Column | None = None) -> Column:
    """A payment number as double.

    Accepts a JSON number, text holding a JSON-syntax number, or a boolean
    (true 1.0, false 0.0).  Anything else gives null.  ``typ`` is the
    variant's type name when already computed.
    """
    typ = json_type(v) if typ is None else typ
    as_text = F.variant_get(v, "$", "string")
    return (F.when(typ.isin(*_NUMBER_TYPES) | typ.startswith("DECIMAL"), F.variant_get(v, "$", "double"))
            .when(typ == "BOOLEAN", F.when(F.variant_get(v, "$", "boolean"), F.lit(1.0)).otherwise(F.lit(0.0)))
            .when((typ == "STRING") & as_text.rlike(JSON_NUMBER_PATTERN), as_text.try_cast("double")))


def is_finite(x: Column) -> Column:
    """Non-null, not NaN and not infinite."""
    return F.coalesce(x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), F.lit(False))


def field_problem(name: str, present: Column, typ: Column, value: Column,
                  max_id_length: int = DEFAULT_RULES.max_id_length) -> Column:
    """Text naming what is wrong with one payment field (null when it is fine).

    ``present`` is false for a missing key, ``typ`` the JSON type name and
    ``value`` the coerced value.
    """
    missing = ~present | (typ == "VOID")
    if name in ID_FIELDS:
        return (F.when(missing, F.lit(f"missing or null {name}"))
                .when(typ != "STRING", F.concat(F.lit(f"{name} is not a string but "), typ))
                .when(F.char_length(value) > max_id_length,
                      F.lit(f"{name} longer than {max_id_length} characters")))
    return (F.when(missing, F.lit(f"missing or null {name}"))
            .when(value.isNull(), F.concat(F.lit(f"{name} is not a number: "), typ))
            .when(~is_finite(value), F.lit(f"{name} is not finite")))


def field_problems(fields: Column, max_id_length: int = DEFAULT_RULES.max_id_length) -> Column:
    """Array of texts naming what is wrong with each payment field (empty when valid)."""
    problems = []
    for name in PAYMENT_FIELDS:
        v = fields.getField(name)
        typ = json_type(v)
        value = coerce_id(v, typ) if name in ID_FIELDS else coerce_number(v, typ)
        problems.append(field_problem(name, v.isNotNull(), typ, value, max_id_length))
    return F.filter(F.array(*problems), lambda p: p.isNotNull())
