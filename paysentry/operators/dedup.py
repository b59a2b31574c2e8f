"""Keeping one row per payment id, so each payment is stored once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Arrival order of typed payment records.
RECORD_ARRIVAL_ORDER = ("event_time", "seq", "transaction_id")


def first_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The first row per ``key`` value in the given order (all columns kept).

    Runs as a partial aggregate (``min_by`` over a struct), so a key repeated
    many times - even a third of all rows - collapses inside each map task
    before the shuffle instead of landing whole in one task.
    """
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    rank = F.struct(*[F.col(c) for c in order])
    picked = df.groupBy(key).agg(F.min_by(row, rank).alias("_row"))
    return picked.select(*[F.col("_row").getField(c).alias(c) for c in cols])


def first_records(records: DataFrame, required: Sequence[str] = ("transaction_id", "customer_id", "event_time"),
                  order: Sequence[str] = RECORD_ARRIVAL_ORDER) -> DataFrame:
    """Records with the required columns set, the first per transaction_id in arrival order."""
    cond: Column = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return first_per_key(records.filter(cond), "transaction_id", order)


def drop_stored(new_rows: DataFrame, stored: DataFrame, key: str = "transaction_id") -> DataFrame:
    """New rows whose key is not in the stored table (exact comparison)."""
    return new_rows.join(stored.select(key).filter(F.col(key).isNotNull()), key, "left_anti")


def insert_new_only(new_rows: DataFrame, stored: DataFrame,
                    order: Sequence[str] = RECORD_ARRIVAL_ORDER) -> DataFrame:
    """One row per transaction_id among new rows, minus ids already stored.

    The first row in arrival order wins.  Applying it again with its output
    added to the stored table yields nothing.
    """
    firsts = first_records(new_rows, required=("transaction_id",), order=order)
    return drop_stored(firsts, stored).select(*new_rows.columns)


# The same result in plain SQL (DuckDB dialect), for tests.
INSERT_NEW_ONLY_SQL = """
SELECT transaction_id, customer_id, amount, feature_1, feature_2, feature_3, event_time, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY event_time, seq, transaction_id) AS rn
  FROM payment_records WHERE transaction_id IS NOT NULL)
WHERE rn = 1 AND transaction_id NOT IN (SELECT transaction_id FROM decisions WHERE transaction_id IS NOT NULL)
"""
