"""Surrogate ids for new decision rows."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.session import ensure_checkpoint_dir


def max_stored_id(stored: DataFrame | None) -> int:
    """Largest stored id, 0 for an empty or missing table (one scalar to the driver)."""
    if stored is None:
        return 0
    row = stored.agg(F.max("id").alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def assign_row_ids(rows: DataFrame, order: Sequence[str], start_after: int) -> DataFrame:
    """Give rows the ids ``start_after + 1``, ``start_after + 2``, ... in the order of the given columns, without gaps.

    The rows are range-partitioned and sorted (Spark samples the keys, so a busy period
    is split across tasks) and numbered inside each partition; one count per partition goes to the
    driver and shifts the numbers of the next.  Nothing passes through a single task.  Rows are stored in
    the checkpoint folder before the sort, which reads them twice, and after it, as the numbers depend on it.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    ordered = rows.checkpoint().orderBy(*[F.col(c).asc_nulls_first() for c in order]).checkpoint()
    placed = ordered.withColumn("id", F.monotonically_increasing_id())  # the partition's number, then 33 bits for the row
    part = F.shiftright("id", 33)
    counts = dict(placed.groupBy(part).count().collect())
    if not counts:
        return placed
    starts = list(accumulate((counts.get(k, 0) for k in range(max(counts))), initial=start_after + 1))
    start = F.element_at(F.lit(starts).cast("array<bigint>"), (part + 1).cast("int"))
    return placed.withColumn("id", start + F.col("id").bitwiseAND((1 << 33) - 1))
