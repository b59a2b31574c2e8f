"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.session import ensure_checkpoint_dir, table_path

#: A word is a run of characters other than the ASCII white space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a Parquet table of the folder ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


#: Whole texts that go to a Python worker at once, at most.
TEXTS_AT_ONCE = 2500


def send_few_texts_at_once(spark: SparkSession) -> None:
    """Lower the session's Arrow batches to ``TEXTS_AT_ONCE`` rows, unless they are smaller already.

    Both the executor and its Python workers hold a batch, some of them several times. The setting
    stays, as Spark reads it only when a result is computed.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= TEXTS_AT_ONCE:
        spark.conf.set(name, str(TEXTS_AT_ONCE))


def materialise(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared checkpoint folder and go on from there.

    The result survives lost executors and later steps don't compute it again.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def broadcast_if_small(rows: DataFrame, most_rows: int = 2_000_000) -> DataFrame:
    """Count narrow rows and send them to all executors if there are few; else a join shuffles them."""
    rows = materialise(rows)
    return F.broadcast(rows) if rows.count() <= most_rows else rows


def text_key(text: Column) -> Column:
    """Tells apart different texts that share an id."""
    return F.xxhash64(text.cast("binary"))


def without(documents: DataFrame, dropped: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The documents that aren't in ``dropped`` (the id, then the text's ``text_key``), with their own columns.

    Another text under the same id stays, and so does a text without an id unless it is named itself.
    """
    dropped = broadcast_if_small(dropped.toDF("id", "key").distinct())
    same = documents[id_col].eqNullSafe(dropped["id"]) & (text_key(documents[text_col]) == dropped["key"])
    return documents.join(dropped, same, "left_anti")


def positions(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number all rows 1, 2, ... in ``order`` in column ``name``.

    Rows are sorted over range partitions and numbered inside each; only one
    count for each partition reaches the driver. ``order`` should end in a unique
    column, so that no value fills a partition alone and reruns agree.
    """
    kept = rows.columns
    placed = materialise(rows.orderBy(*order)).withColumn(name, F.monotonically_increasing_id())
    part = F.shiftright(F.col(name), 33)
    counts = dict(placed.groupBy(part.alias("part")).count().collect())
    if not counts:
        return placed.withColumn(name, F.lit(0).cast("long"))
    before, starts = 0, []
    for k in range(max(counts) + 1):
        starts.append(before)
        before += counts.get(k, 0)
    start = F.element_at(F.lit(starts).cast("array<bigint>"), (part + 1).cast("int"))
    return placed.select(*kept, (start + F.col(name).bitwiseAND((1 << 33) - 1) + 1).alias(name))
