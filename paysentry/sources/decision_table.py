"""The stored decision table: a Parquet table partitioned by UTC ``created_date``.

A table may also carry a read-only *baseline* - decisions imported from an
earlier store - that reads as part of the table while new rows are appended
under the table's own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysentry.functions.timeutil import as_timestamp, utc_date
from paysentry.schemas import DECISION_COLUMNS, DECISION_SCHEMA
from paysentry.sources import arrangement
from paysentry.sources.files import has_data_files, path_exists

STORED_SCHEMA = T.StructType(DECISION_SCHEMA.fields + [T.StructField("created_date", T.DateType())])


class TableNotFoundError(RuntimeError):
    """Raised when a job reads a decision table that does not exist."""


def with_created_date(rows: DataFrame) -> DataFrame:
    """The ten decision columns plus the UTC date of created_at."""
    return rows.select(*[F.col(c) for c in DECISION_COLUMNS], utc_date(F.col("created_at")).alias("created_date"))


def write_scored(rows: DataFrame, path: str) -> int:
    """Append decision rows to the table at ``path``, creating it when missing.

    An empty input writes nothing at all.  Returns the number of rows written;
    pass a materialised frame (checkpointed or read from storage) so the count
    and the write see the same rows.
    """
    n = rows.count()
    if n == 0:
        return 0
    (with_created_date(rows).write.mode("append").partitionBy("created_date")
     .option("compression", "zstd").parquet(path))
    return n


def read_scored(spark: SparkSession, path: str, with_partition: bool = False) -> DataFrame:
    """Read the decision table with its declared schema; stop if it does not exist.

    ``with_partition=True`` keeps the ``created_date`` partition column (derived
    from created_at for unpartitioned files), so callers can filter on it and
    let Spark skip whole date folders.
    """
    if not path_exists(spark, path):
        raise TableNotFoundError(f"decision table not found at {path}")
    if path.endswith(".parquet") and not has_partition_dirs(spark, path):
        flat = spark.read.schema(DECISION_SCHEMA).parquet(path)
        return with_created_date(flat) if with_partition else flat
    if not has_data_files(spark, path):
        empty = spark.createDataFrame([], DECISION_SCHEMA)
        return with_created_date(empty) if with_partition else empty
    table = (arrangement.read_current(spark, path, STORED_SCHEMA) if arrangement.is_arranged(spark, path)
             else spark.read.schema(STORED_SCHEMA).parquet(path))
    return table if with_partition else table.select(*DECISION_COLUMNS)


def arrange_table(spark: SparkSession, path: str, least_files: int = 8, rows_per_file: int = 2_000_000) -> int:
    """Merge the small files of busy days and sort their rows for lookups; see ``paysentry.sources.arrangement``."""
    return arrangement.arrange(spark, path, STORED_SCHEMA, least_files, rows_per_file)


def lookup_customer_window(spark: SparkSession, path: str, customer_id: str, start: str, end: str) -> DataFrame:
    """One customer's decisions with ``created_at`` from ``start`` to ``end``, both included.

    Only date folders of the span are opened; in arranged files the row groups of other customers are skipped by
    their value ranges and Bloom filters.  Rows appended since the last merge are found as well.
    """
    first, last = as_timestamp(start), as_timestamp(end)
    return read_scored(spark, path, with_partition=True).where(
        F.col("created_date").between(utc_date(first), utc_date(last)) & (F.col("customer_id") == customer_id)
        & F.col("created_at").between(first, last)).select(*DECISION_COLUMNS)


def has_partition_dirs(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.getFileStatus(hpath).isDirectory():
        return False
    return any(s.isDirectory() and s.getPath().getName().startswith("created_date=") for s in fs.listStatus(hpath))


class DecisionTable:
    """A decision table at ``path``, optionally on top of a read-only baseline."""

    def __init__(self, spark: SparkSession, path: str, baseline: DataFrame | None = None):
        self.spark = spark
        self.path = path
        self.baseline = baseline

    def exists(self) -> bool:
        return self.baseline is not None or path_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """All stored decisions with ``created_date``, the partition column of appended rows."""
        parts = []
        if self.baseline is not None:
            parts.append(with_created_date(self.baseline))
        if has_data_files(self.spark, self.path):
            parts.append(read_scored(self.spark, self.path, with_partition=True))
        if not parts:
            if self.baseline is None and not path_exists(self.spark, self.path):
                raise TableNotFoundError(f"decision table not found at {self.path}")
            return with_created_date(self.spark.createDataFrame([], DECISION_SCHEMA))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append(self, rows: DataFrame) -> int:
        return write_scored(rows, self.path)


# The stored table read back, and as written with its partition column, in
# plain SQL (DuckDB dialect), for tests.
READ_SCORED_SQL = """
SELECT id, transaction_id, customer_id, amount, score, prediction, status, reason, created_at, processed_at
FROM decisions
"""

LOOKUP_CUSTOMER_WINDOW_SQL = """
SELECT id, transaction_id, customer_id, amount, score, prediction, status, reason, created_at, processed_at
FROM decisions
WHERE customer_id = '{customer_id}' AND created_at BETWEEN TIMESTAMPTZ '{start}' AND TIMESTAMPTZ '{end}'
"""

WRITE_SCORED_SQL = """
SELECT id, transaction_id, customer_id, amount, score, prediction, status, reason, created_at, processed_at,
       (DATE '1970-01-01' + CAST(epoch_us(created_at) // 86400000000 AS INTEGER)) AS created_date
FROM decisions
"""


def _ddl_columns() -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in STORED_SCHEMA.fields)


def ensure_catalog_table(spark: SparkSession, name: str, path: str) -> None:
    """Register the decision table under ``name`` in the session catalog if it is missing.

    An external Parquet table over ``path``, partitioned by ``created_date``;
    rows written with ``write_scored`` appear in it after ``refresh_catalog_table``.
    """
    if spark.catalog.tableExists(name):
        return
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl_columns()}) USING parquet "
              f"PARTITIONED BY (created_date) LOCATION '{path}'")


def refresh_catalog_table(spark: SparkSession, name: str) -> None:
    """Pick up date partitions appended since the table was registered."""
    spark.sql(f"MSCK REPAIR TABLE {name}")
    spark.catalog.refreshTable(name)


def read_scored_table(spark: SparkSession, name: str) -> DataFrame:
    """Read the decision table registered under ``name``; stop with a clear error if it is missing."""
    if not spark.catalog.tableExists(name):
        raise TableNotFoundError(f"decision table {name} is not in the catalog")
    return spark.table(name).select(*DECISION_COLUMNS)
