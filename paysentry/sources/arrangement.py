"""Merging the decision table's many small files into few, arranged for lookups by customer and time.

A merge never touches the files it replaces.  It writes the rows of the busiest days anew, under
``_arranged`` in the table's folder, then lists the files that this replaces, and last publishes both by creating
one small file.  Until then readers go on with the old files; from then on they take the new ones.  So a merge that stops
midway changes nothing, and rows appended in the meantime are never lost.  Replaced files can be removed
by whoever keeps house once no reader uses them; ``replaced_files`` names them.
"""

from __future__ import annotations

import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from paysentry.sources.files import create_file, list_data_files, list_files, read_file

ARRANGED = "_arranged"


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of the published merges, oldest first; one that is just being published doesn't count yet."""
    return [name for p in list_files(spark, f"{path}/{ARRANGED}", ".published") if (name := read_file(spark, p))]


def _replaced(spark: SparkSession, path: str, versions: list[str]) -> set[str]:
    if not versions:
        return set()
    lists = spark.read.schema("file string").parquet(*[f"{path}/{ARRANGED}/{v}/replaced" for v in versions])
    return {r["file"] for r in lists.collect()}


def current_files(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files that make up the table, by the folder that holds their date folders; names are relative to ``path``."""
    versions = _versions(spark, path)
    gone, found = _replaced(spark, path, versions), {}
    for folder in ["", *[f"{ARRANGED}/{v}/rows/" for v in versions]]:
        files = [folder + name for name in list_data_files(spark, f"{path}/{folder}".rstrip("/"))]
        found[folder] = [f for f in files if f not in gone]
    return {folder: files for folder, files in found.items() if files}


def replaced_files(spark: SparkSession, path: str) -> list[str]:
    """Files that no reader needs any more, relative to ``path``."""
    return sorted(_replaced(spark, path, _versions(spark, path)))


def is_arranged(spark: SparkSession, path: str) -> bool:
    """Whether a merge was ever published for the table at ``path``."""
    return bool(_versions(spark, path))


def read_current(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows of the table's current files."""
    out = spark.createDataFrame([], schema)
    for folder, files in current_files(spark, path).items():
        out = out.unionByName(_read(spark, path, folder, files, schema))
    return out


def _read(spark: SparkSession, path: str, folder: str, files: list[str], schema) -> DataFrame:
    return spark.read.schema(schema).option("basePath", f"{path}/{folder}".rstrip("/")).parquet(*[f"{path}/{f}" for f in files])


def _day(file: str) -> str:
    """The date in a file's ``created_date=`` folder."""
    return file.rsplit("/", 2)[-2].partition("=")[2]


def arrange(spark: SparkSession, path: str, schema, least_files: int = 8, rows_per_file: int = 2_000_000) -> int:
    """Merge the files of every day that has ``least_files`` or more; returns how many files that replaced.

    The new files hold rows sorted by customer and time and dealt by range, so each covers few customers and a busy customer's
    rows are split by time.  With their Bloom filters a lookup skips nearly all of them.  When two merges run at once, the
    second to finish fails and leaves the table as the first made it.
    """
    by_day: dict[str, list[tuple[str, str]]] = defaultdict(list)
    for folder, files in current_files(spark, path).items():
        for file in files:
            by_day[_day(file)].append((folder, file))
    chosen = [x for files in by_day.values() if len(files) >= least_files for x in files]
    if not chosen:
        return 0
    turn, version = len(_versions(spark, path)) + 1, uuid.uuid4().hex[:12]
    home = f"{path}/{ARRANGED}/{version}"
    rows = spark.createDataFrame([], schema)
    for folder in dict.fromkeys(folder for folder, _ in chosen):
        rows = rows.unionByName(_read(spark, path, folder, [file for at, file in chosen if at == folder], schema))
    order = ["created_date", "customer_id", "created_at", "id"]
    parts = max(1, -(-rows.count() // rows_per_file))
    (rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).write.partitionBy("created_date")
     .option("compression", "zstd").option("parquet.bloom.filter.enabled#customer_id", "true")
     .option("parquet.bloom.filter.expected.ndv#customer_id", "100000").parquet(f"{home}/rows"))
    spark.createDataFrame([(file,) for _, file in chosen], "file string").coalesce(1).write.parquet(f"{home}/replaced")
    create_file(spark, f"{path}/{ARRANGED}/{turn:08d}.published", version)
    return len(chosen)
