"""CSV export of any result: one file, a header row, no index column.

The rows are formatted and written in parallel as part files (each part holds
a contiguous, ordered slice of the result); the parts are then concatenated in
order into the single named file, keeping only the first header.  An empty
result writes no file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from paysentry.sources.csv_records import read_records
from paysentry.sources.files import list_files

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def _concat_parts(spark: SparkSession, parts: list[str], target: str) -> bool:
    """Concatenate CSV part files into ``target`` keeping one header; False if no data rows.

    The bytes are streamed inside the JVM (Hadoop ``IOUtils.copyBytes``), part
    by part, so memory use stays constant whatever the export size.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    copy = jvm.org.apache.hadoop.io.IOUtils.copyBytes
    tpath = jvm.org.apache.hadoop.fs.Path(target)
    fs = tpath.getFileSystem(conf)
    out = None
    try:
        for part in parts:
            ppath = jvm.org.apache.hadoop.fs.Path(part)
            pin = ppath.getFileSystem(conf).open(ppath)
            try:
                header = bytearray()
                while True:
                    b = pin.read()
                    if b < 0 or b == 10:
                        break
                    header.append(b)
                first = pin.read()
                if first < 0:
                    continue
                if out is None:
                    out = fs.create(tpath, True)
                    out.write(bytes(header) + b"\n")
                out.write(first)
                copy(pin, out, 1 << 16, False)
            finally:
                pin.close()
    finally:
        if out is not None:
            out.close()
    return out is not None


def export_csv(df: DataFrame, folder: str, filename: str) -> str | None:
    """Write ``df`` as ``folder/filename`` (one CSV file); return its path, or None when empty.

    The order of the frame is kept: Spark writes part files in partition order
    and the parts are joined in that order.
    """
    spark = df.sparkSession
    staging = f"{folder.rstrip('/')}/_parts-{uuid.uuid4().hex[:12]}"
    df.write.mode("error").options(**CSV_OPTIONS).csv(staging)
    parts = [p for p in list_files(spark, staging, ".csv") if "/part-" in p]
    target = f"{folder.rstrip('/')}/{filename}"
    ok = _concat_parts(spark, parts, target)
    _remove_own_folder(spark, staging)
    return target if ok else None


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete the staging folder this export created (never any other path)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


# Stand-in for a quoted empty string while reading: Spark would otherwise read
# both an empty field (null) and "" (empty text) as null.
_EMPTY_MARK = "\u0000"


def read_csv_export(spark: SparkSession, path: str, schema, mode: str = "FAILFAST") -> DataFrame:
    """Read an exported CSV back with a known schema (nulls and empty text kept apart).

    Many tasks share a large file, also when texts in it hold line breaks.
    Malformed records stop the read unless ``mode`` is ``PERMISSIVE``: then missing fields are null.
    """
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    opts = dict(CSV_OPTIONS)
    opts["emptyValue"] = _EMPTY_MARK
    opts["mode"] = mode
    fields = F.from_csv("record", schema.toDDL(), opts)
    df = read_records(spark, path).select(fields.alias("fields")).select("fields.*")
    cols = [F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields]
    return df.select(*cols)
