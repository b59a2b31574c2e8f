"""Small file-system helpers that work on any Hadoop-compatible path."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the file or folder exists (local, HDFS, object store...)."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder unless it exists."""
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Names of the files directly inside a folder, ending in ``suffix``."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(hpath)
                  if s.isFile() and s.getPath().getName().endswith(suffix))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Paths of the folders directly inside a folder, by name."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(hpath) if s.isDirectory())


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Give a file or folder another name on the same file system."""
    fs, src = _fs_and_path(spark, source)
    if not fs.rename(src, _fs_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written itself."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when a table folder holds at least one Parquet data file at any depth."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return False
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if name.endswith(".parquet") and not name.startswith(("_", ".")):
            return True
    return False


def rename_single_file(spark: SparkSession, folder: str, suffix: str, target: str) -> str | None:
    """Move the one ``*suffix`` part file of a folder written by Spark to ``target``."""
    parts = [p for p in list_files(spark, folder, suffix) if not p.rsplit("/", 1)[-1].startswith(("_", "."))]
    if not parts:
        return None
    rename(spark, parts[0], target)
    return target


def create_file(spark: SparkSession, path: str, content: str) -> None:
    """Write a small text file; fails if it exists, so that only one of several writers succeeds."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, False)
    out.write(bytearray(content.encode()))
    out.close()


def read_file(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Parquet files at any depth of a folder, relative to it, without hidden files and folders."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    root = fs.getFileStatus(hpath).getPath().toString().rstrip("/") + "/"
    found, files = [], fs.listFiles(hpath, True)
    while files.hasNext():
        name = files.next().getPath().toString().removeprefix(root)
        if name.endswith(".parquet") and not any(part.startswith(("_", ".")) for part in name.split("/")):
            found.append(name)
    return sorted(found)
