"""Batch readers of the service's tables, always with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysentry.schemas import TABLE_SCHEMAS
from paysentry.session import table_path


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


def payment_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "payment_messages")


def decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "decisions")


def payment_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "payment_records")


def model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "model_scores")


def labelled_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "labelled_payments")


def message_producers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "message_producers")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan with fewer splits than cores over all cores before CPU-heavy parsing.

    A large input already has many splits and is returned unchanged; a small
    one (say one Parquet file with one row group) would otherwise decode all its
    messages in a single task.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
