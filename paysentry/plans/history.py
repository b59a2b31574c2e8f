"""Importing scored transactions that another system exported as CSV."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysentry.config import DEFAULT_RULES, DecisionRules
from paysentry.operators.dedup import drop_stored, first_per_key
from paysentry.operators.ids import assign_row_ids, max_stored_id
from paysentry.schemas import DECISION_COLUMNS, DECISION_SCHEMA
from paysentry.session import ensure_checkpoint_dir
from paysentry.sources.csv_export import read_csv_export
from paysentry.sources.decision_table import DecisionTable
from paysentry.sources.files import has_data_files

NUMBER = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
MAY_BE_NULL = ("amount", "reason")


@dataclass
class ImportResult:
    """What an import did with the records of a file."""

    appended: DataFrame
    records: int
    bad: int
    known: int  # already stored, or repeats within the file


def _typed(field: T.StructField) -> Column:
    """A text column as its field's type; null where the text doesn't fit."""
    text = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return text
    if isinstance(field.dataType, T.TimestampType):
        return F.concat(text, F.lit("+00:00")).try_cast("timestamp")
    value = F.when(text.rlike(f"^{NUMBER}$"), text).try_cast(field.dataType)
    return F.when(F.abs(value) < float("inf"), value) if isinstance(field.dataType, T.DoubleType) else value


def record_errors(rules: DecisionRules = DEFAULT_RULES) -> Column:
    """Why a record of the file can't be a decision; null if it can."""
    checks = []
    for field in DECISION_SCHEMA.fields:
        name = field.name
        if name not in MAY_BE_NULL:
            checks.append(F.when(F.col(name).isNull(), f"{name} missing"))
        checks.append(F.when(F.col(name).isNotNull() & _typed(field).isNull(), f"{name} is no finite {field.dataType.simpleString()}"))
        if name in ("transaction_id", "customer_id"):
            checks.append(F.when(F.char_length(name) > rules.max_id_length, f"{name} longer than {rules.max_id_length} characters"))
    found = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return F.when(F.size(found) > 0, F.array_join(found, "; "))


def import_scored_history(spark: SparkSession, csv_path: str, table: DecisionTable, reject_path: str) -> ImportResult:
    """Append the file's decisions that the table lacks, with new ids in the order of the old ones.

    Of records that share a transaction_id the one with the lowest id counts.  Bad records go to ``reject_path`` with an error.
    A rerun appends and rejects nothing new.
    """
    ensure_checkpoint_dir(spark)
    as_text = T.StructType([T.StructField(c, T.StringType()) for c in DECISION_COLUMNS])
    records = read_csv_export(spark, csv_path, as_text, mode="PERMISSIVE").withColumn("error", record_errors()).checkpoint()
    total, bad = records.agg(F.count(F.lit(1)), F.count("error")).first()
    rejects = records.filter(F.col("error").isNotNull()).withColumn("record", F.sha2(F.to_json(F.struct(*DECISION_COLUMNS)), 256))
    if has_data_files(spark, reject_path):
        rejects = rejects.join(spark.read.parquet(reject_path).select("record").distinct(), "record", "left_anti").checkpoint()
    rejects.write.mode("append").parquet(reject_path)
    good = records.filter(F.col("error").isNull()).select(*[_typed(f).alias(f.name) for f in DECISION_SCHEMA.fields])
    stored = table.read()
    new = drop_stored(first_per_key(good, "transaction_id", ["id", *[c for c in DECISION_COLUMNS if c != "id"]]), stored)
    appended = assign_row_ids(new, ["id", "transaction_id"], max_stored_id(stored)).select(*DECISION_COLUMNS)
    count = table.append(appended)
    return ImportResult(appended, total, bad, total - bad - count)
