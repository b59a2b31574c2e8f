"""Dead-letter output: failed messages with their raw value and an error text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paysentry.schemas import MESSAGE_SCHEMA
from paysentry.sources.files import has_data_files

DEAD_LETTER_SCHEMA = T.StructType(MESSAGE_SCHEMA.fields + [T.StructField("error", T.StringType())])
DEAD_LETTER_COLUMNS = [f.name for f in DEAD_LETTER_SCHEMA.fields]


def write_dead_letters(failures: DataFrame, path: str) -> None:
    """Append failed messages (envelope, raw value, error) to the dead-letter folder."""
    failures.select(*DEAD_LETTER_COLUMNS).write.mode("append").parquet(path)


def read_dead_letters(spark: SparkSession, path: str) -> DataFrame:
    if not has_data_files(spark, path):
        return spark.createDataFrame([], DEAD_LETTER_SCHEMA)
    return spark.read.schema(DEAD_LETTER_SCHEMA).parquet(path)


def publish_dead_letters(failures: DataFrame, servers: str, topic: str = "payments_dlq") -> None:
    """Write failed messages to a Kafka topic (needs the Kafka connector on the classpath)."""
    to_kafka_records(failures).write.format("kafka").option("kafka.bootstrap.servers", servers).option("includeHeaders", "true").option(
        "topic", topic).save()


def to_kafka_records(failures: DataFrame) -> DataFrame:
    """Shape dead letters for a Kafka sink: the raw value plus the error as a header."""
    from pyspark.sql import functions as F

    return failures.select(
        F.col("value"),
        F.array(F.struct(F.lit("error").alias("key"), F.encode(F.col("error"), "UTF-8").alias("value")))
        .alias("headers"))
