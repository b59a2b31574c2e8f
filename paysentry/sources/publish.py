"""Publishing typed payments as JSON messages for replay through the scoring stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.functions.messages import is_finite
from paysentry.schemas import PAYMENT_FIELDS


def payment_messages_from_records(records: DataFrame) -> DataFrame:
    """One JSON message per record: exactly the six payment keys, nulls kept.

    Non-finite numbers become JSON null.  ``event_time`` and ``seq`` are copied
    as the message envelope.
    """
    fields = []
    for c in PAYMENT_FIELDS:
        col = F.col(c)
        if c not in ("transaction_id", "customer_id"):
            col = F.when(is_finite(col), col)
        fields.append(col.alias(c))
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return records.select(value.alias("value"), "event_time", "seq")


def write_messages(messages: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write messages to a folder (``parquet`` or ``json`` lines); use a Kafka writer in production."""
    messages.write.mode("append").format(fmt).save(path)
