"""WARC archives in which repeated payloads are stored once.

A page whose payload equals that of an earlier page becomes a *revisit* record that
names the record with the payload. Headers are shuffled by payload digest to find the
originals; archives are written with fresh headers and read back by content length.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm.common import broadcast_if_small, materialise

END = "\r\n"
RECORD_ID = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}{END}"
_RECORDS = "record_id string, record_type string, url string, digest string, refers_to string, payload binary"


def find_revisits(heads: DataFrame, least_bytes: int = 100) -> DataFrame:
    """The records that repeat another's payload: ``row`` and ``original``, the record id of the one to refer to.

    ``heads``: ``row``, ``id``, ``digest`` and ``bytes`` of each payload. Of equal payloads the one with the smallest id is stored, records
    without an id come last. Payloads under ``least_bytes`` are all stored: a revisit record would take as much room.
    """
    large = heads.where(F.col("bytes") >= least_bytes)
    groups = large.groupBy("digest").agg(
        F.min(F.struct(F.col("id").isNull().alias("last"), "id", "row")).alias("first"), F.count("*").alias("copies"))
    shared = broadcast_if_small(groups.where("copies > 1").select("digest", "first"))
    return large.join(shared, "digest").where(F.col("row") != F.col("first.row")).select("row", _record_id("first.id", "first.row").alias("original"))


def _record_id(id_col: str, row_col: str) -> Column:
    """``urn:page:``, the page's id if it has one, a slash and the row's number, so that pages that share an id differ."""
    return F.concat(F.lit(RECORD_ID), F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.lit("/"), F.col(row_col).cast("string"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 100, id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html", written_at: str | None = None) -> None:
    """Write a gzip-compressed WARC file per partition to the new folder ``path``.

    One record per row of ``pages``: ``response`` with the payload in UTF-8 (null: empty), or
    ``revisit`` for a repeated payload. Pages without a URL get no target line. Each row has a record of its own, also
    if its id repeats or lacks. Only headers are shuffled to find the repeats. ``pages`` should be a stored table or a checkpoint, whose
    rows come in the same order each time. An empty table gives an archive without records.
    """
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                        F.regexp_replace(url_col, r"[\x00-\x20\x7F]", "").alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    revisits = find_revisits(materialise(rows.select("row", "id", "digest", F.octet_length("payload").alias("bytes"))), least_bytes)
    rows = rows.join(broadcast_if_small(revisits), "row", "left")
    name, original = _record_id("id", "row"), F.col("original")
    revisit = original.isNotNull()
    now = F.lit(written_at) if written_at else F.date_format(F.to_utc_timestamp(
        F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")

    def line(name: str, value) -> F.Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit(END))

    head = F.concat(
        F.lit(f"WARC/1.1{END}"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<"), name, F.lit(">"))),
        line("WARC-Date", now), F.coalesce(line("WARC-Target-URI", F.col("url")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(SAME_PAYLOAD)), line(
            "WARC-Refers-To", F.concat(F.lit("<"), original, F.lit(">"))))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")))
    block = F.when(revisit, F.lit(HTTP_HEAD)).otherwise(F.concat(F.lit(HTTP_HEAD), F.col("payload").cast("string")))
    record = F.concat(head, line("Content-Length", F.octet_length(block).cast("string")), F.lit(END), block)
    rows.select(record).write.option("lineSep", END * 2).option("compression", "gzip").text(path)


def _parse(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Records of whole archive files, a bounded number of payload bytes at a time."""
    names = [c.split()[0] for c in _RECORDS.split(", ")]
    for batch in files:
        for content in batch["content"]:
            out, held = [], 0
            archive = gzip.GzipFile(fileobj=io.BytesIO(content))
            while start := archive.readline():
                if not start.startswith(b"WARC/"):
                    continue  # the blank lines after a record
                head = {}
                while (text := archive.readline().rstrip(b"\r\n")):
                    name, _, value = text.decode().partition(": ")
                    head[name.lower()] = value
                block = archive.read(int(head["content-length"]))
                is_revisit = head["warc-type"] == "revisit"
                out.append((head["warc-record-id"].strip("<>"), head["warc-type"], head.get("warc-target-uri"),
                            head.get("warc-payload-digest"), head.get("warc-refers-to", "").strip("<>") or None,
                            None if is_revisit else block.partition(b"\r\n\r\n")[2]))
                held += len(block)
                if held > 16 << 20:
                    yield pd.DataFrame(out, columns=names)
                    out, held = [], 0
            yield pd.DataFrame(out, columns=names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC files back: one row per record; revisits have no payload of their own."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInPandas(_parse, _RECORDS)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Describe every record's full payload; a revisit takes it from the response it repeats.

    Returns ``record_id``, ``payload_bytes``, ``payload_digest`` (SHA-256 of the payload as
    stored, hex), ``record_type``, ``refers_to`` and ``url``. A revisit whose original isn't
    there keeps null payload columns.
    """
    heads = materialise(records.select(
        "record_id", "record_type", "url", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.regexp_replace("digest", "^sha256:", "")).alias("digest")))
    responses = heads.where("record_type = 'response'")
    stored = responses.select(F.col("record_id").alias("refers_to"), "digest", F.col("digest").alias("payload_digest"),
                              F.col("payload_bytes"))
    revisits = heads.where("record_type = 'revisit'").drop("payload_bytes").join(stored, ["digest", "refers_to"], "left")
    columns = ["record_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
    return responses.withColumn("payload_digest", F.col("digest")).select(columns).unionByName(revisits.select(columns))
