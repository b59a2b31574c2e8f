"""Runnable jobs over a folder of Parquet tables, one for each operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm import (
    bpe,
    centroids,
    fill_in_middle,
    mixing,
    ngram_join,
    quality,
    secret_scan,
    sharding,
    topk_search,
    toxicity,
    vector_dedup,
    warc,
)
from paysentry.llm.common import read
from paysentry.session import new_output_dir


def vector_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = topk_search.quantise(read(spark, tables_dir, "embeddings"))
    return topk_search.top_k(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def vector_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return vector_dedup.near_duplicates(read(spark, tables_dir, "embeddings"))


def text_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by shared 5-word shingles."""
    return ngram_join.near_duplicates(read(spark, tables_dir, "documents"))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, from a model that never saw the held-out fifth of the labels."""
    documents, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")

    def held_out(doc_id: str) -> F.Column:
        return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0

    model = toxicity.train(documents, labels.where(~held_out("doc_id")))
    return toxicity.score(documents, model).select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def sharding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to shards of at most 64 MB of text, and tell from the files where each one lies."""
    path = new_output_dir(spark, "shards")
    sharding.write_shards(read(spark, tables_dir, "documents"), path)
    return sharding.describe_shards(spark, path)


def token_digest_job(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    return bpe.digest_codes(read(spark, tables_dir, "documents"), vocabulary or bpe.default_vocabulary())


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of all documents and whether resampling keeps them."""
    return quality.resample(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def archive_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives that hold each payload once, and describe the records read back."""
    path = new_output_dir(spark, "warc")
    warc.write_archives(read(spark, tables_dir, "pages"), path)
    records = warc.resolve_revisits(warc.read_archives(spark, path))

    def page(column: str) -> F.Column:
        return F.regexp_extract(column, f"^{warc.RECORD_ID}(-?[0-9]*)/", 1).try_cast("long")  # null for pages without an id

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"))


def mixing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a weighted mix of all sources takes each document."""
    return mixing.mix(read(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats")


def fill_in_middle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of all documents as fill-in-the-middle texts, and of the originals rebuilt from these."""
    return fill_in_middle.digest(read(spark, tables_dir, "documents"))


def clustering_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of all embeddings."""
    vectors = centroids.quantise(read(spark, tables_dir, "embeddings"), length=64)
    return centroids.cluster(vectors).withColumn("centroid_sha256", F.sha2("centroid", 256)).drop("centroid")


def secret_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents: how many of each known kind, and where all of them are."""
    documents = read(spark, tables_dir, "documents")
    found = secret_scan.find_secrets(documents, secret_scan.train(secret_scan.labelled_strings(documents)))
    known = F.filter("spans", lambda x: x.kind != "random")

    def listed(spans) -> F.Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start.cast("string"), x.end.cast("string"))), ",")

    def number(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", number("assign"), number("access"), number("hex"), F.sha2(listed(known), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
