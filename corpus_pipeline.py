"""Prepares a training corpus from raw documents, stage by stage.

Each stage takes the documents that the one before it kept. ``run`` writes every stage's
result to the shared work folder and reads it again, so a lost executor costs no more than
the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysentry.llm import bpe, mixing, ngram_join, quality, toxicity
from paysentry.llm.common import read, send_few_texts_at_once
from paysentry.session import new_output_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that importance resampling towards well-written text leaves out."""
    send_few_texts_at_once(spark)
    return quality.keep_good(docs, read(spark, sf_dir, "labels"))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents."""
    send_few_texts_at_once(spark)
    return toxicity.remove_toxic(docs, read(spark, sf_dir, "labels"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    send_few_texts_at_once(spark)
    return ngram_join.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that sources reach their target weights; one taken twice appears twice."""
    return mixing.take_mix(docs, mixing.plan_mix(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of the corpus, encoded and decoded again."""
    send_few_texts_at_once(spark)
    return bpe.digest_codes(docs, bpe.default_vocabulary())


STAGES = [("quality classifier", keep_good_quality), ("toxicity", remove_toxic), ("near duplicates", keep_one_of_similar),
          ("source mixing", mix_sources), ("token encoding", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for _name, stage in STAGES:
        path = new_output_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
