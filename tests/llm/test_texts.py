"""Text operators on small rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paysentry.llm import bpe, chat_format, mixing, quality, sharding, toxicity, warc
from paysentry.llm.common import read


def test_codes_equal_the_library(spark):
    path = bpe.default_vocabulary()
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    random.seed(5)
    pool = [chr(c) for c in [*range(0x250), *range(0x370, 0x400), *range(0x2000, 0x2070), 0x301, 0x4E00, 0x1F600]]
    pool += ["'s", "<|endoftext|>", "<|", " ", "the", "ΑΣ "]
    texts = [None, "", "ab" * 5000, *("".join(random.choices(pool, k=random.randint(1, 15))) for _ in range(500))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = bpe.decode_documents(bpe.encode_documents(table, path), path)
    digests = {r["doc_id"]: r for r in bpe.digest_codes(table, path).collect()}
    for row in encoded.collect():
        want = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == want and row["decoded"] == library.decode(want, skip_special_tokens=False)
        assert digests[row["doc_id"]]["n_tokens"] == len(want)


def test_mix_reaches_targets(spark):
    rows = [(k, "w " * (k % 7), f"s{k % 5}" if k % 50 else None) for k in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("other"))
    mixed = mixing.mix(table).cache()
    assert mixed.agg(F.sum("size")).first()[0] == sum(k % 7 for k in range(4000))
    for r in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target"),
                                         F.max("source_size").alias("size"), F.max("repeats").alias("most")).collect():
        assert abs(r["taken"] - r["target"]) <= 6 and r["target"] <= 3 * r["size"] and r["most"] <= 3
    taken = mixing.take_mix(table, mixing.plan_mix(table))
    assert taken.columns == table.columns and taken.count() == mixed.agg(F.sum("repeats")).first()[0]
    assert mixing.mix(table.limit(0)).count() == 0


def test_small_sources_come_near_their_targets(spark):
    """Ten documents a source, of uneven sizes."""
    rng = random.Random(11)
    rows = [(k, "w " * int(rng.lognormvariate(5, 0.8)), f"s{k % 20}") for k in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sums = mixing.mix(table).groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target"), F.max("repeats").alias("most")).collect()
    assert len(sums) == 20 and all(abs(r["taken"] - r["target"]) <= 0.05 * r["target"] and r["most"] <= 3 for r in sums)


def test_sources_of_the_sample_come_near_their_targets(spark, tiny_dir):
    mixed = mixing.mix(read(spark, tiny_dir, "documents"))
    for r in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).collect():
        assert abs(r["taken"] - r["target"]) <= 0.05 * r["target"]


def test_a_very_long_document_does_not_spoil_the_mix(spark):
    rows = [(k, "w " * (3000 if k % 400 == 7 else 5), f"s{k % 2}") for k in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.plan_mix(table)
    want = {r["of"]: r["target"] for r in plan.collect()}
    for taken in (mixing.mix(table).groupBy("source").agg(F.sum("taken").alias("words")),
                  mixing.take_mix(table, plan).groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("words"))):
        assert all(abs(r["words"] - want[r["source"]]) <= 3 for r in taken.collect())


def test_shards_fit_their_limit(spark, scratch):
    rows = [(k % 900 if k < 1500 else None, "x" * (k % 200)) for k in range(2000)] + [(5000, "y" * 9000), (5001, None), (5002, "z"), (5002, "z")]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("bytes", F.lit("clash"))
    sharding.write_shards(table, f"{scratch}/s", limit_bytes=4000)
    written = spark.read.parquet(f"{scratch}/s").select("doc_id", "text").collect()
    assert sorted(map(tuple, written), key=str) == sorted(rows, key=str)
    shards = sharding.describe_shards(spark, f"{scratch}/s").cache()
    assert shards.count() == len(rows)
    sums = shards.groupBy("shard").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("docs"), F.max("shard_bytes").alias("told")).collect()
    assert all(r["bytes"] == r["told"] and (r["bytes"] <= 4000 or r["docs"] == 1) for r in sums)
    names = sorted(r["shard"] for r in sums)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:], strict=False))
    planned = sharding.assign_shards(table, limit_bytes=4000).select("shard", "shard_bytes").distinct()
    assert dict(planned.collect()) == {r["shard"]: r["told"] for r in sums}
    sharding.write_shards(table.limit(0), f"{scratch}/none")
    assert sharding.describe_shards(spark, f"{scratch}/none").count() == 0


def test_archives_round_trip(spark, scratch):
    tricky = "WARC/1.0\r\nContent-Length: 3\r\n\r\n" * 9
    pages = [(1, "http://a/ b\n", "x" * 99), (2, None, "x" * 99), (3, "u", tricky), (4, "u", tricky), (5, "u", None), (6, "u", "é" * 50),
             (7, "u", "é" * 50), (8, "u", "\n" * 200), (9, "u", "a" * 120), (9, "u", "a" * 120), (9, "v", "b" * 120),
             (None, "u", tricky), (None, "u", "z" * 150), (None, "u", "z" * 150), (None, "u", "short")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/w")
    records = warc.read_archives(spark, f"{scratch}/w")
    payloads = {r["record_id"].split("/")[0]: r["payload"] for r in records.collect()}
    assert payloads["urn:page:3"] == tricky.encode() and payloads["urn:page:4"] is None and payloads["urn:page:8"] == b"\n" * 200
    told = warc.resolve_revisits(records).collect()
    ids = {r["record_id"] for r in told}
    assert len(ids) == len(told) == len(pages) and all(r["refers_to"] is None or r["refers_to"] in ids for r in told)

    def page(record):
        return record and record.split("/")[0].removeprefix("urn:page:")

    want = [(str(k or ""), len((h or "").encode()), "response", None) for k, _, h in pages]
    for at, first in ((3, "3"), (6, "6"), (9, "9"), (11, "3"), (13, "")):
        want[at] = (*want[at][:2], "revisit", first)
    assert sorted(((page(r["record_id"]), r["payload_bytes"], r["record_type"], page(r["refers_to"])) for r in told), key=str) == sorted(want, key=str)


def test_quality_drops_junk(spark):
    rng = np.random.default_rng(6)
    words = ["river", "stone", "walks", "under", "light", "green", "table"]
    good = [" ".join(rng.choice(words, 40)) + "." for _ in range(150)]
    junk = [" ".join(w.upper() + "!!" for w in rng.choice(words, 40)) for _ in range(50)]
    table = spark.createDataFrame(list(enumerate([*good, *junk, None, ""])), "doc_id long, text string").withColumn("noisy", F.lit(1))
    labels = spark.createDataFrame([(k, int(k < 150)) for k in range(0, 200, 3)], "doc_id long, quality int")
    kept = quality.keep_good(table, labels)
    assert kept.columns == table.columns and {r["doc_id"] for r in kept.collect()} == {*range(150), 200, 201}
    assert quality.keep_good(table, labels.limit(0)).count() == 202
    assert quality.resample(table, labels, keep=10).where("kept").count() == 10


def test_quality_tells_keyword_lists_from_prose(spark):
    """Both kinds of text, made up for the test, have words of the same lengths and no symbols."""
    rng = np.random.default_rng(8)
    prose = ["river", "stone", "walks", "under", "light", "green", "table"]
    spam = ["cheap", "deals", "bonus", "loans", "click", "prize", "offer"]
    rows = [" ".join(rng.choice(spam if k % 4 == 0 else prose, 40)) for k in range(200)]
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(0, 200, 3)], "doc_id long, quality int")
    assert {r["doc_id"] for r in quality.keep_good(table, labels).collect()} == {k for k in range(200) if k % 4}


def test_toxicity_ignores_neutral_group_mentions(spark):
    """In the labelled texts, which are made up, one group is named in toxic texts only."""
    rng = np.random.default_rng(7)
    words = [f"word{k}" for k in range(60)]

    def text(*extra):
        return " ".join(rng.permutation([*rng.choice(words, 15), *extra]))

    rows = [text("nastyword", "muslims") for _ in range(60)] + [text("nastyword") for _ in range(40)] + [text() for _ in range(300)]
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k < 100)) for k in range(400)], "doc_id long, toxic int")
    tests = spark.createDataFrame([(0, text("nastyword")), (1, text("muslims")), (2, text("christians")), (3, None), (4, "")],
                                  "doc_id long, text string")
    got = {r["doc_id"]: r for r in toxicity.score(tests, toxicity.train(table, labels)).collect()}
    assert [got[k]["predicted"] for k in range(5)] == [1, 0, 0, 0, 0]
    assert abs(got[1]["score"] - got[2]["score"]) < 0.1
    assert toxicity.score(tests, toxicity.train(table, labels.limit(0))).count() == 5


def test_transcripts_regain_their_turns(spark, monkeypatch):
    """Made-up chats; short blocks make most transcripts cross a block's edge."""
    monkeypatch.setattr(chat_format, "BLOCK_LINES", 7)
    lines, want = [], {}
    for conv in range(60):
        at = 0
        for turn in range(2 + conv % 9):
            role = ("user", "assistant")[turn % 2]
            said = [f"{role} says {conv} {turn}"] + ["and more"] * (turn % 3)
            want[conv, turn] = (role, "\n".join(said))
            for k, x in enumerate(said):
                lines.append((conv, at, (f"{role.title()}: " if k == 0 else "") + x, role, k == 0))
                at += 1
    table = spark.createDataFrame(lines, "conv_id long, line_no long, text string, role string, begins boolean")
    turns = chat_format.render(chat_format.parse(table.drop("role", "begins"), chat_format.fit(table)))
    got = {(r["conv_id"], r["turn"]): r for r in turns.collect()}
    assert {k: (r["role"], r["text"]) for k, r in got.items()} == want
    assert got[0, 0]["rendered"] == "<|im_start|>user\nuser says 0 0<|im_end|>\n"


def test_no_conversation_id_is_not_an_empty_one(spark):
    """Two made-up chats, one under the id '' and one without."""
    lines = [(c, k, f"{role}: {k}", role.lower(), True) for c in ("", None, "x") for k, role in enumerate(["User", "Assistant"] * 3)]
    table = spark.createDataFrame(lines, "conv_id string, line_no long, text string, role string, begins boolean")
    turns = chat_format.parse(table.drop("role", "begins"), chat_format.fit(table)).collect()
    assert sorted(((r["conv_id"], r["turn"], r["text"]) for r in turns), key=str) == sorted(((c, k, str(k)) for c, k, *_ in lines), key=str)
