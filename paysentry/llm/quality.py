"""Quality filter by importance resampling.

Two generative models count hashed words, pairs of words and pairs of word forms: one over
texts labelled good (the target), one over all texts (raw). A document's importance is the
log ratio of its probabilities under both. The sample keeps the k documents with the highest importance plus Gumbel
noise, which draws without replacement in proportion to importance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.llm.common import materialise, positions, text_key, without

#: Each kind of n-gram has so many buckets to itself: words, pairs of words, pairs of word forms.
KIND_BITS = 14
BUCKETS = 3 << KIND_BITS
#: Labelled documents that the target model and the cut are fitted on, at most.
MOST_LABELLED = 20_000

_LETTERS, _DIGITS = re.compile(r"[^\W\d_]+"), re.compile(r"\d+")


class Forms(dict):
    """Two numbers for a word, in one: a hash of the word and one of its form. Each task has its own.

    The form is what is left when runs of letters shrink to their case: ``Word,`` and
    ``Text,`` share one. Rare words say little by themselves, but junk also shows in forms:
    capitals throughout, stray symbols, tables, repeats.
    """

    def __missing__(self, word: str) -> int:
        if len(self) > 200_000:
            self.clear()
        form = "a" if word.isalpha() else _DIGITS.sub("0", _LETTERS.sub("a", word))[:24]
        if len(word) > 1 and word.isupper():
            form = form.upper()
        self[word] = value = (xxhash.xxh3_64_intdigest(word) & 0x7FFFFFFF) << 31 | xxhash.xxh3_64_intdigest(form) >> 33
        return value


def _bucket(mixed: np.ndarray, kind: int) -> np.ndarray:
    return ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - KIND_BITS)).astype(np.int64) + (kind << KIND_BITS)


def _pairs(codes: np.ndarray) -> np.ndarray:
    """A number for each code and the one before it."""
    codes = np.append(np.uint64(7), codes)  # a mark for the start
    return (codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[1:]) * np.uint64(0xC2B2AE3D27D4EB4F)


def ngram_buckets(text: str | None, known: Forms) -> np.ndarray:
    """Hash buckets of a text's n-grams: its words, pairs of neighbours, and pairs of their forms, marked when a word repeats."""
    found = (text or "").split()
    codes = np.fromiter(map(known.__getitem__, found), dtype=np.int64, count=len(found)).astype(np.uint64)
    words, forms = codes >> np.uint64(31), codes & np.uint64(0x7FFFFFFF)
    again = np.append(False, words[1:] == words[:-1]) if len(words) else np.zeros(0, dtype=bool)
    return np.concatenate([_bucket(words, 0), _bucket(_pairs(words), 1), _bucket(_pairs(forms) + again, 2)])


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sums, known = np.zeros((2, BUCKETS), dtype=np.int64), Forms()
    held: tuple[list[np.ndarray], list[np.ndarray]] = ([], [])  # of other texts, of good ones

    def add() -> None:
        for good, found in enumerate(held):
            if found:
                counts = np.bincount(np.concatenate(found), minlength=BUCKETS)
                sums[:good + 1] += counts
                found.clear()

    for batch in batches:
        size = 0
        for text, good in zip(batch["text"], batch["good"], strict=True):
            held[bool(good)].append(ngram_buckets(text, known))
            size += len(held[bool(good)][-1])
            if size > 1_000_000:
                add()
                size = 0
        add()
    used = np.flatnonzero(sums[0])
    yield pd.DataFrame({"bucket": used, "raw": sums[0, used], "target": sums[1, used]})


def labelled_sample(labels: DataFrame, label_col: str, most: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``most`` labelled ids, picked by hash: small enough to broadcast."""
    rows = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(
        F.col(id_col).alias("_labelled_id")).agg(F.max(label_col).cast("int").alias("_label"))
    return rows.orderBy(F.xxhash64("_labelled_id"), "_labelled_id").limit(most)


def ngram_counts(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each n-gram bucket occurs in all texts (raw) and in the good ones (target).

    ``texts``: ``text`` and ``good`` (in the target). One pass over all texts, of which a table of
    BUCKETS rows at most reaches the driver.
    """
    counts = texts.mapInPandas(_count, "bucket long, raw long, target long").groupBy("bucket").agg(
        F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    at = counts["bucket"].to_numpy(dtype=np.int64)
    raw[at], target[at] = counts["raw"].to_numpy(dtype=float), counts["target"].to_numpy(dtype=float)
    return raw, target


def log_ratios(raw: np.ndarray, target: np.ndarray, share: float) -> np.ndarray:
    """Log of target over raw probability by bucket; ``share``: size of the target model over that of the raw one.

    Raw counts are scaled to the target's size, then both get one more, so that what is too rare
    to be expected in the target says nothing.
    """
    return np.log(target + 1) - np.log(raw * share + 1)


def importance(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               most_labelled: int = MOST_LABELLED) -> DataFrame:
    """Log importance of every document: the id, ``text_key``, ``importance`` and ``quality`` (its label if in the sample).

    The sum over a text's n-grams of log p(target) / p(raw). A text of the target is measured by a
    target model without it, or it would look better than its like. Null and empty texts have 0.
    ``labels`` holds ``quality`` and the id, in a column named as in ``documents``; ids that repeat there count once, by their best label.
    """
    sample = F.broadcast(materialise(labelled_sample(labels, "quality", most_labelled, id_col)))
    rows = documents.select(F.col(id_col), F.col(text_col).alias("text")).join(
        sample, F.col(id_col) == F.col("_labelled_id"), "left")
    rows = rows.withColumn("good", F.coalesce("_label", F.lit(0)) == 1)
    raw, target = ngram_counts(rows.select("text", "good"))
    all_raw, all_target = max(1.0, raw.sum()), target.sum()
    ratios = log_ratios(raw, target, all_target / all_raw)

    def measure(text: str | None, good: bool, known: Forms) -> float:
        found = ngram_buckets(text, known)
        if not good:
            return float(ratios[found].sum())
        own = np.bincount(found, minlength=BUCKETS)[found]
        return float(log_ratios(raw[found], target[found] - own, (all_target - len(found)) / all_raw).sum())

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known = Forms()
        for texts, good in batches:
            yield pd.Series([measure(*x, known) for x in zip(texts, good, strict=True)], dtype=float)

    return rows.select(id_col, text_key(F.col("text")).alias("text_key"), score("text", "good").alias("importance"), F.col("_label").alias("quality"))


def best_cut(labelled: pd.DataFrame) -> float:
    """The importance that parts good from bad labelled documents with the fewest mistakes.

    Ties go to the lowest cut, which keeps more. Without bad examples there is none to make.
    """
    if not (labelled["quality"] == 0).any():
        return -np.inf
    rows = labelled.sort_values("importance")
    value, good = rows["importance"].to_numpy(), rows["quality"].to_numpy() == 1
    mistakes = np.append(0, np.cumsum(good)) + np.append(np.cumsum(~good[::-1])[::-1], 0)
    edge = np.append(True, value[1:] > value[:-1])
    k = int(np.argmin(np.where(np.append(edge, True), mistakes, len(rows) + 1)))
    if k == 0:
        return -np.inf
    return float((value[k - 1] + value[k]) / 2) if k < len(rows) else np.inf


def resample(documents: DataFrame, labels: DataFrame, keep: int | None = None, seed: int = 11,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score all documents and mark those that importance resampling keeps.

    ``keep``: size of the sample; without it, as many as have an importance above the cut that
    best parts the labelled good from the labelled bad. Returns a row per document: the id,
    ``text_key``, ``importance``, ``noisy`` (with Gumbel noise drawn from id and text) and ``kept``. Rows that
    repeat both are kept or left together. Without labels nothing is known, and all are kept.
    """
    scored = materialise(importance(documents, labels, id_col, text_col))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), "text_key"), 11) + 0.5) / float(1 << 53)
    scored = scored.withColumn("noisy", F.col("importance") - F.log(-F.log(uniform)))
    if keep is None:
        cut = best_cut(scored.where("quality is not null").select("importance", "quality").toPandas())
        keep = scored.where(F.col("importance") > cut).count()
    ranked = positions(scored.select("noisy"), [F.col("noisy").desc()], "place")
    least = ranked.where(F.col("place") <= keep).agg(F.min("noisy")).first()[0]
    return scored.select(id_col, "text_key", "importance", "noisy", F.coalesce(F.col("noisy") >= F.lit(least), F.lit(False)).alias("kept"))


def keep_good(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that resampling keeps, with their own columns; other texts under the same id don't matter."""
    scored = resample(documents, labels, id_col=id_col, text_col=text_col)
    return without(documents, scored.where(~F.col("kept")).select(id_col, "text_key"), id_col, text_col)
