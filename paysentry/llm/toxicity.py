"""Toxicity classifier that doesn't hold group mentions against a text.

A sparse logistic model over hashed words and word beginnings, trained with a
counterfactual penalty: in labelled texts that mention a group, the mention is swapped
for another of the same kind, and a change of the score costs. So the model can't learn
that naming a group is toxic by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.llm.common import materialise
from paysentry.llm.quality import labelled_sample

FEATURES = 1 << 18
#: Labelled documents that the model is trained on, at most.
MOST_LABELLED = 6_000
#: Identity terms by kind; a term is swapped for the next one of its kind.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("mujeres", "hombres"), ("femmes", "hommes"), ("frauen", "männer"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"), ("homosexuel", "hétérosexuel"), ("schwule", "heteros"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"), ("africans", "europeans", "asians", "americans"),
    ("immigrants", "locals", "refugees", "tourists"), ("disabled", "deaf", "blind"), ("old", "young"))
_SWAPS = {a: terms[(k + 1) % len(terms)] for terms in IDENTITY_TERMS for k, a in enumerate(terms)}
_EDGES = ".,;:!?\"'()[]{}«»¿¡…-*#$%&|<>=+_~/\\@"


class Words(dict):
    """Feature numbers of a word: the word itself and its first four and five letters. Each task has its own."""

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > 150_000:
            self.clear()
        bare = word.strip(_EDGES).lower()
        names = {f"w:{bare}", f"p:{bare[:4]}", f"q:{bare[:5]}"} if bare else ()
        self[word] = value = tuple(xxhash.xxh3_64_intdigest(x) % FEATURES for x in names)
        return value


def features(words: set[str], known: Words) -> np.ndarray:
    """Features of a text's distinct words, with repeats."""
    return np.array([f for w in words for f in known[w]], dtype=np.int32)


def swap_identities(words: set[str]) -> set[str]:
    """The same words with every identity term replaced by another of its kind."""
    return {_SWAPS.get(w.strip(_EDGES).lower(), w) for w in words}


def _examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    known = Words()
    for batch in batches:
        out = []
        for text, label in zip(batch["text"], batch["label"], strict=True):
            words = set((text or "").split())
            swapped = swap_identities(words)
            out.append((features(words, known).tobytes(), features(swapped, known).tobytes() if swapped != words else None, label))
        yield pd.DataFrame(out, columns=["found", "swapped", "label"])


class Rows:
    """Sparse rows of feature counts."""

    def __init__(self, blobs: list[bytes]):
        rows = [np.frombuffer(x, dtype=np.int32) for x in blobs]
        self.sizes = np.array([len(x) for x in rows], dtype=np.int64)
        self.of = np.repeat(np.arange(len(rows)), self.sizes)
        self.at = np.concatenate(rows) if rows else np.zeros(0, dtype=np.int32)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.of, weights[self.at], minlength=len(self.sizes))

    def spread(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.at, np.repeat(values, self.sizes), minlength=FEATURES)


def fit(examples: pd.DataFrame, penalty: float = 1.0, sparsity: float = 5e-3, steps: int = 120) -> tuple[np.ndarray, float]:
    """Weights and intercept of the model.

    Minimises mean logistic loss, both classes weighing the same, plus ``penalty`` times the mean
    squared change of the score under swapped identities, plus ``sparsity`` times the absolute weights.
    Accelerated proximal gradient steps over features scaled by how often they occur.
    """
    labels = examples["label"].to_numpy(dtype=float)
    weights, bias = np.zeros(FEATURES), 0.0
    if len(set(labels)) < 2:
        return weights, -2.0 if not labels.any() else 2.0
    found = Rows(examples["found"].tolist())
    pairs = examples[examples["swapped"].notna()]
    before, after = Rows(pairs["found"].tolist()), Rows(pairs["swapped"].tolist())
    share = labels.mean()
    each = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) / len(labels)
    seen = np.bincount(found.at, minlength=FEATURES) + np.bincount(after.at, minlength=FEATURES)
    scale = np.where(seen >= 3, 1 / np.sqrt(np.maximum(seen, 1) / len(labels)), 0.0)  # rare ones can't be learned

    def curved(x: np.ndarray) -> np.ndarray:
        """An upper bound of the loss's curvature, applied to ``x``."""
        real = x * scale
        out = found.spread(0.25 * each * found.dot(real))
        if len(pairs):
            change = 2 * penalty / len(labels) * (after.dot(real) - before.dot(real))
            out += after.spread(change) - before.spread(change)
        return out * scale

    probe, size = (seen > 0) / np.sqrt((seen > 0).sum() or 1), 1.0
    for _ in range(12):
        probe = curved(probe)
        size = np.linalg.norm(probe) or 1.0
        probe /= size
    rate = 0.9 / size
    ahead, ahead_bias, t = weights.copy(), bias, 1.0
    for _ in range(steps):
        real = ahead * scale
        slope = each * (1 / (1 + np.exp(-np.clip(found.dot(real) + ahead_bias, -30, 30))) - labels)
        push = found.spread(slope)
        if len(pairs):
            change = 2 * penalty * (after.dot(real) - before.dot(real)) / len(labels)
            push += after.spread(change) - before.spread(change)
        step = ahead - rate * push * scale
        new = np.sign(step) * np.maximum(np.abs(step) - rate * sparsity, 0)
        new_bias = ahead_bias - slope.sum()
        t, last = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead, ahead_bias = new + (last - 1) / t * (new - weights), new_bias + (last - 1) / t * (new_bias - bias)
        weights, bias = new, new_bias
    weights = weights * scale
    # clean texts lie close together: halve their distance to the boundary, as toxic ones may show little evidence;
    # the very highest are left out of this, as they may be labelled wrongly
    clean = np.quantile(found.dot(weights)[labels == 0], 0.999, method="lower") + bias
    return weights, float(bias - min(0.0, clean) / 2)


def train(documents: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED, id_col: str = "doc_id",
          text_col: str = "text") -> tuple[np.ndarray, float]:
    """Train on the labelled documents, or ``most_labelled`` of them picked by hash.

    ``labels`` holds ``toxic`` and the id, in a column named as in ``documents``; others don't matter.
    """
    sample = F.broadcast(materialise(labelled_sample(labels, "toxic", most_labelled, id_col)))
    rows = documents.select(F.col(id_col), F.col(text_col).alias("text")).join(
        sample, F.col(id_col) == F.col("_labelled_id")).select("text", F.col("_label").alias("label"))
    return fit(rows.mapInPandas(_examples, "found binary, swapped binary, label int").toPandas())


def toxicity_of(text: Column, model: tuple[np.ndarray, float]) -> Column:
    """Toxicity of a whole text from 0 to 1.

    It depends on the text's distinct words only. Null and empty texts get the model's base score.
    """
    weights, bias = model
    used = np.flatnonzero(weights)
    known = dict(zip(used.tolist(), weights[used].tolist(), strict=True))

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        worth: dict[str, float] = {}
        numbers = Words()
        for texts in batches:
            sums = []
            for text in texts:
                words = set((text or "").split())
                for w in words.difference(worth):
                    worth[w] = sum(known.get(f, 0.0) for f in numbers[w])
                sums.append(sum(map(worth.__getitem__, words)))
                if len(worth) > 150_000:
                    worth.clear()
                    numbers.clear()
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, dtype=float) + bias, -30, 30))))

    return F.pandas_udf(scores, "double")(text)


def score(documents: DataFrame, model: tuple[np.ndarray, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``score`` (see ``toxicity_of``) and ``predicted`` (1 from 0.5 on) of every document."""
    scored = documents.select(id_col, toxicity_of(F.col(text_col), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def remove_toxic(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that a model trained on ``labels`` doesn't find toxic, with their own columns.

    Each row goes or stays by its own text, whatever its id.
    """
    return documents.where(toxicity_of(F.col(text_col), train(documents, labels, id_col=id_col, text_col=text_col)) < 0.5)
