"""Finding secrets in texts: known spellings by pattern, others by how their characters follow each other.

Passwords behind a name, access keys and long hex strings are told by patterns. Any other long string is scored by two character
Markov models, one of random strings and one of ordinary identifiers: where the first explains the string far better, it is reported
as well. Both are counted over labelled samples, which a corpus gives by itself: what the patterns find, and all its other words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of secrets, in the order in which those at one place are listed.
KINDS = ("assign", "access", "hex", "random")
_ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Strings that the models learn from, and those long enough to be judged.
_WORD = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9][A-Za-z0-9+/_-]{7,}={0,2}")
LEAST_JUDGED = 20
SPANS = "array<struct<kind: string, start: int, end: int>>"


def known_secrets(text: str) -> list[tuple[int, int, str]]:
    """``start``, kind by its number in KINDS and ``end`` of secrets in known spellings, in order."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGNED.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), kind, m.end()) for kind, pattern in ((1, _ACCESS), (2, _HEX)) for m in pattern.finditer(text)]
    return sorted(found)


def _others(text: str, known: list[tuple[int, int, int]], least: int) -> Iterator[tuple[int, int]]:
    """Places of the other strings of at least ``least`` characters; those that touch a known secret are left out."""
    covered, at = [(a, b) for a, _, b in known], 0
    for m in _WORD.finditer(text):
        if m.end() - m.start() < least:
            continue
        while at < len(covered) and covered[at][1] <= m.start():
            at += 1
        if not any(a < m.end() and m.start() < b for a, b in covered[at:at + len(KINDS)]):
            yield m.span()


def labelled_strings(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Samples for ``train`` from a corpus: ``strings`` (one a line) and ``secret``.

    Random are the long hex strings that the patterns find, each also spelled in base64, as secrets come in both; ordinary
    are all other strings of eight characters or more. At most two rows for each document.
    """

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = text or ""
                known = known_secrets(text)
                rows.append(("\n".join(text[a:b] for a, b in _others(text, known, 8)), False))
                if hexes := [text[a:b] for a, kind, b in known if kind == 2]:
                    rows.append(("\n".join(hexes), True))
            yield pd.DataFrame(rows, columns=["strings", "secret"])

    found = documents.select(F.col(text_col).alias("text")).mapInPandas(label, "strings string, secret boolean")
    spelled = F.array_join(F.transform(F.split("strings", "\n"), lambda x: F.base64(F.unhex(x))), "\n")
    return found.select(F.when(F.col("secret"), F.concat_ws("\n", "strings", spelled)).otherwise(F.col("strings")).alias("strings"), "secret")


@dataclass(frozen=True)
class Model:
    """``gain``: log-likelihood ratio, random over ordinary, of each character after each other; reported from ``least`` in all."""

    gain: np.ndarray
    least: float

    def ratio(self, string: str) -> float:
        codes = np.frombuffer(f"\n{string}\n".encode("ascii"), dtype=np.uint8)
        return float(self.gain[codes[:-1], codes[1:]].sum())


def _log_transitions(counts: np.ndarray, weight: float = 50.0) -> np.ndarray:
    """Log probability of each character after each other; rare pairs lean on how frequent the character is by itself."""
    alone = (counts.sum(axis=0) + 0.5) / (counts.sum() + 64)
    return np.log((counts + weight * alone) / (counts.sum(axis=1, keepdims=True) + weight))


def train(samples: DataFrame, caution: float = 10.0) -> Model | None:
    """Count both models over all ``samples`` (``strings``: ASCII strings, one a line; ``secret``).

    A string is reported when the evidence of its characters outweighs by e^``caution`` how much rarer random strings are than ordinary ones.
    Without samples of both kinds there is no model.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = np.zeros(2 << 14, dtype=np.int64)
        for batch in batches:
            for secret in (False, True):
                of = batch.loc[batch["secret"] == secret, "strings"]
                codes = np.frombuffer(("\n" + "\n".join(x for x in of if x) + "\n").encode("ascii", "replace"), dtype=np.uint8).astype(np.int64)
                kept = (codes[:-1] != 10) | (codes[1:] != 10)
                pairs += np.bincount((codes[:-1] << 7 | codes[1:])[kept] + (secret << 14), minlength=2 << 14)
        used = np.flatnonzero(pairs)
        yield pd.DataFrame({"pair": used, "times": pairs[used]})

    counts = np.zeros(2 << 14)
    for pair, times in samples.mapInPandas(count, "pair long, times long").groupBy("pair").agg(F.sum("times")).collect():
        counts[pair] = times
    ordinary, random = counts.reshape(2, 128, 128)
    strings = ordinary[10].sum(), random[10].sum()  # every string begins behind a line feed
    if not all(strings):
        return None
    return Model(_log_transitions(random) - _log_transitions(ordinary), caution + max(0.0, float(np.log(strings[0] / strings[1]))))


def find_secrets(documents: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``spans`` (kind, start, end in code points) of every whole text, by start and kind.

    Spans of kind ``random`` come from ``model`` and never overlap others. Null and empty texts have none. There
    is a row for each row of ``documents``, whatever ids repeat or lack.
    """

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = []
            for text in texts:
                text = text or ""
                known = found = known_secrets(text)
                if model:
                    found = sorted(known + [(a, 3, b) for a, b in _others(text, known, LEAST_JUDGED) if model.ratio(text[a:b]) >= model.least])
                out.append([{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b in found])
            yield pd.Series(out, dtype=object)

    return documents.select(id_col, F.pandas_udf(scan, SPANS)(text_col).alias("spans"))
