"""Byte-pair encoding of whole texts with a given vocabulary, and decoding.

Each piece of a text is merged with a segment tree over the ranks of its adjacent
pairs: the root holds the leftmost pair of lowest rank, and a merge updates at most
three leaves and the nodes above them. A piece of n symbols so takes O(n log n) steps,
also when it is a word of a megabyte.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_PAIR = 1 << 62
#: White space as the vocabulary's own rules see it (U+001C to U+001F are not).
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Words whose ids each worker process remembers.
REMEMBERED = 300_000
#: Longest pieces that are merged many at a time.
MOST_TOGETHER = 64
#: Texts whose new words are merged together.
TOGETHER = 500


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def ragged(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """The runs ``picks`` of ``flat``, one after another."""
    count = sizes[picks]
    return flat[np.repeat(starts[picks] - np.cumsum(count) + count, count) + np.arange(count.sum())]


class PairMerger:
    """Merges lists of symbol ids by pair ranks, many lists at a time."""

    def __init__(self, pairs: list[tuple[int, int, int]]):
        """``pairs``: (left id, right id, merged id) in order of rank."""
        left, right, merged = np.array(pairs, dtype=np.int64).reshape(-1, 3).T
        codes = left << 32 | right
        self.rank = np.argsort(codes, kind="stable")
        self.codes, self.merged = np.append(codes[self.rank], NO_PAIR), merged
        self.by_pair = dict(zip(codes.tolist(), range(len(codes)), strict=True))

    def _leaf(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Rank and place of pairs in one number: the least is the leftmost of lowest rank."""
        codes = left << 32 | right
        at = np.searchsorted(self.codes, codes)
        found = (self.codes[at] == codes) & (left >= 0) & (right >= 0)
        return np.where(found, self.rank[np.minimum(at, len(self.rank) - 1)] << 32 | place, NO_PAIR)

    def merge(self, flat: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge pieces that stand one after another in ``flat``; returns them in the same form.

        Pieces of like length share one array of trees; a long piece has a tree of its own.
        """
        starts = np.cumsum(sizes) - sizes
        widths = np.maximum(2, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(int))
        order, parts, counts = [], [], []
        for width in np.unique(widths):
            of = np.flatnonzero(widths == width)
            if width > MOST_TOGETHER:
                merged = [np.array(self._merge_long(flat[starts[k]:starts[k] + sizes[k]].tolist())) for k in of]
                parts, counts = parts + merged, counts + [[len(x)] for x in merged]
            else:
                ids = np.full((len(of), width + 2), -1, dtype=np.int64)  # symbol i stands at i + 1, between two ends
                ids[:, 1:-1][np.arange(width) < sizes[of, None]] = ragged(flat, starts, sizes, of)
                self._merge_even(ids)
                parts.append(ids[ids >= 0])
                counts.append((ids >= 0).sum(axis=1))
            order.append(of)
        if not order:
            return flat, sizes
        order, counts = np.concatenate(order), np.concatenate(counts)
        back = np.argsort(order)
        return ragged(np.concatenate(parts), np.cumsum(counts) - counts, counts, back), counts[back]

    def _merge_even(self, ids: np.ndarray) -> None:
        """Merge rows of one width in place, one merge in each row at a time; merged symbols leave a -1."""
        n, width = len(ids), ids.shape[1] - 2
        tree = np.full((n, 2 * width), NO_PAIR, dtype=np.int64)
        tree[:, width:] = self._leaf(ids[:, 1:-1], ids[:, 2:], np.arange(width))
        half = width
        while half > 1:
            tree[:, half // 2:half] = np.minimum(tree[:, half:2 * half:2], tree[:, half + 1:2 * half:2])
            half //= 2
        after = np.tile(np.arange(1, width + 3), (n, 1))
        before = after - 2
        rows = np.flatnonzero(tree[:, 1] != NO_PAIR)
        while len(rows):
            best = tree[rows, 1]
            i = (best & 0xFFFFFFFF) + 1
            j = after[rows, i]
            h, k = before[rows, i], after[rows, j]
            ids[rows, i], ids[rows, j] = self.merged[best >> 32], -1
            after[rows, i], before[rows, k] = k, i
            pairs = self._leaf(np.stack([ids[rows, h], ids[rows, i]]), np.stack([ids[rows, i], ids[rows, k]]),
                               np.stack([h, i]) - 1)
            tree[rows, j - 1 + width] = NO_PAIR
            tree[rows, np.maximum(h - 1, 0) + width] = pairs[0]  # without a left neighbour this is the place of i
            tree[rows, i - 1 + width] = pairs[1]
            node = np.stack([j, i, np.maximum(h, 1)]) - 1 + width
            while node[0, 0] > 1:
                node >>= 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            rows = rows[tree[rows, 1] != NO_PAIR]

    def _merge_long(self, ids: list[int]) -> list[int]:
        """Merge one long piece."""
        n, pairs = len(ids), self.by_pair
        width = 1 << (n - 1).bit_length()
        tree = [NO_PAIR] * width + self._leaf(np.array(ids), np.array(ids[1:] + [-1]), np.arange(n)).tolist()
        tree += [NO_PAIR] * (2 * width - len(tree))
        for i in range(width - 1, 0, -1):
            tree[i] = min(tree[2 * i], tree[2 * i + 1])
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def put(i: int, left: int, right: int) -> None:
            rank = pairs.get(left << 32 | right)
            tree[i + width] = NO_PAIR if rank is None else rank << 32 | i
            i += width
            while i > 1:
                i >>= 1
                tree[i] = min(tree[2 * i], tree[2 * i + 1])

        while tree[1] != NO_PAIR:
            i = tree[1] & 0xFFFFFFFF
            j = after[i]
            ids[i], ids[j] = int(self.merged[tree[1] >> 32]), -1
            k, h = after[j], before[i]
            after[i] = k
            put(j, -1, -1)
            put(i, ids[i], ids[k] if k < n else -1)
            if k < n:
                before[k] = i
            if h >= 0:
                put(h, ids[h], ids[i])
        return [x for x in ids if x >= 0]


class WordEncoder:
    """Encodes and decodes texts with a word-end BPE vocabulary file (``tokenizers`` JSON).

    Texts are NFC-normalised and lower-cased, white space is dropped, and the last symbol
    of each piece carries the word-end mark. Special tokens inside a text keep their ids.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, self.end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.merger = PairMerger([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs])
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols])
        self.last = np.array([vocab[s + self.end] for s in symbols])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (vocab | self.special).items()}
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(pattern.replace(r"\s", SPACE)).findall
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.spaces = regex.compile(f"[{SPACE}]+").split
        self.odd_split = re.compile("[\x1c-\x1f]").search  # str.split takes these for white space as well
        self.forget()

    def forget(self) -> None:
        """Remember the special tokens only. Word number n has ``sizes[n]`` ids from ``starts[n]`` on in ``flat``."""
        self.numbers = {x: n for n, x in enumerate(self.special)}
        self.flat = np.array(list(self.special.values()), dtype=np.int32)
        self.sizes = np.ones(len(self.special), dtype=np.int64)
        self.starts = np.arange(len(self.special))

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of runs of characters without white space."""
        # character by character: a capital sigma has one small form here, also at a word's end
        lower = "\n".join(words).replace("Σ", "σ").lower().split("\n")
        split = [(word,) if word.isalpha() else self.pieces(word) for word in lower]
        pieces = list(chain.from_iterable(split))
        numbers = {piece: n for n, piece in enumerate(dict.fromkeys(pieces))}
        picks = np.fromiter(map(numbers.__getitem__, pieces), dtype=np.int64, count=len(pieces))
        data = np.frombuffer("".join(f"{piece}\n" for piece in numbers).encode("utf-8"), dtype=np.uint8)
        breaks = np.flatnonzero(data == ord("\n"))  # no piece holds white space
        sizes = np.diff(breaks, prepend=-1) - 1
        ends = np.zeros(len(data), dtype=bool)
        ends[breaks - 1] = True
        symbols, ends = np.delete(data, breaks), np.delete(ends, breaks)
        ids, sizes = self.merger.merge(np.where(ends, self.last[symbols], self.inner[symbols]), sizes)
        ids = ragged(ids, np.cumsum(sizes) - sizes, sizes, picks)
        upto = np.append(0, np.cumsum(sizes[picks]))
        edges = upto[np.append(0, np.cumsum(np.fromiter(map(len, split), dtype=np.int64, count=len(split))))]
        self.numbers.update(zip(words, range(len(self.numbers), len(self.numbers) + len(words)), strict=True))
        self.starts = np.append(self.starts, len(self.flat) + edges[:-1])
        self.sizes = np.append(self.sizes, np.diff(edges))
        self.flat = np.append(self.flat, ids.astype(np.int32))

    def _words(self, text: str) -> list[str]:
        """The runs between white space; special tokens stand alone."""
        out: list[str] = []
        for part in self.specials(text) if "<|" in text else (text,):
            if part in self.special:
                out.append(part)
            else:
                part = unicodedata.normalize("NFC", part)
                out += self.spaces(part) if self.odd_split(part) else part.split()
        return out

    def encode_many(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text. The texts' new words are merged together."""
        words = [self._words(x) for x in texts]
        if len(self.numbers) > REMEMBERED:
            self.forget()
        if new := set().union(*words).difference(self.numbers):
            self._learn(list(new))
        number = self.numbers.__getitem__
        return [ragged(self.flat, self.starts, self.sizes, np.fromiter(map(number, each), dtype=np.int64, count=len(each)))
                for each in words]

    def encode(self, text: str) -> list[int]:
        return self.encode_many([text])[0].tolist()

    def decode(self, ids: list[int]) -> str:
        """The tokens with one space between them, special ones included."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def load(path: str) -> WordEncoder:
    """One encoder for each vocabulary file and worker process."""
    return WordEncoder(path)


def default_vocabulary() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_documents(documents: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text: the id and ``ids`` (array of int). Null texts are empty and have no ids.

    ``vocabulary`` must be readable under the same path on every executor.
    """

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = load(vocabulary)
        for texts in batches:
            texts, ids = [x or "" for x in texts], []
            for k in range(0, len(texts), TOGETHER):
                ids += encoder.encode_many(texts[k:k + TOGETHER])
            yield pd.Series(ids, dtype=object)
        encoder.forget()  # workers live on, and would keep the words while they do other work

    return documents.select(id_col, F.pandas_udf(encode, "array<int>")(text_col).alias("ids"))


def decode_documents(encoded: DataFrame, vocabulary: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the text that the ids in ``ids_col`` stand for; null ids give an empty text."""

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = load(vocabulary)
        for ids in batches:
            yield pd.Series([encoder.decode([] if x is None else x.tolist()) for x in ids], dtype=object)

    return encoded.withColumn("decoded", F.pandas_udf(decode, "string")(ids_col))


def digest_codes(documents: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text and keep what identifies the result.

    Returns the id, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by a space) and
    ``decoded_sha256`` (of the decoded text). Only a few hundred texts' ids are held at a time.
    """

    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = load(vocabulary)
        decimal = list(map(str, range(max(encoder.tokens) + 1)))
        for texts in batches:
            out = []
            for k in range(0, len(texts), TOGETHER):
                for ids in encoder.encode_many([x or "" for x in texts.iloc[k:k + TOGETHER]]):
                    ids = ids.tolist()
                    written = " ".join(map(decimal.__getitem__, ids)).encode()
                    out.append((len(ids), sha256(written).hexdigest(), sha256(encoder.decode(ids).encode()).hexdigest()))
            yield pd.DataFrame(out, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
        encoder.forget()

    codes = F.pandas_udf(digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")
    return documents.select(id_col, codes(text_col).alias("codes")).select(id_col, "codes.*")
