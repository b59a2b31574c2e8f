"""Jaccard self-join of documents on word shingles by PartEnum signatures.

Sets are banded by size, and each band splits the domain of shingles into parts. Two sets
that are similar enough differ in few elements, so most parts hold the same elements
of both. Each part's content is a signature; a set enumerates just so many of them that two
similar sets must share one. Sets that share a signature are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.llm.common import broadcast_if_small, materialise, text_key
from paysentry.llm.components import connected_components

ODD = np.uint64(0x9E3779B97F4A7C15)
#: A shingle counts as frequent when more than this share of all texts has it, and 8 at least, ...
FREQUENT = 0.00002
#: ... and is marked in a table of this many bits, as large for any input.
MARK_BITS = 24
#: Bits, at least, of a sketch that bounds how much two sets differ.
SKETCH_BITS = 1024
#: So many of a set's shingles, those with the smallest hashes, find most of its relatives ahead of the signatures ...
LEAST = 16
#: ... which are sets with at least about this similarity.
RELATED = 0.2
_SETS = "doc_id long, text_key long, n_shingles long, code long, fine binary, least array<long>, shingle long, texts long"


class Words(dict):
    """64-bit hashes of words. Each task has its own, as workers live on and would keep them."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * ODD
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingles(text: bytes | None, known: Words, words: int = 5) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles.

    Letters A-Z are lower-cased and words part at ASCII white space. A text with fewer than
    ``words`` words has one shingle, one without words none.
    """
    found = (text or b"").lower().split()
    codes = np.fromiter(map(known.__getitem__, found), dtype=np.uint64, count=len(found))
    if not len(codes):
        return codes
    width = min(words, len(codes))
    sums = np.full(len(codes) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        sums = sums * ODD + codes[k:len(codes) - width + 1 + k]
    return np.unique(mix(sums))


def most_apart(size: float, other: float, threshold: float) -> int:
    """In how many elements two sets of these sizes differ at most if they are ``threshold`` similar."""
    return int((size + other) * (1 - threshold) / (1 + threshold) + 1e-9)


def parts_of(band: int, threshold: float) -> int:
    """Into how many parts the sets of up to 2^band elements split the domain.

    More than can differ, and so few that most parts hold several elements; small sets need more, as
    their elements spread less evenly.
    """
    largest = 1 << band
    return max(most_apart(largest, largest, threshold) + 1, largest * 4 if band <= 4 else int(largest / 2.4))


def signatures(found: np.ndarray, threshold: float, frequent: np.ndarray) -> np.ndarray:
    """Signatures of a set of shingle hashes: any set at least ``threshold`` similar shares one.

    Two similar sets differ in at most d elements, so in at most d parts. In any fixed order of part
    contents, the first d + 1 of one set and of the other then have a content in common. Contents with
    several rare shingles come first in that order, as unrelated sets hardly share them, those of frequent
    shingles only come late, and empty parts last. A set near the top of its size band also enumerates the
    parts of the next, where larger partners are.
    """
    n = len(found)
    if not n:
        return found
    common = frequent[found >> np.uint64(67 - MARK_BITS)] >> (found >> np.uint64(64 - MARK_BITS) & np.uint64(7)).astype(np.uint8) & 1
    mixed, out = mix(found + ODD), []
    at = max(0, math.ceil(math.log2(n)))
    while True:
        differ, count = most_apart(n, min(n / threshold, 1 << at), threshold), parts_of(at, threshold)
        part = (found >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)  # rises with the sorted hashes
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        rare = np.add.reduceat(1 - common.astype(np.int64), starts)
        content = np.add.reduceat(mixed, starts)
        names = part[starts]
        order = np.argsort(-np.minimum(rare, 3), kind="stable")[:differ + 1]
        picked = content[order] + mix(names[order] + np.uint64(at << 40))
        if len(order) <= differ:
            empty = np.setdiff1d(np.arange(count, dtype=np.uint64), names)[:differ + 1 - len(order)]
            picked = np.append(picked, mix(empty + np.uint64(at << 40)))
        out.append(mix(picked))
        if n / threshold <= 1 << at:
            return np.concatenate(out)
        at += 1


def sketch(found: np.ndarray, bits: int = SKETCH_BITS) -> bytes:
    """For each slot of the domain, whether a set has an odd number of elements there.

    Sketches of two sets differ in no more bits than the sets do in elements.
    """
    odd = np.bincount((found >> np.uint64(3)).astype(np.int64) % bits, minlength=bits) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def fine_sketch(found: np.ndarray) -> bytes:
    """A sketch with two bits or more for each element."""
    return sketch(found, max(SKETCH_BITS, 1 << (2 * len(found)).bit_length()))


def differing_bits(a: bytes, b: bytes) -> int:
    """In how many bits two fine sketches differ, once the longer is folded to the length of the other."""
    x, y = sorted((np.frombuffer(a, dtype=np.uint64), np.frombuffer(b, dtype=np.uint64)), key=len)
    while len(y) > len(x):
        y = y[:len(y) // 2] ^ y[len(y) // 2:]
    return int(np.bitwise_count(x ^ y).sum())


def likeness(a: bytes, b: bytes, size: int, other: int) -> float:
    """About how similar two sets are, by their fine sketches and sizes."""
    bits = 8 * min(len(a), len(b))
    apart = -bits / 2 * math.log(max(1 - 2 * differing_bits(a, b) / bits, 1 / bits))
    return (size + other - apart) / (size + other + apart)


def may_link(differ: np.ndarray, sizes: np.ndarray, others: np.ndarray, threshold: float) -> np.ndarray:
    """Whether pairs of sets can be similar, by the bits in which their sketches differ and their sizes. Never wrongly denies it."""
    most = (sizes + others) * ((1 - threshold) / (1 + threshold)) + 1e-6
    return (differ <= most) & (np.minimum(sizes, others) >= threshold * np.maximum(sizes, others) - 1e-6)


class Sketches:
    """Fine sketches of several sets, folded to each length that one of them has, so that many pairs are compared at once."""

    def __init__(self, fine: pd.Series):
        words = [np.frombuffer(x, dtype=np.uint64) for x in fine]
        self.length = np.array([len(x) for x in words])
        self.folded = {}
        for length in np.unique(self.length):
            long = self.length >= length
            bits = np.stack([np.bitwise_xor.reduce(words[k].reshape(-1, length)) for k in np.flatnonzero(long)])
            self.folded[length] = np.cumsum(long) - 1, bits

    def differing_bits(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """In how many bits the sketches at the places ``one`` differ from those at ``other``."""
        length, out = np.minimum(self.length[one], self.length[other]), np.zeros(len(one), dtype=np.int64)
        for common in np.unique(length):
            place, bits = self.folded[common]
            pairs = np.flatnonzero(length == common)
            for k in np.array_split(pairs, 1 + len(pairs) * common // 1_000_000):
                out[k] = np.bitwise_count(bits[place[one[k]]] ^ bits[place[other[k]]]).sum(axis=1)
        return out


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Size, code and sketch of each set, and shingles that many texts of a batch have."""
    known = Words()
    for batch in (b[k:k + 2500] for b in batches for k in range(0, len(b), 2500)):
        sets = [shingles(x, known) for x in batch["text"]]
        codes = [int(mix(x + ODD).sum().astype(np.int64)) for x in sets]
        distinct = dict(zip(codes, sets, strict=True))
        yield pd.DataFrame({"doc_id": batch["doc_id"], "text_key": batch["text_key"], "n_shingles": [len(x) for x in sets], "code": codes,
                            "fine": [fine_sketch(x) for x in sets], "least": [x[:LEAST].view(np.int64) for x in sets],
                            "shingle": None, "texts": None})
        found, texts = np.unique(np.concatenate([*distinct.values(), np.zeros(0, np.uint64)]), return_counts=True)
        often = texts > 1
        yield pd.DataFrame({"doc_id": None, "text_key": None, "n_shingles": None, "code": None, "fine": None, "least": None,
                            "shingle": found[often].view(np.int64), "texts": texts[often]})


def _mark_frequent(described: DataFrame, documents: int) -> np.ndarray:
    """Bits for the frequent shingles; their number is bounded by the mean set size over FREQUENT."""
    often = described.where("shingle is not null").groupBy("shingle").agg(F.sum("texts").alias("texts")).where(
        F.col("texts") >= max(8, FREQUENT * documents)).select("shingle").toPandas()["shingle"].to_numpy(dtype=np.int64).view(np.uint64)
    marks = np.zeros(1 << (MARK_BITS - 3), dtype=np.uint8)
    bit = np.left_shift(1, (often >> np.uint64(64 - MARK_BITS) & np.uint64(7)).astype(np.int64)).astype(np.uint8)
    np.bitwise_or.at(marks, (often >> np.uint64(67 - MARK_BITS)).astype(np.int64), bit)
    return marks


def _centres(members: DataFrame) -> DataFrame:
    """For sets with relatives (``code``) the smallest of these that shares one of their least shingles (``hub``).

    Sets without a smaller relative have no row. This finds relatives early and may miss some.
    """
    keys = members.select("code", F.explode("least").alias("key"))
    shared = broadcast_if_small(keys.groupBy("key").agg(F.min("code").alias("hub"), F.count("code").alias("sets")).where("sets > 1").drop("sets"))

    @F.pandas_udf("boolean")
    def related(a: pd.Series, b: pd.Series, size: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([likeness(*x) >= RELATED for x in zip(a, b, size, other, strict=True)], dtype=bool)

    def side(name: str) -> DataFrame:
        return members.select(F.col("code").alias(name), F.col("fine").alias(f"{name}_fine"), F.col("n_shingles").alias(f"{name}_size"))

    pairs = keys.join(shared, "key").where("code <> hub").select("hub", "code").distinct()
    return pairs.join(side("hub"), "hub").join(side("code"), "code").where(
        related("hub_fine", "code_fine", "hub_size", "code_size")).groupBy("code").agg(F.min("hub").alias("hub")).select("hub", "code")


def _share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the signatures dealt to a task: a set (``hub``) with each of those around it that share one, once.

    A third column names the hub that a set is known to be around, if any. The smallest set of a signature
    chooses: its known hub, or else itself. Sets known to be around the same one are left out.
    """
    held = []
    for b in batches:
        code = b.column(1).to_numpy()
        held.append((b.column(0).to_numpy(), code, b.column(2).fill_null(0).to_numpy() if b.num_columns > 2 else np.zeros_like(code)))
    if not sum(len(x[0]) for x in held):
        return
    signature, code, known = (np.concatenate(x) for x in zip(*held, strict=True))
    held.clear()
    order = np.lexsort((code, signature))
    signature, code, known = signature[order], code[order], known[order]
    known = np.where(known == 0, code, known)
    starts = np.flatnonzero(np.append(True, signature[1:] != signature[:-1]))
    hub = np.repeat(known[starts], np.diff(np.append(starts, len(signature))))
    new = (code != hub) & (known != hub)
    found = pd.DataFrame({"hub": hub[new], "code": code[new]}).drop_duplicates()
    for at in range(0, len(found), 100_000):
        yield pa.RecordBatch.from_pandas(found[at:at + 100_000], preserve_index=False)


def _same(id_col: str, key_col: str) -> Column:
    """Whether a document is the one that ``_id`` and ``_key`` name."""
    return (F.col(id_col) == F.col("_id")) & (F.col(key_col) == F.col("_key"))


def _once(documents: DataFrame, repeated: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """One row of each document in ``repeated`` (``_id``, ``_key``), and all other rows; only repeated ones are shuffled."""
    if repeated.isEmpty():
        return documents
    one = documents.join(repeated, _same(id_col, key_col), "left_semi").dropDuplicates([id_col, key_col])
    return documents.join(repeated, _same(id_col, key_col), "left_anti").unionByName(one)


def _compare(documents: DataFrame, members: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """The pairs of codes (``a``, ``b``) whose sets are at least ``threshold`` similar.

    ``members``: one text for each code; ``documents`` has it once. Sketches rule out most pairs; only the texts of the others are read again.
    """
    def side(name: str) -> DataFrame:
        return members.select(F.col("code").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("doc_id", "text_key", "n_shingles", "fine")])

    @F.pandas_udf("boolean")
    def possible(a: pd.Series, b: pd.Series, size: pd.Series, other: pd.Series) -> pd.Series:
        differ = np.array([differing_bits(x, y) for x, y in zip(a, b, strict=True)])
        return pd.Series(may_link(differ, size.to_numpy(), other.to_numpy(), threshold))

    likely = materialise(pairs.join(side("a"), "a").join(side("b"), "b").where(
        possible("a_fine", "b_fine", "a_n_shingles", "b_n_shingles")).select(
            "a", "b", "a_doc_id", "b_doc_id", "a_text_key", "b_text_key"))
    wanted = broadcast_if_small(likely.select(F.col("a").alias("code"), F.col("a_doc_id").alias("_id"), F.col("a_text_key").alias("_key")).union(
        likely.select("b", "b_doc_id", "b_text_key")).distinct())

    @F.pandas_udf("binary")
    def elements(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = Words()
        for texts in batches:
            yield pd.Series([shingles(x, known).tobytes() for x in texts], dtype=object)

    sets = documents.join(wanted, _same("doc_id", "text_key")).select("code", elements("text").alias("elements"))

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b, strict=True):
            x, y = np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(both >= threshold * (len(x) + len(y) - both) - 1e-9)
        return pd.Series(out, dtype=bool)

    return likely.select("a", "b").join(sets.select(F.col("code").alias("a"), F.col("elements").alias("x")), "a").join(
        sets.select(F.col("code").alias("b"), F.col("elements").alias("y")), "b").where(similar("x", "y")).select("a", "b")


def _deal(placed: DataFrame, members: DataFrame) -> DataFrame:
    """Deal the sets around each hub to buckets, so that any two of them meet in one; left out are hubs whose sets are all in one group.

    The sets of a hub with many are split into blocks, and each two blocks make a bucket. So a bucket grows with
    the square root of their number, and many tasks share them.
    """
    torn = broadcast_if_small(placed.groupBy("hub").agg(
        F.min("component").alias("x"), F.max("component").alias("y"), F.ceil(F.sqrt(F.count("code")) / 8).cast("int").alias("blocks")).where(
        "x <> y").select("hub", "blocks"))
    own = F.pmod("code", "blocks").cast("int")
    return placed.join(torn, "hub").join(members.select("code", "n_shingles", "fine"), "code").withColumn("block", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.xxhash64("hub", F.least("block", "other"), F.greatest("block", "other")).alias("bucket"),
        F.when(F.col("block") == F.col("other"), -1).when(F.col("block") < F.col("other"), 0).otherwise(1).alias("side"),
        "code", "component", "n_shingles", "fine")


def _pair_up(threshold: float, nearest: bool):
    """Pairs of a bucket's members in different groups that sketches allow, bucket by bucket in sorted rows.

    Members on the same ``side`` of a bucket meet in another one, unless it is -1.
    ``nearest``: for each member only the one with the closest sketch, and only from the smaller group to the larger.
    """

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def check(rows: pd.DataFrame) -> pd.DataFrame:
            bucket, side, code, group, size = (rows[c].to_numpy() for c in ("bucket", "side", "code", "component", "n_shingles"))
            sketches, out = Sketches(rows["fine"]), []
            least, partner = np.full(len(rows), np.inf), np.full(len(rows), -1)
            at, ahead = np.arange(len(rows)), 0
            while len(at):
                ahead += 1
                at = at[at + ahead < len(rows)]
                at = at[bucket[at] == bucket[at + ahead]]
                i = at[(group[at] != group[at + ahead]) & ((side[at] < 0) | (side[at] != side[at + ahead]))]
                i = i[may_link(np.zeros(len(i)), size[i], size[i + ahead], threshold)]
                differ = sketches.differing_bits(i, i + ahead)
                may = may_link(differ, size[i], size[i + ahead], threshold)
                k, differ = i[may], differ[may]
                if not nearest:
                    out.append(np.stack([code[k], code[k + ahead]], axis=1))
                    continue
                for x, y in ((k, k + ahead), (k + ahead, k)):
                    closer = differ < least[x]
                    least[x[closer]], partner[x[closer]] = differ[closer], y[closer]
            if nearest:
                here = rows.groupby(["bucket", "component"])["code"].transform("size").to_numpy()
                k = np.flatnonzero(partner >= 0)
                k = k[here[k] <= here[partner[k]]]
                out.append(np.stack([code[k], code[partner[k]]], axis=1))
            found = np.concatenate([np.zeros((0, 2), dtype=np.int64), *out])
            return pd.DataFrame(np.unique(np.sort(found, axis=1), axis=0), columns=["a", "b"])

        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            whole = rest["bucket"] != rest["bucket"].iloc[-1]  # the last bucket may go on in the next batch
            if whole.any():
                yield check(rest[whole])
                rest = rest[~whole]
        if rest is not None:
            yield check(rest)

    return pairs


def _group(documents: DataFrame, threshold: float, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Groups of near duplicates, and the documents that have several rows (``_id``, ``_key``).

    A row of the first for each of ``documents``: ``doc_id``, ``text_key``, ``n_shingles``, ``component_id`` and
    ``first`` (whether the group has no smaller id, nor a smaller key with this id).
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"),
                             text_key(F.col(text_col)).alias("text_key"))
    described = materialise(texts.mapInPandas(_describe, _SETS))
    sets = described.where("shingle is null").drop("shingle", "texts")
    repeated = broadcast_if_small(sets.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).count().where(
        "count > 1 and _id is not null").drop("count"))
    single = _once(texts, repeated, "doc_id", "text_key")
    marks = _mark_frequent(described, sets.count())
    members = materialise(sets.where("n_shingles > 0").groupBy("code").agg(
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_key"))).alias("least"),
        F.first("n_shingles").alias("n_shingles"), F.first("fine").alias("fine"), F.first("least").alias("shingles")).select(
        "code", "least.doc_id", "least.text_key", "n_shingles", "fine", F.col("shingles").alias("least")))
    near = materialise(_centres(members))
    known = broadcast_if_small(sets.select("text_key", "code").join(near, "code").groupBy("text_key").agg(F.min("hub").alias("hub")))

    def rows(codes: list[int], found: list[np.ndarray], hubs: list[int]) -> pd.DataFrame:
        each = [len(x) for x in found]
        return pd.DataFrame({"signature": np.concatenate(found).view(np.int64), "code": np.repeat(codes, each), "hub": np.repeat(hubs, each)})

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        known = Words()
        for batch in batches:
            codes, found, hubs = [], [], []
            for text, hub in zip(batch["text"], batch["hub"], strict=True):
                elements = shingles(text, known)
                code = int(mix(elements + ODD).sum().astype(np.int64))
                if len(elements) and code not in seen:
                    seen.add(code)
                    codes.append(code)
                    found.append(signatures(elements, threshold, marks))
                    hubs.append(hub)
                if len(codes) == 1000:
                    yield rows(codes, found, hubs)
                    codes, found, hubs = [], [], []
            if codes:
                yield rows(codes, found, hubs)

    signed = texts.join(known, "text_key", "left").select("text", F.coalesce("hub", F.lit(0)).alias("hub")).mapInPandas(
        sign, "signature long, code long, hub long")
    around = materialise(signed.repartition("signature").mapInArrow(_share, "hub long, code long").union(near).distinct())
    links = materialise(_compare(single, members, around.toDF("a", "b"), threshold))
    for nearest in (True, False):
        groups = connected_components(links)
        # sets that share a signature are around the same hub; all were compared with it already
        placed = around.join(groups, F.col("code") == F.col("node"), "left").select("hub", "code", F.coalesce("component", "code").alias("component"))
        open_pairs = _deal(placed, members).repartition("bucket").sortWithinPartitions("bucket").mapInPandas(
            _pair_up(threshold, nearest), "a long, b long").distinct()
        links = materialise(links.union(_compare(single, members, open_pairs, threshold)))
    linked = materialise(members.select("code", "doc_id", "text_key").join(connected_components(links), F.col("code") == F.col("node")).select(
        "code", "component", "doc_id", "text_key"))
    least = broadcast_if_small(linked.where("doc_id is not null").groupBy("component").agg(
        F.min(F.struct("doc_id", "text_key")).alias("least")))
    of_code = members.select(F.col("code").alias("of"), F.struct("doc_id", "text_key").alias("own")).join(
        linked.join(least, "component").select("code", "least"), F.col("of") == F.col("code"), "left").select(
        "of", F.coalesce("least", "own").alias("least"))
    grouped = sets.select("doc_id", "text_key", "n_shingles", "code").join(of_code, F.col("code") == F.col("of"), "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("least.doc_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("least") == F.struct("doc_id", "text_key"), F.lit(True)).alias("first"))
    return grouped, repeated


def near_duplicates(documents: DataFrame, threshold: float = 0.75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``threshold`` on 5-word shingles.

    Returns a row per document: ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id reachable by
    links, itself included). No pair of similar sets is missed. Equal sets count as one from the start. All
    sets with a common signature are first compared with the smallest of them; where that leaves several
    groups, members are compared with the most alike of another group, and then all members of groups
    that are still apart, unless sketches rule them out. Null and empty texts and
    those without words link with nothing. Ids are integers. Different texts that share an id are
    compared and linked each on its own; if it is the smallest of both their groups, these have the same ``component_id``.
    """
    return _group(documents, threshold, id_col, text_col)[0].select("doc_id", "n_shingles", "component_id")


def keep_one(documents: DataFrame, threshold: float = 0.75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document with the smallest id of each near-duplicate group, with its own columns.

    Of rows that repeat both id and text one stays. Of different texts that share an id, only copies go.
    """
    grouped, repeated = _group(documents, threshold, id_col, text_col)
    copies = broadcast_if_small(grouped.where(~F.col("first")).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct())
    keyed = documents.withColumn("_text_key", text_key(F.col(text_col)))
    kept = keyed.join(copies, _same(id_col, "_text_key"), "left_anti")
    return _once(kept, repeated, id_col, "_text_key").drop("_text_key")
