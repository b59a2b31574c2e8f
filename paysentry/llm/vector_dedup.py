"""Near-duplicate vectors by exact threshold pairs over cover trees.

Vectors are dealt to cells around centres, and cells into blocks of bounded size. Two
blocks meet in one task unless their covering radii show that no pair can be close
enough. There each block becomes a cover tree whose radii halve from level to level, and both
trees are walked together: a pair of nodes is dropped when even its nearest vectors
are too far apart, linked as a whole when its farthest are near enough, and opened
otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.llm.common import materialise
from paysentry.llm.components import connected_components

#: Vectors or nodes that are compared with others in one array step.
TOGETHER = 512
MOST_CENTRES = 512
_FOUND = "vec_id long, links long, near long"
SLACK = 1e-9
#: Room for rounding in distances that come from products.
ROUNDING = 1e-6


def cosine_at(distance: float) -> float:
    """Cosine of two unit vectors that are ``distance`` apart."""
    return 1 - distance * distance / 2


class CoverTree:
    """Nested covers of unit vectors: the children of a node are vectors of it that cover all others within half its level's radius.

    The first cover has half the radius ``reach`` within which links are searched, as wider ones hardly ever rule out a pair.

    Every vector that no centre covers becomes one itself, down to single vectors. ``rows`` orders the vectors so that
    each node is a slice of it; ``radii`` holds how far its farthest vector really lies from the centre, 0 for a single one.
    """

    def __init__(self, points: np.ndarray, reach: float):
        self.points, self.rows = points, np.arange(len(points))
        self.centres, self.radii, self.slices, self.children = [], [], [], []
        todo = [(0, len(points), reach, -1)] if len(points) else []
        while todo:
            start, end, level, parent = todo.pop()
            node, held = len(self.centres), self.rows[start:end]
            if parent >= 0:
                self.children[parent].append(node)
            radius = float(np.linalg.norm(points[held] - points[held[0]], axis=1).max())
            self.centres.append(int(held[0]))
            self.radii.append(radius)
            self.slices.append((start, end))
            self.children.append([])
            if radius < SLACK:
                continue
            while level / 2 >= radius:  # levels at which the node has no child but itself
                level /= 2
            owner = self._cover(held, level / 2)
            order = np.argsort(owner, kind="stable")  # a centre comes first among its own
            self.rows[start:end] = held[order]
            edges = np.append(np.flatnonzero(np.diff(owner[order], prepend=-1)), end - start) + start
            todo += [(int(x), int(y), level / 2, node) for x, y in zip(edges[:-1], edges[1:], strict=True)]
        self.nodes = np.array(self.centres, dtype=np.int64)
        self.spread = np.array(self.radii)

    def _cover(self, held: np.ndarray, radius: float) -> np.ndarray:
        """For each vector the number of the centre that covers it; the first in order that no centre covers is the next."""
        owner, centres = np.full(len(held), -1), []
        for at in range(0, len(held), TOGETHER):
            part = self.points[held[at:at + TOGETHER]]
            mine = owner[at:at + TOGETHER]
            if centres:
                alike = part @ self.points[centres].T
                near = alike.argmax(axis=1)
                covered = alike[np.arange(len(part)), near] >= cosine_at(radius)
                mine[covered] = near[covered]
            left = np.flatnonzero(mine < 0)
            close = part[left] @ part[left].T >= cosine_at(radius)
            for k, x in enumerate(left):
                if mine[x] < 0:
                    new = left[close[k] & (mine[left] < 0)]
                    mine[new] = mine[x] = len(centres)
                    centres.append(int(held[at + x]))
        return owner


class Groups:
    """Connected groups of numbered items; ``label`` always holds an item's smallest member."""

    def __init__(self, count: int):
        self.label = np.arange(count)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        a, b = self.label[a], self.label[b]
        differ = a != b
        for x, y in np.unique(np.stack([a[differ], b[differ]], axis=1), axis=0) if differ.any() else ():
            x, y = sorted((self.label[x], self.label[y]))
            if x != y:
                self.label[self.label == y] = x


def link_block(left: np.ndarray, right: np.ndarray | None, copies: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links among unit vectors: between ``left`` and ``right``, or within ``left`` if that is all.

    ``copies`` weighs each vector of left, then right. Returns for each the weight that it links
    to (without itself) and the first vector of its group.
    """
    reach = math.sqrt(max(0.0, 2 - 2 * threshold))
    one = CoverTree(left, reach)
    two = one if right is None else CoverTree(right, reach)
    shift = 0 if right is None else len(left)
    links, groups = np.zeros(len(copies), dtype=np.int64), Groups(len(copies))

    def link(x: np.ndarray, y: np.ndarray) -> None:
        """Compare all vectors x of one node with all y of the other."""
        for p in range(0, len(x), TOGETHER):
            part = x[p:p + TOGETHER]
            close = left[part] @ two.points[y].T >= threshold
            if right is None:
                close &= part[:, None] != y
            links[part] += close @ copies[y + shift]
            if x is not y:
                links[y + shift] += copies[part] @ close
            at = np.nonzero(close)
            groups.join(part[at[0]], y[at[1]] + shift)

    todo = [(0, 0)] if len(left) and (right is None or len(right)) else []
    while todo:
        i, j = todo.pop()
        same = right is None and i == j
        mine, others = np.array(one.children[i] or [i]), np.array(two.children[j] or [j])
        if same and not one.children[i]:
            held = one.rows[slice(*one.slices[i])]
            link(held, held)
            continue
        for p in range(0, len(mine), TOGETHER):
            part = mine[p:p + TOGETHER]
            alike = left[one.nodes[part]] @ two.points[two.nodes[others]].T
            widest = one.spread[part].max() + two.spread[others].max() + reach + ROUNDING
            a, b = np.nonzero(alike >= cosine_at(widest))
            apart, spread = np.sqrt(np.maximum(2 - 2 * alike[a, b], 0)), one.spread[part[a]] + two.spread[others[b]]
            near = apart <= spread + reach + ROUNDING  # even the nearest vectors of all other pairs are too far apart
            if same:
                near &= part[a] <= others[b]
            inside = apart + spread < reach - ROUNDING
            for x, y, whole in zip(part[a[near]].tolist(), others[b[near]].tolist(), inside[near].tolist(), strict=True):
                if right is None and x == y:
                    todo.append((x, y))
                elif not one.children[x] and not two.children[y] or whole:
                    link(one.rows[slice(*one.slices[x])], two.rows[slice(*two.slices[y])])
                else:
                    todo.append((x, y))
    return links, groups.label


def unit_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per distinct usable vector: ``vec_id`` (the smallest of its copies), ``copies`` and ``vector`` of length 1."""
    real = F.transform(vector_col, lambda x: x.cast("double"))
    bad = F.exists(real, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    distinct = vectors.where(F.col(vector_col).isNotNull() & ~bad & F.exists(vector_col, lambda x: x != 0)).groupBy(
        F.col(vector_col).alias("original")).agg(F.min(id_col).alias("vec_id"), F.count("*").alias("copies"))

    def scale(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = []
            for x in batch:
                x = x.astype(float) / np.abs(x).max()
                out.append(x / np.linalg.norm(x))
            yield pd.Series(out, dtype=object)

    return distinct.withColumn("vector", F.pandas_udf(scale, "array<double>")("original"))


def _deal(vectors: DataFrame, threshold: float, block: int) -> DataFrame:
    """Copy each vector to every pair of blocks (``one`` <= ``two``) in which it may have links.

    ``second`` tells that it belongs to the second block. Centres are a bounded sample of the vectors.
    """
    count = vectors.count()
    centres = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(
        min(MOST_CENTRES, max(1, count // block))).select("vector").toPandas()["vector"]
    centres = [np.array(x) for x in centres]

    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, cells, apart = batch.map(len).to_numpy(), np.zeros(len(batch), np.int32), np.zeros(len(batch))
            for size in np.unique(sizes):  # centres of another length are never nearest; without any the first cell takes all
                own = [k for k, c in enumerate(centres) if len(c) == size]
                at = np.flatnonzero(sizes == size)
                apart[at] = np.inf
                for part in np.array_split(at, -(-len(at) // TOGETHER)) if own else ():
                    points, middle = np.stack(batch.iloc[part]), np.stack([centres[k] for k in own])
                    near = (points @ middle.T).argmax(axis=1)
                    cells[part], apart[part] = np.array(own)[near], np.linalg.norm(points - middle[near], axis=1)
            yield pd.DataFrame({"cell": cells, "apart": apart})

    placed = materialise(vectors.drop("original").withColumn("at", F.pandas_udf(nearest, "cell int, apart double")("vector")))
    cells = placed.groupBy("at.cell").agg(F.max("at.apart").alias("radius"), F.count("*").alias("size")).toPandas()
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + SLACK
    blocks = {int(c): math.ceil(n / block) for c, n in zip(cells["cell"], cells["size"], strict=True)}
    radius = dict(zip(cells["cell"], cells["radius"], strict=True))

    def apart(a: int, b: int) -> float:
        return float(np.linalg.norm(centres[a] - centres[b])) if len(centres[a]) == len(centres[b]) else 0.0

    # cells by their number, blocks by cell and number inside it
    partners = [(c, blocks[c], [(o, blocks[o]) for o in blocks if apart(c, o) <= radius[c] + radius[o] + reach]) for c in blocks]
    spark = vectors.sparkSession
    near = spark.createDataFrame(partners, "cell int, own int, others array<struct<cell: int, blocks: int>>")
    kind = "struct<cell: int, part: int>"
    me = F.struct("cell", F.pmod(F.xxhash64("vec_id"), F.col("own"))).cast(kind)
    met = placed.withColumn("cell", F.col("at.cell")).join(near, "cell").select(
        "vec_id", "copies", "vector", me.alias("me"), F.explode("others").alias("other")).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("other.blocks") - 1)).alias("part"))
    you = F.struct("other.cell", "part").cast(kind)
    return met.select("vec_id", "copies", "vector", F.least("me", you).alias("one"), F.greatest("me", you).alias("two"),
                      (F.col("me") > you).alias("second"))


def near_duplicates(vectors: DataFrame, threshold: float = 0.9, block: int = 16384, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """Link all pairs of vectors with cosine similarity of at least ``threshold``, exactly.

    Returns a row per vector: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest id reachable by links) and ``kept`` (true for that vector). Vectors that are null or
    zero, or hold null or non-finite components, link with nothing. Vectors of different lengths don't
    link. Exact copies are compared once and then counted; ids must be unique.
    """
    distinct = materialise(unit_vectors(vectors, id_col, vector_col))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, same in rows.groupby(rows["vector"].map(len)):
            same = same.sort_values(["second", "vec_id"])
            ids, copies, second = same["vec_id"].to_numpy(), same["copies"].to_numpy(), same["second"].to_numpy()
            points = np.stack(same["vector"])
            alone = rows["one"].iloc[0] == rows["two"].iloc[0]
            links, near = link_block(points[~second], None if alone else points[second], copies, threshold)
            out.append(pd.DataFrame({"vec_id": ids, "links": links, "near": ids[near]})[links > 0])
        return pd.concat(out)

    found = materialise(_deal(distinct, threshold, block).groupBy("one", "two").applyInPandas(compare, _FOUND))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("near").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    told = distinct.select("vec_id", "copies", "original").join(links, "vec_id", "left").join(
        groups, F.col("vec_id") == F.col("node"), "left").select(
        F.col("original").alias("_original"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"))
    return vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("_vector")).join(
        told, F.col("_vector") == F.col("_original"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))
