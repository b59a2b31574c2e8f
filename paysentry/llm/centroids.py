"""k-means with exact integer centroids, where bounds spare most distances.

Every vector remembers its last measured distance to each centroid and in which round that was. Since then
the centroid has moved by some total displacement, and the distance can't have changed by more than its length. That is never
longer than the summed lengths of the single moves, so bounds stay tight when a centroid wanders to and fro.
A centroid that the bounds can't rule out is measured again, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysentry.llm.common import materialise

#: Relative and absolute room for rounding in bounds; distances themselves are exact integers.
SLACK = 1e-9
_STATE = "cluster int, distance long, measured array<double>, round array<int>"


def quantise(vectors: DataFrame, length: int, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The id and ``vector``, each component x as floor(``scale`` * x), of usable vectors.

    Left out are vectors that are null, have other than ``length`` components, or hold null or non-finite ones.
    """
    real = F.transform(vector_col, lambda x: x.cast("double"))
    usable = (F.size(vector_col) == length) & F.forall(real, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.coalesce(usable, F.lit(False))).select(
        id_col, F.transform(real, lambda x: F.floor(x * scale).cast("long")).alias("vector"))


def first_centroids(vectors: DataFrame, k: int, seed: int, id_col: str) -> np.ndarray:
    """The ``k`` vectors whose id has the smallest SHA-256 with the seed, or all if there are fewer."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256)
    rows = vectors.orderBy(drawn.asc_nulls_last(), "vector").select("vector").limit(k).collect()
    return np.array([r["vector"] for r in rows], dtype=np.int64)


def _squared(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    apart = vectors - centroid
    return np.einsum("ij,ij->i", apart, apart)


def measure_all(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances, a column for each centroid."""
    return np.stack([_squared(vectors, c) for c in centroids], axis=1)


def reassign(vectors: np.ndarray, cluster: np.ndarray, measured: np.ndarray, seen: np.ndarray, history: np.ndarray) -> int:
    """Move vectors to their nearest centroid; returns how many distances that took.

    ``history``: all centroids of all rounds, the current ones last. ``cluster``, ``measured`` (distances) and ``seen`` (the
    rounds they are of) are updated in place. Of equally near centroids the one with the smallest number wins.
    """
    now, count = len(history) - 1, history.shape[1]
    moved = np.linalg.norm((history[now] - history).astype(float), axis=2)  # by round and centroid, as one displacement
    loose, rows = moved[seen, np.arange(count)], np.arange(len(vectors))
    least = (measured - loose) * (1 - SLACK) - SLACK
    possible = least <= (measured + loose)[rows, cluster][:, None]
    possible[rows, cluster] = False
    unsure = np.flatnonzero(possible.any(axis=1))
    best, taken = np.zeros(len(vectors), dtype=np.int64), 0

    def measure(at: np.ndarray, j: int) -> np.ndarray:
        exact = _squared(vectors[at], history[now, j])
        measured[at, j], seen[at, j] = np.sqrt(exact.astype(float)), now
        return exact

    for j in range(count):  # the own centroid first: that may rule out the others
        at = unsure[cluster[unsure] == j]
        best[at] = measure(at, j)
        taken += len(at)
    possible[unsure] &= least[unsure] <= measured[unsure, cluster[unsure]][:, None]
    for j in range(count):
        at = np.flatnonzero(possible[:, j])
        exact = measure(at, j)
        nearer = (exact < best[at]) | ((exact == best[at]) & (j < cluster[at]))
        best[at[nearer]], cluster[at[nearer]] = exact[nearer], j
        taken += len(at)
    return taken


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], pa.array(values.ravel()))


def _assign(rows: DataFrame, history: np.ndarray, last: bool = False) -> DataFrame:
    """Each vector with its cluster in the last round of ``history`` and what it remembers; the ``last`` time also its distance."""
    count, width = history.shape[1:]
    begun = "cluster" in rows.columns

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, size = _matrix(batch.column("vector"), width), batch.num_rows
            if begun:
                cluster, measured, seen = (x.copy() for x in (batch.column("cluster").to_numpy(zero_copy_only=False),
                                                              _matrix(batch.column("measured"), count), _matrix(batch.column("round"), count)))
                reassign(vectors, cluster, measured, seen, history)
            else:
                exact = measure_all(vectors, history[-1])
                cluster, measured, seen = exact.argmin(axis=1), np.sqrt(exact.astype(float)), np.zeros((size, count), np.int32)
            distance = np.zeros(size, np.int64)
            for j in np.unique(cluster) if last else ():
                distance[cluster == j] = _squared(vectors[cluster == j], history[-1, j])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column("vector"), pa.array(cluster.astype(np.int32)), pa.array(distance), _lists(measured), _lists(seen)],
                names=[batch.schema.names[0], "vector", "cluster", "distance", "measured", "round"])

    return rows.mapInArrow(assign, T.StructType(rows.schema.fields[:2] + T.StructType.fromDDL(_STATE).fields))


def _sums(assigned: DataFrame, count: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of vectors in each cluster and their componentwise sums, added up in every batch before they are shuffled."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, cluster = _matrix(batch.column("vector"), width), batch.column("cluster").to_numpy(zero_copy_only=False)
            for j in np.unique(cluster):
                own = vectors[cluster == j]
                sums = np.append(own.sum(axis=0), len(own))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(width + 1, j, np.int32)), pa.array(np.arange(width + 1, dtype=np.int32)),
                                                  pa.array(sums)], names=["cluster", "component", "value"])

    out = np.zeros((count, width + 1), dtype=np.int64)
    for j, component, value in assigned.select("vector", "cluster").mapInArrow(add, "cluster int, component int, value long").groupBy(
            "cluster", "component").agg(F.sum("value")).collect():
        out[j, component] = value
    return out[:, -1], out[:, :-1]


def _text(centroid: np.ndarray) -> str:
    return ",".join(map(str, centroid.tolist()))


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, id_col: str = "vec_id") -> DataFrame:
    """Cluster integer vectors around ``k`` centroids in ``rounds`` rounds, and assign them once more.

    ``vectors``: the id and ``vector`` (array of long, all of one length; squared distances must fit in a long). The
    centroids start as vectors drawn by a hash of their ids. A round assigns every vector to its nearest centroid, then moves each
    centroid to the mean of its vectors, rounded down; one without vectors stays. Returns a row per vector: the id,
    ``cluster`` (from 0), ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all) and ``centroid`` (its components, joined by commas). Fewer than ``k`` vectors give fewer centroids,
    an empty table an empty one. Equal vectors share a cluster; rows that repeat an id count each.

    What vectors remember is kept in storage from one round to the next, and worked out again where an executor is lost;
    it depends on the vector and the centroids alone.
    """
    columns = "cluster int, distance long, cluster_inertia long, inertia long, centroid string"
    centroids = first_centroids(vectors, k, seed, id_col)
    if not len(centroids):
        return vectors.select(id_col, *[F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in columns.split(", ")]).limit(0)
    history, rows, last = centroids[None], vectors.select(id_col, "vector"), None
    for _ in range(rounds):
        rows = _assign(rows, history).persist(StorageLevel.MEMORY_AND_DISK)
        counts, sums = _sums(rows, *centroids.shape)
        if last is not None:
            last.unpersist()
        last = rows
        centroids = np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], centroids)
        history = np.concatenate([history, centroids[None]])
    done = materialise(_assign(rows, history, last=True).select(id_col, "cluster", "distance"))
    if last is not None:
        last.unpersist()
    inertia = dict(done.groupBy("cluster").agg(F.sum("distance")).collect())

    def of_cluster(values: dict[int, object], kind: str) -> Column:
        return F.element_at(F.array(*[F.lit(values.get(j)).cast(kind) for j in range(len(centroids))]), F.col("cluster") + 1)

    return done.select(id_col, "cluster", "distance", of_cluster(inertia, "long").alias("cluster_inertia"),
                       F.lit(sum(inertia.values())).cast("long").alias("inertia"),
                       of_cluster({j: _text(c) for j, c in enumerate(centroids)}, "string").alias("centroid"))
