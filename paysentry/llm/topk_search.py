"""Exact top-k inner products over large vector tables.

Vectors are dealt into bounded blocks; each block of queries meets each block of
candidates once. Inside a pair of blocks candidates are taken by descending length. An
SVD rotation gathers most of the length in the first components, so a partial inner
product plus the Cauchy-Schwarz bound of the rest shows which candidates can't reach a
query's k-th best score; only the others are scored in full.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysentry.llm.common import materialise

_HITS = "query_id long, vec_id long, score long"
#: Largest vectors compared in one step.
SLICE = 1024


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of each query, by score and then by smaller id, never the query itself.

    Vectors hold integers, scores are exact.
    """
    lengths = np.linalg.norm(vectors.astype(float), axis=1)
    order = np.lexsort((ids, -lengths))
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    real, asked = vectors.astype(float), queries.astype(float)
    # sums of doubles are exact while every partial sum stays under 2^53
    exact = len(ids) > 0 and np.linalg.norm(asked, axis=1).max(initial=0) * lengths[0] < 2.0 ** 52
    rotation = np.linalg.svd(real.T @ real)[0] if len(ids) else np.eye(queries.shape[1])
    head = max(1, queries.shape[1] // 2)
    turned, turned_asked = real @ rotation, asked @ rotation
    rest, rest_asked = np.linalg.norm(turned[:, head:], axis=1), np.linalg.norm(turned_asked[:, head:], axis=1)
    asked_length = np.linalg.norm(asked, axis=1)
    least = np.full(len(query_ids), -np.inf)  # each query's k-th best score so far
    best: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(query_ids)
    for a in range(0, len(ids), SLICE):
        b = min(a + SLICE, len(ids))
        live = np.flatnonzero(asked_length * lengths[a] * (1 + 1e-9) + 1e-6 >= least)
        if not len(live):
            break  # all later candidates are shorter
        bound = turned_asked[live, :head] @ turned[a:b, :head].T + np.outer(rest_asked[live], rest[a:b])
        hopeful = bound * (1 + np.sign(bound) * 1e-9) + 1e-6 >= least[live, None]
        hopeful &= ids[a:b] != query_ids[live, None]
        some = np.flatnonzero(hopeful.any(axis=0)) + a
        scores = (asked[live] @ real[some].T).astype(np.int64) if exact else queries[live] @ vectors[some].T
        for row, q in enumerate(live):
            at = np.flatnonzero(hopeful[row, some - a] & (scores[row] >= least[q]))
            if not len(at):
                continue
            found = np.append(best[q][0], scores[row, at]), np.append(best[q][1], ids[some[at]])
            top = np.lexsort((found[1], -found[0]))[:k]
            best[q] = found[0][top], found[1][top]
            if len(top) == k:
                least[q] = best[q][0][-1]
    sizes = [len(x) for x, _ in best]
    return pd.DataFrame({"query_id": np.repeat(query_ids, sizes),
                         "vec_id": np.concatenate([x for _, x in best]) if best else np.zeros(0, np.int64),
                         "score": np.concatenate([x for x, _ in best]) if best else np.zeros(0, np.int64)})


def top_k(queries: DataFrame, candidates: DataFrame, k: int, query_block: int = 1024, candidate_block: int = 8192) -> DataFrame:
    """For each query, the ``k`` candidates with the largest inner product, exactly.

    Both tables have ``vec_id`` and ``vector`` (array of bigint). Returns ``query_id``, ``rank`` (from
    1; ties go to the smaller id), ``vec_id`` and ``score``, fewer than ``k`` rows where there are
    fewer candidates. A query is never its own candidate. Null vectors and vectors with null
    components take no part; vectors of other lengths than the query's aren't its candidates.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return rows.select("vec_id", "vector", F.size("vector").alias("dims")).where(
            F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()) & (F.size("vector") > 0))

    queries, candidates = materialise(usable(queries)), materialise(usable(candidates))
    query_blocks = max(1, math.ceil(queries.count() / query_block))
    blocks = max(1, math.ceil(candidates.count() / candidate_block))

    def dealt(rows: DataFrame, column: str, count: int, other: str, copies: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other)
        return rows.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias(column), every)

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return search_block(asked["vec_id"].to_numpy(), np.stack(asked["vector"]), held["vec_id"].to_numpy(), np.stack(held["vector"]), k)

    keys = ["dims", "query_block", "block"]
    hits = dealt(queries, "query_block", query_blocks, "block", blocks).groupBy(keys).cogroup(
        dealt(candidates, "block", blocks, "query_block", query_blocks).groupBy(keys)).applyInPandas(search, _HITS)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantise(vectors: DataFrame, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Turn each component x into floor(``scale`` * x). Vectors with a null, NaN or infinite component become null."""
    real = F.transform(vector_col, lambda x: x.cast("double"))
    bad = F.exists(real, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(real, lambda x: F.floor(x * scale).cast("bigint"))
    return vectors.select(F.col(id_col).alias("vec_id"), F.when(~bad, whole).alias("vector"))
