"""Similarity operators against brute force, on vectors and texts made up for the tests."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from paysentry.llm import ngram_join, topk_search, vector_dedup
from paysentry.llm.components import connected_components


def groups_of(links, items):
    """Smallest member reachable from each item."""
    group = {i: i for i in items}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            if group[a] != low or group[b] != low:
                group[a] = group[b] = low
                changed = True
    return group


def test_components_of_chains_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 130)] + [(201, 200), (200, 202), (202, 201), (300, 300)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = groups_of(links, {x for link in links for x in link})
    assert got == {k: v for k, v in want.items() if k != 300}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_top_k_matches_brute_force_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = {k: rng.normal(size=8).round(1).tolist() for k in range(300)}
    vectors |= {300: vectors[0], 301: vectors[0], 302: [0.0] * 8, 303: None, 304: [float("nan")] * 8, 305: [None] * 8, 306: [1.0]}
    rows = topk_search.quantise(spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>"))
    got = topk_search.top_k(rows.where("vec_id % 20 = 0"), rows, k=5, query_block=4, candidate_block=64).collect()
    whole = {k: np.floor(64 * np.array(v)).astype(int) for k, v in vectors.items() if k < 303}
    want = []
    for q in range(0, 303, 20):
        scores = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:5]
        want += [(q, n + 1, k, -s) for n, (s, k) in enumerate(scores)]
    assert sorted(map(tuple, got)) == sorted(want)
    assert topk_search.top_k(rows.limit(0), rows, k=5).count() == 0


@pytest.mark.parametrize("block", [16, 4096])
def test_vector_links_match_brute_force(spark, block):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[k % 12] + rng.normal(size=16) * 0.12 * (k % 4)).tolist() for k in range(240)]
    vectors += [vectors[0]] * 40 + [[0.0] * 16, None, [float("inf")] * 16, [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in
           vector_dedup.near_duplicates(table, block=block).collect()}
    unit = np.array(vectors[:280]) / np.linalg.norm(vectors[:280], axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.9) & ~np.eye(280, dtype=bool)
    group = groups_of(np.argwhere(close).tolist(), range(len(vectors)))
    assert got == {k: (int(close[k].sum()) if k < 280 else 0, group[k], group[k] == k) for k in range(len(vectors))}


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_text_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    notice = " ".join(f"notice{k}" for k in range(30))
    texts = []
    for size in (6, 12, 40, 150, 600):
        for _ in range(6):
            words = [f"w{x}" for x in rng.integers(0, 5000, size)]
            for edits in (0, 0, 1, 2, 4, 8):
                copy = list(words)
                for at in rng.integers(0, size, edits):
                    copy[at] = f"e{rng.integers(0, 5000)}"
                texts.append(" ".join(copy) + (f" {notice}" if rng.random() < 0.4 else ""))
    texts += [None, "", " \t\n", "one two", "One  TWO", "two one", "É é", "é é", "a\xa0b", "a b", notice, notice.upper(), "long " * 30_000]
    table = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, code string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_duplicates(table).collect()}
    sets = [shingle_set(t) for t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    group = groups_of(links, range(len(sets)))
    assert got == {k: (len(s), group[k]) for k, s in enumerate(sets)}
    kept = ngram_join.keep_one(table)
    assert kept.columns == table.columns and {r["doc_id"] for r in kept.collect()} == set(group.values())


def test_repeated_rows_and_shared_ids_keep_every_text_once(spark):
    one, two, three = (" ".join(f"{name}{k}" for k in range(40)) for name in "abc")
    rows = [(1, one), (1, one),  # landed twice
            (2, two), (5, two), (5, three),  # 5 is a copy, and also a text of its own
            (7, f"{three} more"), (8, None), (8, None), (9, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, ngram_join.keep_one(table).collect()), key=str) == [(1, one), (2, two), (5, three), (8, None), (9, "")]
    groups = sorted((r["doc_id"], r["component_id"]) for r in ngram_join.near_duplicates(table).collect())
    assert groups == [(1, 1), (1, 1), (2, 2), (5, 2), (5, 5), (7, 5), (8, 8), (8, 8), (9, 9)]


def test_similar_sets_always_share_a_signature():
    rng = np.random.default_rng(4)
    none = np.zeros(1 << (ngram_join.MARK_BITS - 3), dtype=np.uint8)
    for size in (1, 2, 3, 4, 5, 7, 8, 9, 16, 17, 33, 64, 100, 129, 400):
        for _ in range(40):
            one = np.unique(rng.integers(0, 2**63, size).astype(np.uint64) * np.uint64(2))
            lost = int(rng.integers(0, size // 4 + 1))
            other = np.unique(np.append(one[lost:], rng.integers(0, 2**63, int(rng.integers(0, size // 3 + 1))).astype(np.uint64)))
            both = len(np.intersect1d(one, other))
            if len(other) and both >= 0.75 * (len(one) + len(other) - both):
                assert np.intersect1d(ngram_join.signatures(one, 0.75, none), ngram_join.signatures(other, 0.75, none)).size


def test_sets_with_many_common_signatures_are_paired_once():
    signature, code = (x.ravel() for x in np.meshgrid(np.arange(100), np.array([5, 7, 9])))
    batch = pa.RecordBatch.from_arrays([pa.array(signature), pa.array(code)], names=["signature", "code"])
    assert [r for b in ngram_join._share(iter([batch])) for r in b.to_pylist()] == [{"hub": 5, "code": 7}, {"hub": 5, "code": 9}]


def test_sets_known_to_be_around_one_hub_are_not_paired_again():
    signature, code = (x.ravel() for x in np.meshgrid(np.arange(100), np.array([5, 7, 9])))
    known = pa.array([3 if c < 9 else None for c in code], pa.int64())
    batch = pa.RecordBatch.from_arrays([pa.array(signature), pa.array(code), known], names=["signature", "code", "hub"])
    assert [r for b in ngram_join._share(iter([batch])) for r in b.to_pylist()] == [{"hub": 3, "code": 9}]


def test_sets_with_one_common_shingle_hardly_share_signatures():
    rng = np.random.default_rng(7)
    none = np.zeros(1 << (ngram_join.MARK_BITS - 3), dtype=np.uint8)
    common = rng.integers(0, 2**63, 1).astype(np.uint64) * np.uint64(2)
    sets = [np.unique(np.append(common, rng.integers(0, 2**63, 200).astype(np.uint64) * np.uint64(2))) for _ in range(300)]
    times = np.unique(np.concatenate([ngram_join.signatures(x, 0.75, none) for x in sets]), return_counts=True)[1]
    assert times[times > 1].sum() <= 6


def test_sets_around_a_busy_hub_meet_once_in_small_buckets(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 60).astype(np.uint64)
    codes = rng.integers(-2**62, 2**62, 700).tolist()
    sets = [np.unique(np.append(base[1:], rng.integers(0, 2**63, 1).astype(np.uint64))) for _ in codes]
    members = spark.createDataFrame([(c, len(x), ngram_join.fine_sketch(x)) for c, x in zip(codes, sets, strict=True)],
                                    "code long, n_shingles long, fine binary")
    placed = spark.createDataFrame([(1, c, k % 2) for k, c in enumerate(codes)] + [(2, c, 0) for c in codes[::2]], "hub long, code long, component long")
    dealt = ngram_join._deal(placed, members).cache()
    assert max(r["count"] for r in dealt.groupBy("bucket").count().collect()) < 450
    met = dealt.repartition(4, "bucket").sortWithinPartitions("bucket").mapInPandas(ngram_join._pair_up(0.75, False), "a long, b long").collect()
    assert len(met) == 350 * 350 and {tuple(r) for r in met} == {(min(a, b), max(a, b)) for a in codes[::2] for b in codes[1::2]}


def test_many_sketches_differ_as_two_do():
    rng = np.random.default_rng(6)
    fine = [ngram_join.fine_sketch(np.unique(rng.integers(0, 2**63, n).astype(np.uint64))) for n in (3, 300, 600, 700, 2500, 9000)]
    one, other = (x.ravel() for x in np.meshgrid(np.arange(6), np.arange(6)))
    want = [ngram_join.differing_bits(fine[a], fine[b]) for a, b in zip(one, other, strict=True)]
    assert ngram_join.Sketches(pd.Series(fine)).differing_bits(one, other).tolist() == want
