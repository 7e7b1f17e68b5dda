"""Nearest vectors against brute force, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import learned_partitions
from ledgerlake.llm.learned_partitions import balanced_parts, nearest_vectors, neighbour_graph, train_router

COLUMNS = "vec_id long, embedding array<float>, score string"


def grouped_vectors(count, groups, size=16):
    random = np.random.default_rng(3)
    return random.standard_normal((groups, size))[random.integers(0, groups, count)] + 0.3 * random.standard_normal((count, size))


def plain_nearest(vectors, query, k):
    """(vec_id, cosine) of the nearest others; equal vectors tie."""
    own = np.array(vectors[query], np.float64)
    scored = []
    for i, vector in vectors.items():
        if i != query:
            other = np.array(vector, np.float64)
            scored.append((-round(float(own @ other / (np.linalg.norm(own) * np.linalg.norm(other))), 12), i))
    return [(i, -score) for score, i in sorted(scored)[:k]]


def searched(spark, rows, **options):
    table = spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "") for i, v in rows], COLUMNS)
    found = {}
    for r in nearest_vectors(table, F.col("vec_id") % 10 == 0, **options).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 12)))
        assert r.rank == len(found[r.query_id])
    return found


def test_copies_ties_and_odd_rows(spark):
    """Exact where all parts are searched: copies tie and go by vec_id, odd vectors take no part."""
    vectors = {i: v.astype(np.float32).tolist() for i, v in enumerate(grouped_vectors(300, 12))}
    vectors |= {i: vectors[5] for i in range(300, 340)} | {400: [-x for x in vectors[5]]}
    odd = [(500, None), (510, []), (520, [0] * 16), (530, [None] + [1] * 15), (540, [float("nan")] * 16), (550, [float("inf")] * 16),
           (560, [1, 2]), (None, vectors[1]), (5, vectors[5])]
    got = searched(spark, [*vectors.items(), *odd], recall=1.0)
    assert set(got) == {i for i in vectors if i % 10 == 0}
    right = {i: plain_nearest(vectors, i, 5) for i in got}
    assert got[310] == right[310] and [i for i, _ in got[310]] == [5, 300, 301, 302, 303]
    assert np.mean([got[i] == right[i] for i in got]) > 0.95


def test_recall_over_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(learned_partitions, "BLOCK_VECTORS", 100)
    monkeypatch.setattr(learned_partitions, "BLOCK_QUERIES", 7)
    vectors = {i: v.astype(np.float32).tolist() for i, v in enumerate(grouped_vectors(3000, 40))}
    got = searched(spark, vectors.items())
    hits = [len({i for i, _ in found} & {i for i, _ in plain_nearest(vectors, q, 5)}) for q, found in got.items()]
    assert len(got) == 300 and all(len(found) == 5 for found in got.values())
    assert sum(hits) / (5 * len(got)) >= 0.9


def test_few_vectors(spark):
    assert searched(spark, []) == {}
    assert searched(spark, [(0, [1, 0])]) == {}
    assert searched(spark, [(0, [1, 0]), (1, [0, 2]), (2, [3, 0])]) == {0: [(2, 1.0), (1, 0.0)]}


@pytest.mark.parametrize("parts", [2, 7, 16])
def test_parts_are_balanced_and_keep_neighbours_together(parts):
    vectors = grouped_vectors(1600, 32)
    graph = neighbour_graph(vectors, 10)
    part = balanced_parts(vectors, graph, parts)
    sizes = np.bincount(part, minlength=parts)
    assert sizes.max() <= np.ceil(1.1 * 1600 / parts) and sizes.min() > 0
    assert np.mean(part[graph] == part[:, None]) > 0.6


def test_grouped_vectors_need_few_parts():
    vectors = grouped_vectors(4000, 100)
    assert train_router(vectors, 16).searched(grouped_vectors(4000, 100)).mean() < 0.5
