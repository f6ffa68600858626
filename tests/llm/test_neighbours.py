"""Nearest neighbours against an exact search."""

from __future__ import annotations

import os

import numpy as np
import pytest

from quizlake.llm.neighbours import nearest_neighbours


def exact(vectors: dict, query: int, k: int) -> list[tuple[float, int]]:
    ids = np.array([i for i in sorted(vectors) if i != query])
    away = np.sqrt(((np.array([vectors[i] for i in ids], float) - np.array(vectors[query], float)) ** 2).sum(1))
    order = np.lexsort((ids, away))[:k]
    return [(away[i], int(ids[i])) for i in order]


def test_recall_on_sample(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    vectors = {r.vec_id: r.embedding for r in table.collect()}
    found = nearest_neighbours(table, table.where("vec_id % 100 = 0")).collect()
    hits = total = 0
    for query in (i for i in vectors if i % 100 == 0):
        rows = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in rows] == list(range(1, 11))
        true = exact(vectors, query, 10)
        hits += len({i for _, i in true} & {r[1] for r in rows})
        total += 10
        assert all(np.isclose(s, np.linalg.norm(np.array(vectors[i], float) - vectors[query]), rtol=1e-12) for _, i, s in rows)
    assert hits / total >= 0.95


def test_odd_vectors(spark):
    copies = [(i, [1.0, 2.0]) for i in range(30)]
    odd = [(100, None), (101, [0.0, 0.0]), (102, [float("nan"), 1.0]), (103, [None, 1.0]), (104, [float("inf"), 1.0]),
           (105, [1.0, 2.5]), (106, [1.0, 2.0, 3.0]), (None, [1.0, 2.0])]
    df = spark.createDataFrame(copies + odd, "vec_id long, embedding array<float>")
    rows = nearest_neighbours(df, df).collect()
    of = lambda q: [(r.vec_id, r.score) for r in sorted(rows, key=lambda r: r.rank) if r.query_id == q]
    assert of(3) == [(i, 0.0) for i in (0, 1, 2, 4, 5, 6, 7, 8, 9, 10)]
    assert of(105) == [(i, 0.5) for i in range(10)]
    assert {r.query_id for r in rows} == {*range(30), 105}
    assert nearest_neighbours(df.limit(0), df.limit(0)).count() == 0


@pytest.mark.parametrize("size,offset", [(1e20, 0), (1, 1e4), (1e-20, 0)])
def test_large_small_and_shifted_vectors(spark, size, offset):
    points = (np.random.default_rng(4).normal(size=(3000, 8)) * size + offset).astype(np.float32)
    vectors = {i: p.tolist() for i, p in enumerate(points)}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>")
    found = {(r.query_id, r.vec_id) for r in nearest_neighbours(df, df.where("vec_id % 100 = 0")).collect()}
    true = {(q, i) for q in range(0, 3000, 100) for _, i in exact(vectors, q, 10)}
    assert len(found) == 300 and len(found & true) >= 0.9 * len(true)
