"""Nearest vectors against all inner products.  The vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import pytest

from filmtally.llm import similarity_search
from filmtally.llm.similarity_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, _x string, _group int"


def plain_search(rows, k):
    vectors = {}
    for i, x, *_ in rows:
        if i is not None and x is not None and all(c is not None and math.isfinite(c) for c in x):
            x = [math.floor(64 * c) for c in x]
            vectors[i] = min(vectors.get(i, x), x)
    out = []
    for q in (i for i in vectors if i % 20 == 0):
        scored = sorted((-sum(a * b for a, b in zip(vectors[q], x)), i) for i, x in vectors.items() if i != q)
        out += [(q, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("clustered", [False, True])
def test_equals_all_inner_products(spark, monkeypatch, clustered):
    for name, size in (("VECTORS", 100), ("QUERIES", 7), ("STEP", 16)):
        monkeypatch.setattr(similarity_search, name, size)
    draw = random.Random(3)
    centres = [[draw.gauss(0, 1) for _ in range(12)] for _ in range(6)]
    rows = [(i, [c + draw.gauss(0, 0.02) for c in centres[i % 6]] if clustered else [draw.gauss(0, 0.3) for _ in range(12)]) for i in range(700)]
    rows += [(i, rows[40][1]) for i in range(1000, 1100)] + [rows[20], (21, rows[5][1])]  # copies, a repeated row and a repeated id
    rows += [(1200, None), (1220, [1.0, None]), (1240, [math.nan] * 12), (1260, [math.inf] * 12), (None, rows[0][1]), (1280, []), (1300, rows[1][1][:5])]
    rows = [(i, x and [float(c) if c is not None else None for c in x], "x", 1) for i, x in rows]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    rows = [tuple(r) for r in table.collect()]
    got = nearest_vectors(table, "vec_id % 20 = 0", k=5, pivots=8, sample=200).collect()
    assert sorted(map(tuple, got)) == plain_search(rows, 5)


def test_few_vectors(spark):
    table = spark.createDataFrame([(0, [0.5], "x", 1), (3, [0.25], "x", 1), (2, [0.25], "x", 1)], SCHEMA)
    assert [tuple(r) for r in nearest_vectors(table, "vec_id = 0").orderBy("rank").collect()] == [(0, 1, 2, 512), (0, 2, 3, 512)]
    assert nearest_vectors(table.limit(0), "vec_id = 0").count() == 0
