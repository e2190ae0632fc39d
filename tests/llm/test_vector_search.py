"""Top-k search against scoring every pair."""

from __future__ import annotations

import math

import numpy as np

from shoplens.llm.vector_search import nearest


def test_matches_every_pair(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(5, 8))
    rows = [(i, (centres[i % 5] + rng.normal(size=8) * 0.1).round(2).tolist()) for i in range(400)]
    rows += [(1000 + i, rows[0][1]) for i in range(150)]
    odd = [(5000, None), (5001, [1.0, None] * 4), (5002, [math.nan] * 8), (5100, [math.inf] * 8), (None, rows[0][1]), (5200, [1.0]), (5300, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    vectors = {i: np.floor(np.array(v, np.float32).astype(float) * 1024).astype(int) for i, v in rows}
    want = {}
    for q in (i for i in vectors if i % 50 == 0):
        scored = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:10]
        want |= {(q, r): (i, -s) for r, (s, i) in enumerate(scored, 1)}
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest(table, "id % 50 = 0", queries_per_cell=5, vectors_per_cell=200).collect()}
    assert got == want


def test_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.0]), (1, [0.5, 0.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in nearest(table, "id = 0").collect()] == [(0, 1, 1, 1024 * 512)]
    assert nearest(table.limit(0), "id = 0").count() == 0


def test_repeated_rows_take_one_place(spark):
    rows = [(0, [1.0, 0.0])] + [(1, [0.875, 0.0])] * 12 + [(i, [0.75 - i / 64, 0.0]) for i in range(2, 20)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert [(r["rank"], r.vec_id) for r in nearest(table, "id = 0").orderBy("rank").collect()] == [(i, i) for i in range(1, 11)]


def test_scores_beyond_the_exact_range_of_doubles(spark):
    big = float(1 << 17)  # products of about 2^55
    rows = [(100, [big, 1 / 1024])] + [(i, [big, i / 1024]) for i in range(1, 13)]
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "id = 100").orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(i, (1 << 54) + i) for i in range(12, 2, -1)]
