"""Tree search returns the same neighbours as comparing everything with everything."""

from __future__ import annotations

import numpy as np

from prepwright.llm.top_k import top_inner_products


def _brute(vectors, k=5):
    ids = np.array([i for i, _ in vectors])
    points = np.floor(256 * np.array([v for _, v in vectors])).astype(int)
    out = []
    for i, p in zip(ids, points):
        if i % 50 == 0:
            score = points @ p
            order = [j for j in np.lexsort((ids, -score)) if ids[j] != i][:k]
            out += [(int(i), rank, int(ids[j]), int(score[j])) for rank, j in enumerate(order, 1)]
    return sorted(out)


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr("prepwright.llm.top_k.BLOCK_ROWS", 300)
    monkeypatch.setattr("prepwright.llm.top_k.QUERY_ROWS", 7)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(9, 12))
    points = centres[rng.integers(0, 9, 1000)] + 0.1 * rng.normal(size=(1000, 12))
    points[100:400] = points[100]  # many ties
    vectors = [(k, p.tolist()) for k, p in enumerate(points)]
    nan, inf = float("nan"), float("inf")
    unsound = [(2000, None), (2050, []), (2100, [nan] * 12), (2150, [None] * 12), (2200, [inf] * 12), (None, [1.0] * 12)]
    table = spark.createDataFrame([(*v, 1) for v in vectors + unsound], "vec_id long, embedding array<float>, block int")
    stored = [(k, np.float32(p).astype(float)) for k, p in vectors]
    assert sorted(map(tuple, top_inner_products(table).collect())) == _brute(stored)


def test_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (50, [-1.0])], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, top_inner_products(table).collect())) == [(0, 1, 1, 131072), (0, 2, 50, -65536), (50, 1, 0, -65536), (50, 2, 1, -131072)]
    assert top_inner_products(table.where("vec_id = 0")).isEmpty()
    assert top_inner_products(table.limit(0)).isEmpty()


def test_repeated_ids(spark, monkeypatch):
    """Each row of a repeated id gets its own ranks and is a candidate for the others."""
    monkeypatch.setattr("prepwright.llm.top_k.BLOCK_ROWS", 20)
    rng = np.random.default_rng(4)
    rows = [(int(i), p.tolist()) for i, p in zip(rng.integers(0, 120, 300), rng.integers(-3, 4, (300, 3)).astype(float))]
    rows += [(50, [1.0, 0.0, 2.0])] * 3 + [(100, [3.0, 3.0, 3.0])]
    points, ids = 256 * np.array([v for _, v in rows]).astype(int), np.array([i for i, _ in rows])
    want = []
    for at, i in enumerate(ids):
        if i % 50 == 0:
            score = points @ points[at]
            order = [j for j in np.lexsort((ids, -score)) if j != at][:5]
            want += [(int(i), rank, int(ids[j]), int(score[j])) for rank, j in enumerate(order, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, top_inner_products(table).collect())) == sorted(want)


def test_queries_are_sent_once_in_bounded_parts(spark, monkeypatch):
    """What goes through the driver depends on neither the number of vectors nor, at once, on that of queries."""
    monkeypatch.setattr("prepwright.llm.top_k.BLOCK_ROWS", 50)
    monkeypatch.setattr("prepwright.llm.top_k.QUERY_ROWS", 5)
    monkeypatch.setattr("prepwright.llm.top_k.PASS_BYTES", 2 * 5 * 8 * 8)
    sent, send = [], type(spark.sparkContext).broadcast
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", lambda context, value: sent.append(value) or send(context, value))
    points = np.random.default_rng(5).integers(-9, 9, (1500, 8)).astype(float)
    table = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = top_inner_products(table)
    assert sorted(map(tuple, found.collect())) == _brute(list(enumerate(points)))
    assert "Broadcast" not in found._jdf.queryExecution().toString()
    assert len(sent) == 3 and max(map(len, sent)) <= 2
    assert sum(len(ids) for part in sent for _, ids, _ in part) == 30 * 8  # every query once, 8 bytes an id
