"""Pairwise-complete correlations against a brute-force computation."""

from __future__ import annotations

import math

import numpy as np
import pytest

from prepwright.operators import profile


def _brute(rows, i, j):
    pairs = [(r[i], r[j]) for r in rows if r[i] is not None and r[j] is not None]
    if len(pairs) < 2:
        return len(pairs), None
    x = np.array([p[0] for p in pairs])
    y = np.array([p[1] for p in pairs])
    if np.all(x == x[0]) or np.all(y == y[0]):
        return len(pairs), None
    return len(pairs), float(np.corrcoef(x, y)[0, 1])


def test_correlation_matrix_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(500):
        base = rng.normal()
        rows.append((
            None if rng.random() < 0.2 else 1e9 + 1e3 * base + rng.normal(),     # large offset
            None if rng.random() < 0.3 else -base + 0.1 * rng.normal(),
            None if rng.random() < 0.5 else 0.1,                                  # constant where present
            7.0 if i == 17 else None,                                             # a single value
            None,                                                                 # never present
            float(rng.integers(0, 3)),
        ))
    cols = ["a", "b", "c", "d", "e", "f"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols))
    out = {(r["col_a"], r["col_b"]): (r["n"], r["r"]) for r in profile.correlation_matrix(df, cols).collect()}
    assert len(out) == 15
    for i, a in enumerate(cols):
        for j, b in enumerate(cols[i + 1:], start=i + 1):
            n, r = out[(a, b)]
            bn, br = _brute(rows, i, j)
            assert n == bn, (a, b)
            if br is None:
                assert r is None, (a, b, r)
            else:
                assert r == pytest.approx(br, rel=1e-9, abs=1e-12), (a, b)
                assert math.isfinite(r)
