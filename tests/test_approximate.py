"""Approximate profiles stay within their stated error of the exact answers."""

from __future__ import annotations

import bisect
import os

import duckdb
import pytest

from prepwright.operators import profile
from prepwright.plans import applications, reviews


def _sorted_values(folder: str, table: str, column: str) -> list[float]:
    con = duckdb.connect()
    rows = con.execute(f"SELECT CAST({column} AS DOUBLE) FROM read_parquet('{folder}/{table}.parquet') "
                       f"WHERE {column} IS NOT NULL ORDER BY 1").fetchall()
    return [r[0] for r in rows]


def _rank_ok(values: list[float], v: float, q: float, eps: float) -> bool:
    """Some position of ``v`` among the sorted values lies within eps*n of q*n."""
    n = len(values)
    lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
    if lo == hi:
        return False
    target = q * n
    return lo - eps * n - 1 <= target <= hi + eps * n


def test_approx_distinct_counts_within_five_percent(spark, sf001):
    got = {r["column"]: r["n_distinct_approx"] for r in reviews.approx_distinct_counts(spark, sf001).collect()}
    con = duckdb.connect()
    cols = [d[0] for d in con.execute(f"DESCRIBE SELECT * FROM read_parquet('{sf001}/course_reviews.parquet')")
            .fetchall()]
    assert list(got) == cols
    exact = con.execute("SELECT " + ", ".join(f"count(DISTINCT {c})" for c in cols)
                        + f" FROM read_parquet('{sf001}/course_reviews.parquet')").fetchone()
    for c, e in zip(cols, exact):
        if e < 100:
            assert got[c] == e, c
        else:
            assert abs(got[c] - e) <= 0.05 * e, (c, got[c], e)


def test_approx_distinct_counts_odd_values(spark):
    df = spark.createDataFrame(
        [(1, 0.0, "a", None), (2, -0.0, "a ", None), (3, float("nan"), "A", None), (3, 1.5, None, None)],
        "k long, x double, s string, empty string")
    got = {r["column"]: r["n_distinct_approx"] for r in profile.approx_distinct_counts(df).collect()}
    assert got == {"k": 3.0, "x": 3.0, "s": 3.0, "empty": 0.0}


def test_approx_quantile_table_rank_bound(spark, sf001):
    out = reviews.approx_quantile_table(spark, sf001).collect()
    assert {(r["column"], r["q"]) for r in out} == {
        (c, q) for c in ["rating", "progress", "questions_asked", "questions_answered"]
        for q in [0.01, 0.25, 0.5, 0.75, 0.99]}
    cache = {}
    for r in out:
        values = cache.setdefault(r["column"], _sorted_values(sf001, "course_reviews", r["column"]))
        assert _rank_ok(values, r["value"], r["q"], 0.001), (r["column"], r["q"], r["value"])


def test_approx_outlier_fences_rank_bound(spark, sf001):
    out = applications.approx_outlier_fences(spark, sf001).collect()
    con = duckdb.connect()
    schema = con.execute(f"DESCRIBE SELECT * FROM read_parquet('{sf001}/applications.parquet')").fetchall()
    numeric = [n for n, t, *_ in schema if t in ("BIGINT", "DOUBLE", "INTEGER") and n != "app_id"]
    assert sorted(r["column"] for r in out) == sorted(numeric)
    for r in out:
        values = _sorted_values(sf001, "applications", r["column"])
        assert _rank_ok(values, r["q1"], 0.25, 0.001) and _rank_ok(values, r["q3"], 0.75, 0.001), r
        iqr = r["q3"] - r["q1"]
        assert r["low"] == pytest.approx(r["q1"] - 1.5 * iqr, rel=1e-9, abs=1e-12)
        assert r["up"] == pytest.approx(r["q3"] + 1.5 * iqr, rel=1e-9, abs=1e-12)


@pytest.mark.skipif(not os.environ.get("TEST_DATA_DIR"), reason="needs TEST_DATA_DIR")
def test_approx_lof_scores_track_exact(spark, sf0001):
    from prepwright.plans import lof
    exact = {r[0]: r[-1] for r in lof.lof_scores(spark, sf0001).collect()}
    approx = {r[0]: r[-1] for r in lof.approx_lof_scores(spark, sf0001).collect()}
    assert set(exact) == set(approx)
    close = sum(1 for k in exact if abs(exact[k] - approx[k]) <= 0.05 * abs(exact[k]))
    assert close >= 0.9 * len(exact)


def test_screened_distinct_counts(spark):
    rows = [(i, i % 5, f"v{i % 25}", None, float(i % 21)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, five long, s string, empty string, x double")
    got = profile.screened_distinct_counts(df, df.columns, 20)
    assert got["five"] == 5 and got["empty"] == 0 and got["x"] == 21 and got["s"] == 25
    assert got["id"] > 20
