"""EM and random-forest imputation against brute-force and held-out checks."""

from __future__ import annotations

import math

import numpy as np
import pytest

from prepwright.operators import em_impute, forest_impute
from prepwright.report import last

COLS = ["a", "b", "c", "d"]


def _correlated_rows(n: int, seed: int, missing_share: float):
    rng = np.random.default_rng(seed)
    cov = np.array([[4.0, 1.5, 0.8, 0.0], [1.5, 2.0, 0.3, 0.2], [0.8, 0.3, 1.0, 0.1], [0.0, 0.2, 0.1, 3.0]])
    full = rng.multivariate_normal([10.0, -2.0, 0.5, 100.0], cov, size=n)
    mask = rng.random(full.shape) < missing_share
    rows = []
    for i in range(n):
        rows.append((i, *[None if mask[i, j] else float(full[i, j]) for j in range(4)]))
    # Odd rows: nothing observed, only one column observed, and an exact repeat.
    rows.append((n, None, None, None, None))
    rows.append((n + 1, None, 3.0, None, None))
    rows.append((n + 2, *rows[0][1:]))
    return rows, full, mask


def _rowwise_em(x: np.ndarray, tol: float = 1e-8, max_rounds: int = 200):
    """Textbook EM looping over rows, for comparison."""
    n, k = x.shape
    obs = ~np.isnan(x)
    mu = np.array([np.nanmean(x[:, j]) for j in range(k)])
    sigma = np.diag([np.nanvar(x[:, j]) for j in range(k)])
    for _ in range(max_rounds):
        s1 = np.zeros(k)
        s2 = np.zeros((k, k))
        for r in range(n):
            o, m = obs[r], ~obs[r]
            xr = x[r].copy()
            c = np.zeros((k, k))
            if m.any():
                if o.any():
                    b = sigma[np.ix_(m, o)] @ np.linalg.inv(sigma[np.ix_(o, o)])
                    xr[m] = mu[m] + b @ (x[r, o] - mu[o])
                    c[np.ix_(m, m)] = sigma[np.ix_(m, m)] - b @ sigma[np.ix_(o, m)]
                else:
                    xr[m] = mu[m]
                    c = sigma.copy()
            s1 += xr
            s2 += np.outer(xr, xr) + c
        new_mu = s1 / n
        new_sigma = s2 / n - np.outer(new_mu, new_mu)
        done = np.all(np.abs(new_mu - mu) <= tol * np.abs(mu)) and np.all(
            np.abs(new_sigma - sigma) <= tol * np.abs(sigma))
        mu, sigma = new_mu, new_sigma
        if done:
            break
    return mu, sigma


def test_em_fit_matches_rowwise_em(spark):
    rows, _, _ = _correlated_rows(300, 1, 0.25)
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, d double")
    model = em_impute.fit_normal(df, COLS)
    x = np.array([[np.nan if v is None else v for v in r[1:]] for r in rows])
    mu, sigma = _rowwise_em(x)
    np.testing.assert_allclose(model.mean, mu, rtol=1e-6)
    np.testing.assert_allclose(model.cov, sigma, rtol=1e-5, atol=1e-8)
    metrics = last("impute_em")
    assert metrics["rounds"] == model.rounds and 1 <= model.rounds <= 200
    assert math.isfinite(metrics["log_likelihood"])
    # The observed-data likelihood never falls from one EM round to the next.
    assert all(b >= a - 1e-6 for a, b in zip(model.history, model.history[1:]))

    out = {r["id"]: r for r in model.transform(df).collect()}
    for r in rows:
        got = out[r[0]]
        o = np.array([v is not None for v in r[1:]])
        expect = np.array([np.nan if v is None else v for v in r[1:]])
        if (~o).any():
            if o.any():
                b = sigma[np.ix_(~o, o)] @ np.linalg.inv(sigma[np.ix_(o, o)])
                expect[~o] = mu[~o] + b @ (expect[o] - mu[o])
            else:
                expect[~o] = mu[~o]
        for j, c in enumerate(COLS):
            if o[j]:
                assert got[c] == r[1 + j]
            else:
                assert got[c] == pytest.approx(expect[j], rel=1e-5, abs=1e-7)


def test_em_leaves_wholly_missing_column_null(spark):
    df = spark.createDataFrame([(1, 1.0, None), (2, 2.0, None), (3, None, None)], "id long, a double, b double")
    out = {r["id"]: r for r in em_impute.impute_em(df, ["a", "b"]).collect()}
    assert out[3]["a"] == pytest.approx(1.5)
    assert all(r["b"] is None for r in out.values())


def test_forest_imputation_laws_and_accuracy(spark):
    rng = np.random.default_rng(7)
    n = 400
    a = rng.normal(0, 2, n)
    b = a ** 2 / 2 + rng.normal(0, 0.5, n)
    c = np.sin(a) * 3 + b / 2 + rng.normal(0, 0.3, n)
    d = rng.normal(100, 3, n)
    full = np.column_stack([a, b, c, d])
    mask = rng.random(full.shape) < 0.2
    rows = [(i, *[None if mask[i, j] else float(full[i, j]) for j in range(4)]) for i in range(n)]
    rows.append((n, None, None, None, None))      # odd row: nothing observed
    rows.append((n + 1, *rows[0][1:]))            # odd row: a repeat of the first
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, d double")
    out = {r["id"]: r for r in forest_impute.forest_impute(df, "id", COLS, num_trees=20, max_depth=6).collect()}
    assert len(out) == len(rows)
    metrics = last("impute_forest")
    assert 1 <= metrics["rounds"] <= 10 and len(metrics["changes"]) == metrics["rounds"]
    observed = {c: [r[1 + j] for r in rows if r[1 + j] is not None] for j, c in enumerate(COLS)}
    for r in rows:
        got = out[r[0]]
        for j, c in enumerate(COLS):
            assert got[c] is not None
            if r[1 + j] is not None:
                assert got[c] == r[1 + j]
            else:
                assert min(observed[c]) <= got[c] <= max(observed[c])
    # On the masked known values the forests beat mean filling overall (errors scaled by column variance).
    forest_err = mean_err = 0.0
    for j, c in enumerate(COLS):
        idx = [i for i in range(n) if mask[i, j]]
        mean, var = float(np.mean(observed[c])), float(np.var(observed[c]))
        forest_err += sum((out[i][c] - full[i, j]) ** 2 for i in idx) / var
        mean_err += sum((mean - full[i, j]) ** 2 for i in idx) / var
    assert forest_err < 0.8 * mean_err


def test_impute_em_on_respondents_matches_rowwise_em(spark, sf001):
    import duckdb

    from prepwright.plans import survey
    cols = ["d1", "d2", "yas", "maas"]
    rows = duckdb.connect().execute(
        f"SELECT respondent_id, {', '.join(cols)} FROM read_parquet('{sf001}/respondents.parquet')").fetchall()
    x = np.array([[np.nan if v is None else v for v in r[1:]] for r in rows])
    mu, sigma = _rowwise_em(x)
    got = {r["respondent_id"]: r for r in survey.impute_em(spark, sf001).collect()}
    assert len(got) == len(rows)
    for r, xr in zip(rows, x):
        o = ~np.isnan(xr)
        expect = xr.copy()
        if (~o).any():
            if o.any():
                b = sigma[np.ix_(~o, o)] @ np.linalg.inv(sigma[np.ix_(o, o)])
                expect[~o] = mu[~o] + b @ (xr[o] - mu[o])
            else:
                expect[~o] = mu[~o]
        for j, c in enumerate(cols):
            assert got[r[0]][c] == pytest.approx(expect[j], rel=1e-6, abs=1e-9), (r[0], c)
