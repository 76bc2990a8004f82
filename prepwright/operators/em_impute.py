"""Expectation-maximisation imputation under a multivariate normal law.

The rows enter the fit only through moments per missingness pattern (which of
the k columns are NULL): one aggregation pass gathers, for every pattern, the
row count, the means of the observed columns and their population
co-moments.  There are at most 2^k patterns, so each EM round afterwards is a
handful of k x k matrix operations on the driver whatever the row count, and
the expected sufficient statistics of a pattern follow exactly from its
moments because the conditional mean is affine in the observed cells.  A last
narrow pass writes each NULL cell's conditional mean as a column expression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import col
from ..report import report


@dataclass
class PatternMoments:
    """Moments of the rows that share one missingness pattern."""

    missing: tuple[bool, ...]
    n: int
    mean: np.ndarray      # length k; entries of missing columns unused
    cov: np.ndarray       # k x k population co-moments; only the observed block is used

    @property
    def observed(self) -> np.ndarray:
        return np.array([not m for m in self.missing])


@dataclass
class NormalImputer:
    """A fitted multivariate normal law over ``columns`` and its fit record."""

    columns: list[str]
    mean: np.ndarray
    cov: np.ndarray
    rounds: int
    log_likelihood: float
    history: list[float] = field(default_factory=list)

    def regression(self, missing: Sequence[bool]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Indices of observed and missing columns and B = S_mo S_oo^-1 for one pattern."""
        miss = np.array(missing, dtype=bool)
        o = np.flatnonzero(~miss)
        m = np.flatnonzero(miss)
        if len(o) == 0:
            return o, m, np.zeros((len(m), 0))
        b = self.cov[np.ix_(m, o)] @ np.linalg.pinv(self.cov[np.ix_(o, o)])
        return o, m, b

    def conditional_mean(self, missing: Sequence[bool]) -> dict[int, Column]:
        """Column expressions of the conditional mean of each missing column."""
        o, m, b = self.regression(missing)
        out = {}
        for row, i in enumerate(m):
            expr = F.lit(float(self.mean[i]))
            for j_pos, j in enumerate(o):
                coef = float(b[row, j_pos])
                if coef != 0.0:
                    expr = expr + F.lit(coef) * (col(self.columns[j]).cast("double") - F.lit(float(self.mean[j])))
            out[i] = expr
        return out

    def transform(self, df: DataFrame) -> DataFrame:
        """Fill every NULL cell of ``columns`` with its conditional mean; observed cells stay."""
        k = len(self.columns)
        fills: dict[int, Column] = {}
        # Every pattern of a small law is enumerated so that the transform also
        # serves rows whose pattern was absent from the fitting data.
        patterns = [tuple(bool(p >> i & 1) for i in range(k)) for p in range(1, 2 ** k)]
        code = _pattern_code(self.columns)
        for pattern in patterns:
            for i, expr in self.conditional_mean(pattern).items():
                key = sum(1 << j for j, miss in enumerate(pattern) if miss)
                fills[i] = (F.when(code == key, expr) if i not in fills
                            else fills[i].when(code == key, expr))
        exprs = []
        for i, c in enumerate(self.columns):
            exprs.append(F.coalesce(col(c).cast("double"), fills.get(i, F.lit(None).cast("double"))).alias(c))
        others = [col(c) for c in df.columns if c not in self.columns]
        return df.select(*others, *exprs).select(*[col(c) for c in df.columns])


def _pattern_code(columns: Sequence[str]) -> Column:
    """Bit i is set where column i is NULL."""
    code = F.lit(0)
    for i, c in enumerate(columns):
        code = code + F.when(col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0))
    return code


def pattern_moments(df: DataFrame, columns: Sequence[str]) -> list[PatternMoments]:
    """Count, observed means and population co-moments per missingness pattern (one pass).

    The aggregation combines map-side, so the shuffle carries at most 2^k rows
    per partition; covariances use Spark's merge-stable co-moment updates
    rather than raw sums of squares.
    """
    k = len(columns)
    vals = [col(c).cast("double").alias(f"v{i}") for i, c in enumerate(columns)]
    base = df.select(_pattern_code(columns).alias("pattern"), *vals)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(f"v{i}").alias(f"m{i}") for i in range(k)]
    aggs += [F.covar_pop(f"v{i}", f"v{j}").alias(f"c{i}_{j}") for i in range(k) for j in range(i, k)]
    out = []
    for r in base.groupBy("pattern").agg(*aggs).collect():
        missing = tuple(bool(r["pattern"] >> i & 1) for i in range(k))
        mean = np.array([r[f"m{i}"] if r[f"m{i}"] is not None else 0.0 for i in range(k)], dtype=float)
        cov = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                v = r[f"c{i}_{j}"]
                cov[i, j] = cov[j, i] = v if v is not None and not math.isnan(v) else 0.0
        out.append(PatternMoments(missing, int(r["n"]), mean, cov))
    return out


def _log_likelihood(stats: list[PatternMoments], mu: np.ndarray, sigma: np.ndarray) -> float:
    """Observed-data log-likelihood of the law (mu, sigma)."""
    total = 0.0
    for s in stats:
        o = np.flatnonzero(s.observed)
        if len(o) == 0:
            continue
        s_oo = sigma[np.ix_(o, o)]
        sign, logdet = np.linalg.slogdet(s_oo)
        if sign <= 0:
            return float("-inf")
        d = s.mean[o] - mu[o]
        scatter = s.cov[np.ix_(o, o)] + np.outer(d, d)
        total += -0.5 * s.n * (len(o) * math.log(2 * math.pi) + logdet + np.trace(np.linalg.solve(s_oo, scatter)))
    return float(total)


def _em_round(stats: list[PatternMoments], mu: np.ndarray, sigma: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One E step and M step computed from the pattern moments."""
    k = len(mu)
    total = sum(s.n for s in stats)
    centres = []
    spreads = np.zeros((k, k))
    for s in stats:
        o = np.flatnonzero(s.observed)
        m = np.flatnonzero(~s.observed)
        a = np.zeros((k, len(o)))            # full expected row = a @ x_o + const
        a[o, np.arange(len(o))] = 1.0
        centre = np.array(mu, dtype=float)
        centre[o] = s.mean[o]
        resid_cov = np.zeros((k, k))
        if len(m):
            if len(o):
                b = sigma[np.ix_(m, o)] @ np.linalg.pinv(sigma[np.ix_(o, o)])
                a[np.ix_(m, np.arange(len(o)))] = b
                centre[m] = mu[m] + b @ (s.mean[o] - mu[o])
                resid_cov[np.ix_(m, m)] = sigma[np.ix_(m, m)] - b @ sigma[np.ix_(o, m)]
            else:
                resid_cov[np.ix_(m, m)] = sigma[np.ix_(m, m)]
        within = a @ s.cov[np.ix_(o, o)] @ a.T if len(o) else np.zeros((k, k))
        centres.append((s.n, centre))
        spreads += s.n * (within + resid_cov)
    new_mu = sum(n * c for n, c in centres) / total
    for n, c in centres:
        d = c - new_mu
        spreads += n * np.outer(d, d)
    return new_mu, spreads / total


def fit_normal(df: DataFrame, columns: Sequence[str], tol: float = 1e-8, max_rounds: int = 200,
               job: str = "impute_em") -> NormalImputer:
    """Maximum-likelihood normal law of ``columns`` with missing cells, by EM.

    Starts from the column means and variances (zero covariances) and stops
    when no mean or covariance entry moves by more than ``tol`` relative, or
    after ``max_rounds`` rounds.  Columns without any observed value take no
    part and stay NULL.  Reports the rounds run and the final log-likelihood.
    """
    columns = list(columns)
    stats = pattern_moments(df, columns)
    k = len(columns)
    counts = np.zeros(k)
    sums = np.zeros(k)
    for s in stats:
        counts += s.n * s.observed
        sums += s.n * np.where(s.observed, s.mean, 0.0)
    usable = [i for i in range(k) if counts[i] > 0]
    if len(usable) < k:
        kept = [columns[i] for i in usable]
        fitted = fit_normal(df, kept, tol, max_rounds, job) if kept else None
        return _widen(fitted, columns, usable)
    mu = sums / counts
    var = np.zeros(k)
    for s in stats:
        d = s.mean - mu
        var += s.n * np.where(s.observed, np.diag(s.cov) + d * d, 0.0)
    sigma = np.diag(var / counts)
    history = []
    rounds = 0
    for rounds in range(1, max_rounds + 1):
        new_mu, new_sigma = _em_round(stats, mu, sigma)
        settled = (np.all(np.abs(new_mu - mu) <= tol * np.abs(mu))
                   and np.all(np.abs(new_sigma - sigma) <= tol * np.abs(sigma)))
        mu, sigma = new_mu, new_sigma
        history.append(_log_likelihood(stats, mu, sigma))
        if settled:
            break
    ll = history[-1] if history else _log_likelihood(stats, mu, sigma)
    report(job, rounds=rounds, log_likelihood=ll)
    return NormalImputer(columns, mu, sigma, rounds, ll, history)


def _widen(fitted: NormalImputer | None, columns: list[str], usable: list[int]) -> NormalImputer:
    """Law over ``columns`` where the unusable columns carry no information (never filled)."""
    k = len(columns)
    mu = np.full(k, np.nan)
    sigma = np.zeros((k, k))
    if fitted is not None:
        idx = np.array(usable)
        mu[idx] = fitted.mean
        sigma[np.ix_(idx, idx)] = fitted.cov
    return _PartialImputer(columns, mu, sigma, fitted.rounds if fitted else 0,
                           fitted.log_likelihood if fitted else 0.0, fitted.history if fitted else [], usable)


class _PartialImputer(NormalImputer):
    """A law whose columns without any observed value are left NULL."""

    def __init__(self, columns, mean, cov, rounds, log_likelihood, history, usable):
        super().__init__(columns, mean, cov, rounds, log_likelihood, history)
        self.usable = list(usable)

    def transform(self, df: DataFrame) -> DataFrame:
        inner = NormalImputer([self.columns[i] for i in self.usable],
                              self.mean[self.usable], self.cov[np.ix_(self.usable, self.usable)],
                              self.rounds, self.log_likelihood, self.history)
        return inner.transform(df) if self.usable else df


def impute_em(df: DataFrame, columns: Sequence[str], tol: float = 1e-8, max_rounds: int = 200,
              job: str = "impute_em") -> DataFrame:
    """Fit the normal law by EM and fill each NULL with its conditional mean."""
    return fit_normal(df, columns, tol, max_rounds, job).transform(df)
