"""Pairwise-complete moments of many numeric columns in one pass.

Correlating k columns pair by pair needs, for every pair, sums over the rows
where both are present.  Written as SQL aggregates that is O(k^2) aggregate
functions with several buffer slots each, and the plan (and its generated
code) grows quadratically.  Here every Arrow batch instead contributes a few
small matrix products: with m = presence mask and z = value minus a global
shift (0 where missing),

    n[i, j]   = sum m_i m_j          a[i, j] = sum z_i m_j
    b[i, j]   = sum z_i^2 m_j        c[i, j] = sum z_i z_j

plus the masked minimum and maximum of column i where column j is present,
which detect constant columns exactly.  Each task sums its batches, and
Spark sums the tasks' matrices entry by entry with a map-side-combined
aggregate, so only k^2 numbers per task cross the shuffle and nothing but
the final k^2 entries reaches the driver.  Shifting by the column means
keeps the sums of squares free of cancellation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import col
from ..session import ship_package

_SUMS = ("n", "a", "b", "c")
_KIND = {name: i for i, name in enumerate(_SUMS + ("lo", "hi"))}


@dataclass
class PairMoments:
    """Pairwise-complete sums of ``columns`` (entries [i, j] cover rows where i and j are present)."""

    columns: list[str]
    shift: np.ndarray
    n: np.ndarray
    a: np.ndarray
    b: np.ndarray
    c: np.ndarray
    lo: np.ndarray
    hi: np.ndarray

    def pearson(self, i: int, j: int) -> float | None:
        """Correlation over rows where both are present; None below two rows or for a constant side."""
        n = self.n[i, j]
        if n < 2 or self.lo[i, j] == self.hi[i, j] or self.lo[j, i] == self.hi[j, i]:
            return None
        sx, sy = self.a[i, j], self.a[j, i]
        sxx = self.b[i, j] - sx * sx / n
        syy = self.b[j, i] - sy * sy / n
        sxy = self.c[i, j] - sx * sy / n
        if sxx <= 0 or syy <= 0:
            return None
        return float(max(-1.0, min(1.0, sxy / np.sqrt(sxx * syy))))


def _partial(k: int, shift: np.ndarray):
    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = {name: np.zeros((k, k)) for name in _SUMS}
        lo = np.full((k, k), np.inf)
        hi = np.full((k, k), -np.inf)
        seen = False
        for pdf in batches:
            if pdf.empty:
                continue
            seen = True
            x = pdf.to_numpy(dtype=np.float64, na_value=np.nan)
            m = ~np.isnan(x)
            mf = m.astype(np.float64)
            z = np.where(m, x - shift, 0.0)
            acc["n"] += mf.T @ mf
            acc["a"] += z.T @ mf
            acc["b"] += (z * z).T @ mf
            acc["c"] += z.T @ z
            for j in range(k):
                rows = m[:, j]
                if rows.any():
                    sub = x[rows]
                    lo[:, j] = np.fmin(lo[:, j], np.nanmin(np.where(np.isnan(sub), np.inf, sub), axis=0))
                    hi[:, j] = np.fmax(hi[:, j], np.nanmax(np.where(np.isnan(sub), -np.inf, sub), axis=0))
        if not seen:
            return
        ii, jj = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        parts = [pd.DataFrame({"kind": _KIND[name], "i": ii.ravel(), "j": jj.ravel(), "v": acc[name].ravel()})
                 for name in _SUMS]
        parts.append(pd.DataFrame({"kind": _KIND["lo"], "i": ii.ravel(), "j": jj.ravel(), "v": lo.ravel()}))
        parts.append(pd.DataFrame({"kind": _KIND["hi"], "i": ii.ravel(), "j": jj.ravel(), "v": hi.ravel()}))
        yield pd.concat(parts, ignore_index=True)
    return fn


def pair_moments(df: DataFrame, columns: Sequence[str]) -> PairMoments:
    """Pairwise-complete moments of ``columns`` (cast to double) in two scans of the columns."""
    cols = list(columns)
    k = len(cols)
    ship_package(df.sparkSession)
    values = df.select(*[col(c).cast("double").alias(f"v{i}") for i, c in enumerate(cols)])
    means = values.agg(*[F.avg(f"v{i}").alias(f"m{i}") for i in range(k)]).first()
    shift = np.array([means[f"m{i}"] if means[f"m{i}"] is not None else 0.0 for i in range(k)])
    partial = values.mapInPandas(_partial(k, shift), "kind int, i int, j int, v double")
    total = partial.groupBy("kind", "i", "j").agg(
        F.sum("v").alias("s"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    mats = {name: np.zeros((k, k)) for name in _SUMS}
    lo = np.full((k, k), np.inf)
    hi = np.full((k, k), -np.inf)
    for r in total.collect():
        if r["kind"] == _KIND["lo"]:
            lo[r["i"], r["j"]] = r["lo"]
        elif r["kind"] == _KIND["hi"]:
            hi[r["i"], r["j"]] = r["hi"]
        else:
            mats[_SUMS[r["kind"]]][r["i"], r["j"]] = r["s"]
    return PairMoments(cols, shift, mats["n"], mats["a"], mats["b"], mats["c"], lo, hi)
