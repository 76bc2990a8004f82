"""Interquartile-range fences and the treatments built on them.

Fitting the fences is one exact-quantile job for all columns; flagging,
removing, capping and mean replacement are then single projections or filters
with the fences as literals, so Parquet scans can still prune and push down.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import as_double, col
from .quantiles import column_quantiles


@dataclass(frozen=True)
class Fence:
    q1: float | None
    q3: float | None
    low: float | None
    up: float | None


def fit_fences(df: DataFrame, columns: Sequence[str], q1: float = 0.25, q3: float = 0.75,
               whisker: float = 1.5) -> dict[str, Fence]:
    """``low = Q1 - 1.5 IQR`` and ``up = Q3 + 1.5 IQR`` per column (exact quantiles)."""
    qs = column_quantiles(df, list(columns), [q1, q3])
    out = {}
    for c in columns:
        a, b = qs[c]
        if a is None:
            out[c] = Fence(None, None, None, None)
        else:
            iqr = b - a
            out[c] = Fence(a, b, a - whisker * iqr, b + whisker * iqr)
    return out


def approx_fences(df: DataFrame, columns: Sequence[str], rank_error: float = 0.001,
                  whisker: float = 1.5) -> dict[str, Fence]:
    """Fences from approximate quartiles whose ranks are within ``rank_error * n``.

    One pass of mergeable Greenwald-Khanna summaries, for tables where even
    the two-scan exact method is not worth its cost.
    """
    accuracy = int(-(-1 // rank_error)) * 2
    row = df.agg(*[F.percentile_approx(as_double(c), [0.25, 0.75], accuracy).alias(f"p{i}")
                   for i, c in enumerate(columns)]).first()
    out = {}
    for i, c in enumerate(columns):
        p = row[f"p{i}"]
        if p is None or p[0] is None:
            out[c] = Fence(None, None, None, None)
        else:
            a, b = p
            out[c] = Fence(a, b, a - whisker * (b - a), b + whisker * (b - a))
    return out


def outlier_flag(c: Column | str, fence: Fence, side: str = "both") -> Column:
    """True strictly outside the fences (``both``) or below the lower one (``low``); NULL gives false."""
    v = as_double(c) if isinstance(c, str) else c
    if fence.low is None:
        return F.lit(False)
    pred = v < F.lit(fence.low)
    if side == "both":
        pred = pred | (v > F.lit(fence.up))
    elif side == "high":
        pred = v > F.lit(fence.up)
    return F.coalesce(pred, F.lit(False))


def outlier_counts(df: DataFrame, fences: dict[str, Fence]) -> DataFrame:
    """``(column, q1, q3, low, up, n_below, n_above, has_outliers)`` from one aggregate."""
    cols = list(fences)
    aggs = []
    for i, c in enumerate(cols):
        f = fences[c]
        v = as_double(c)
        if f.low is None:
            aggs += [F.lit(0).alias(f"b{i}"), F.lit(0).alias(f"a{i}")]
        else:
            aggs += [F.count(F.when(v < f.low, 1)).alias(f"b{i}"), F.count(F.when(v > f.up, 1)).alias(f"a{i}")]
    row = df.agg(*aggs).first()
    rows = [(c, fences[c].q1, fences[c].q3, fences[c].low, fences[c].up, int(row[f"b{i}"]), int(row[f"a{i}"]),
             (int(row[f"b{i}"]) + int(row[f"a{i}"])) > 0) for i, c in enumerate(cols)]
    return df.sparkSession.createDataFrame(
        rows, "column string, q1 double, q3 double, low double, up double, n_below bigint, n_above bigint, "
              "has_outliers boolean")


def outlier_rows(df: DataFrame, c: str, fence: Fence) -> DataFrame:
    """Rows outlying in ``c``; NULL never appears.

    The filter is a plain comparison with literal fences, so it reaches the
    Parquet scan and row groups wholly inside the fences are skipped.
    """
    if fence.low is None:
        return df.where(F.lit(False))
    v = col(c)
    pred = (v < F.lit(fence.low)) | (v > F.lit(fence.up))
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        # NaN counts as missing; Spark orders it above every number.
        pred = pred & ~F.isnan(v)
    return df.where(pred)


def remove_outliers(df: DataFrame, fences: dict[str, Fence]) -> DataFrame:
    """Drop rows outlying in any fenced column; NULL cells never cause a drop.

    Written as "NULL or inside the fences" per column.
    """
    keep = F.lit(True)
    for c, f in fences.items():
        if f.low is None:
            continue
        v = as_double(c)
        keep = keep & (v.isNull() | ((v >= F.lit(f.low)) & (v <= F.lit(f.up))))
    return df.where(keep)


def cap_outliers(df: DataFrame, fences: dict[str, Fence], side: str = "both") -> DataFrame:
    """Clamp to the fences (as doubles); NULL stays NULL."""
    exprs = {}
    for c, f in fences.items():
        v = as_double(c)
        if f.low is None:
            exprs[c] = v
            continue
        e = F.when(v < F.lit(f.low), F.lit(f.low))
        if side == "both":
            e = e.when(v > F.lit(f.up), F.lit(f.up))
        exprs[c] = e.otherwise(v)
    return df.withColumns(exprs)


def outliers_to_mean(df: DataFrame, c: str, fence: Fence, mean: float | None) -> DataFrame:
    """Outlying values become ``mean`` (taken with the outliers included)."""
    v = as_double(c)
    return df.withColumn(c, F.when(outlier_flag(c, fence), F.lit(mean)).otherwise(v))
