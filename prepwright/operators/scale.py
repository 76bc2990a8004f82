"""Scalers and binning as fitted transforms.

Fitting is one aggregate (or one exact-quantile job); applying is a projection
with the statistics as literals, so a fitted scaler also works unchanged on a
streaming DataFrame.  A zero spread counts as 1, so a constant column maps to
0 (or the low end of a min-max range).  NULL stays NULL.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import as_double, col
from .quantiles import column_quantiles


@dataclass
class ScalerModel:
    """Per-column ``(center, scale)``; transform is ``(x - center) / scale * span + low``."""
    kind: str
    center: dict[str, float | None] = field(default_factory=dict)
    scale: dict[str, float | None] = field(default_factory=dict)
    low: float = 0.0
    span: float = 1.0

    def expr(self, c: str, source: Column | None = None) -> Column:
        v = as_double(c) if source is None else source
        center, scale = self.center.get(c), self.scale.get(c)
        if center is None:
            return F.lit(None).cast("double")
        out = (v - F.lit(center)) / F.lit(scale)
        if self.kind == "minmax":
            out = out * F.lit(self.span) + F.lit(self.low)
        return out

    def inverse_expr(self, c: str, source: Column | None = None) -> Column:
        v = as_double(c) if source is None else source
        center, scale = self.center.get(c), self.scale.get(c)
        if center is None:
            return F.lit(None).cast("double")
        if self.kind == "minmax":
            v = (v - F.lit(self.low)) / F.lit(self.span)
        return v * F.lit(scale) + F.lit(center)

    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        return df.withColumns({f"{c}{suffix}": self.expr(c) for c in self.center})

    def inverse_transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        return df.withColumns({f"{c}{suffix}": self.inverse_expr(c) for c in self.center})

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> "ScalerModel":
        return ScalerModel(**json.loads(text))


def _spread(s: float | None) -> float | None:
    if s is None:
        return None
    return 1.0 if s == 0 else s


def fit_standard(df: DataFrame, columns: Sequence[str]) -> ScalerModel:
    """Mean and population standard deviation (divisor n)."""
    row = df.agg(*[e for i, c in enumerate(columns) for e in (
        F.avg(as_double(c)).alias(f"m{i}"), F.stddev_pop(as_double(c)).alias(f"s{i}"))]).first()
    return ScalerModel("standard", {c: row[f"m{i}"] for i, c in enumerate(columns)},
                       {c: _spread(row[f"s{i}"]) for i, c in enumerate(columns)})


def fit_robust(df: DataFrame, columns: Sequence[str]) -> ScalerModel:
    """Exact median and interquartile range."""
    qs = column_quantiles(df, list(columns), [0.25, 0.5, 0.75])
    center, scale = {}, {}
    for c in columns:
        q1, med, q3 = qs[c]
        center[c] = med
        scale[c] = None if q1 is None else _spread(q3 - q1)
    return ScalerModel("robust", center, scale)


def fit_minmax(df: DataFrame, columns: Sequence[str], feature_range: tuple[float, float] = (0.0, 1.0)) -> ScalerModel:
    row = df.agg(*[e for i, c in enumerate(columns) for e in (
        F.min(as_double(c)).alias(f"lo{i}"), F.max(as_double(c)).alias(f"hi{i}"))]).first()
    center = {c: row[f"lo{i}"] for i, c in enumerate(columns)}
    scale = {c: None if row[f"lo{i}"] is None else _spread(row[f"hi{i}"] - row[f"lo{i}"])
             for i, c in enumerate(columns)}
    lo, hi = feature_range
    return ScalerModel("minmax", center, scale, low=float(lo), span=float(hi - lo))


def fit_quantile_edges(df: DataFrame, c: str, bins: int, drop_duplicates: bool = False) -> list[float]:
    """Equal-frequency edges e0..e_bins from exact quantiles; repeated edges are an error."""
    probs = [i / bins for i in range(bins + 1)]
    edges = column_quantiles(df, [c], probs)[c]
    if edges[0] is None:
        return []
    if len(set(edges)) != len(edges):
        if not drop_duplicates:
            raise ValueError(f"quantile bin edges of column {c!r} repeat: {edges}")
        edges = sorted(set(edges))
    return edges


def bin_index(c: Column | str, edges: Sequence[float]) -> Column:
    """Bin b (1-based) holds ``(e[b-1], e[b]]``; bin 1 also holds ``e[0]``; NULL outside."""
    v = as_double(c) if isinstance(c, str) else c
    expr = F.when((v >= F.lit(edges[0])) & (v <= F.lit(edges[1])), F.lit(1))
    for b in range(2, len(edges)):
        expr = expr.when((v > F.lit(edges[b - 1])) & (v <= F.lit(edges[b])), F.lit(b))
    return expr


def normalize_columns(df: DataFrame, columns: Sequence[str], suffix: str = "") -> DataFrame:
    from ..functions.expressions import normalize_rows
    return df.withColumns({f"{c}{suffix}": e for c, e in normalize_rows(columns).items()})
