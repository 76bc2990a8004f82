"""Drift between two states of a table: how far the distribution of each column has moved."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import as_double, col
from .quantiles import column_quantiles

#: A group that one side lacks counts as this share there, so that its logarithm exists.
LEAST_SHARE = 0.0001
MISSING = "missing"


def _bin(value: Column, edges: Sequence[float]) -> Column:
    """Number of edges below the value: bins are closed on the right and open-ended outside."""
    return sum(((value > F.lit(e)).cast("int") for e in edges), F.lit(0))


def drift_report(before: DataFrame, now: DataFrame, numeric: Sequence[str], text: Sequence[str], bins: int = 10) -> DataFrame:
    """Missing shares and population stability index of each column: column, missing_before, missing_now, psi.

    Numbers fall into ``bins`` groups with equal shares of the earlier values, every text value is a group, and so is a
    missing value.  psi sums (q - p) * ln(q / p) over the groups' shares p before and q now.  It is 0 for equal
    distributions.  Only counts per group are shuffled.
    """
    edges = column_quantiles(before, list(numeric), [k / bins for k in range(1, bins)])
    groups = {c: _bin(as_double(c), sorted({e for e in edges[c] if e is not None})).cast("string") for c in numeric}
    present = {c: as_double(c).isNotNull() for c in numeric} | {c: col(c).isNotNull() for c in text}
    groups |= {c: col(c).cast("string") for c in text}
    cells = [F.struct(F.lit(c).alias("column"), (~present[c]).alias(MISSING), F.when(present[c], groups[c]).alias("group"))
             for c in [*numeric, *text]]
    sides = [df.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*", F.lit(side).alias("side"))
             for side, df in enumerate((before, now))]
    counts = sides[0].union(sides[1]).groupBy("column", MISSING, "group").agg(
        F.count_if(F.col("side") == 0).alias("n_before"), F.count_if(F.col("side") == 1).alias("n_now"))
    totals = counts.groupBy("column").agg(F.sum("n_before").alias("all_before"), F.sum("n_now").alias("all_now"))
    share = lambda side: F.coalesce(F.try_divide(F.col(f"n_{side}"), F.col(f"all_{side}")), F.lit(0.0))
    p, q = (F.when(share(s) == 0, LEAST_SHARE).otherwise(share(s)) for s in ("before", "now"))
    missing = lambda side: F.sum(F.when(F.col(MISSING), share(side)).otherwise(0.0))
    return counts.join(totals, "column").groupBy("column").agg(
        missing("before").alias("missing_before"), missing("now").alias("missing_now"), F.sum((q - p) * F.ln(q / p)).alias("psi"))
