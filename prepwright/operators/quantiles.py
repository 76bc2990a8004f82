"""Exact, linearly interpolated quantiles by one method at every size.

A quantile ``q`` of ``n`` sorted non-NULL values is the value at position ``(n - 1) * q``, interpolating between the
two neighbouring ranks.  Spark's ``percentile`` keeps every distinct value of a group in one buffer; here no task does.

* ``column_quantiles``: a first scan brackets each wanted rank between two approximate quantiles, a few numbers per
  column that become literals in the second scan.  There, values outside the brackets collapse into counts on the map
  side, so only values inside a bracket are shuffled, about ``6 / accuracy`` of a column per quantile.
* ``grouped_quantiles``: values are cut into pieces at common edges, and every piece of a group is counted by itself.
  A hot group is thus spread over as many tasks as there are pieces, and only the pieces that hold a wanted rank
  are sorted.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import as_double, col, range_index

DEFAULT_ACCURACY = 100_000
#: Pieces that the values of grouped quantiles are cut into.
PIECES = 128


def _between(low: float, high: float, position: float) -> float:
    return low if low == high else low + (high - low) * (position - math.floor(position))


def column_quantiles(df: DataFrame, columns: list[str], probs: list[float], accuracy: int = DEFAULT_ACCURACY,
                     slack: float = 3.0) -> dict[str, list[float | None]]:
    """Exact quantiles of several numeric columns in two scans of ``df``.

    Returns ``{column: [value per prob]}``; a column without values gives NULLs.  Brackets reach ``slack / accuracy``
    to both sides of a wanted rank, three times the error of the approximation.  Should a rank still lie outside,
    that column is done again with wider brackets.
    """
    names = list(dict.fromkeys(columns))
    if not names or not probs:
        return {c: [] for c in names}
    values = df.select(*[as_double(c).alias(f"v{i}") for i, c in enumerate(names)])
    edges = [min(1.0, max(0.0, q + side * slack / accuracy)) for q in probs for side in (-1, 1)]
    rough = values.agg(*[F.count(f"v{i}").alias(f"n{i}") for i in range(len(names))],
                       *[F.percentile_approx(f"v{i}", edges, accuracy).alias(f"e{i}") for i in range(len(names))]).first()
    found: dict[str, list[float | None]] = {c: [None] * len(probs) for c in names}
    wanted, cells = [], []
    for i in range(len(names)):
        n, cuts = rough[f"n{i}"], rough[f"e{i}"]
        if not n:
            continue
        wanted += [(i, r) for r in sorted({f((n - 1) * q) for q in probs for f in (math.floor, math.ceil)})]
        brackets: list[list[float]] = []
        for low, high in sorted(zip(cuts[::2], cuts[1::2])):
            if brackets and low <= brackets[-1][1]:
                brackets[-1][1] = max(high, brackets[-1][1])
            else:
                brackets.append([low, high])
        # Segments follow value order: even ones are gaps, odd ones brackets.
        v = F.col(f"v{i}")
        segment = sum(((v >= low).cast("int") + (v > high).cast("int") for low, high in brackets), F.lit(0))
        cells.append(F.struct(F.lit(i).alias("i"), segment.alias("segment"), v.alias("v")))
    if not wanted:
        return found

    rows = values.select(F.explode(F.array(*cells)).alias("x")).select("x.*").where("v IS NOT NULL")
    counts = rows.groupBy("i", "segment", F.when(F.col("segment") % 2 == 1, F.col("v")).alias("value")).agg(
        F.count("*").alias("n"), F.min("v").alias("least"), F.max("v").alias("most"))
    to_here = lambda w: w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = counts.groupBy("i", "segment").agg(F.sum("n").alias("size")).select(
        "i", "segment", (F.sum("size").over(to_here(Window.partitionBy("i").orderBy("segment"))) - F.col("size")).alias("start"))
    ranked = counts.join(starts, ["i", "segment"]).withColumn(
        "end", F.col("start") + F.sum("n").over(to_here(Window.partitionBy("i", "segment").orderBy("value"))))
    first, rank = F.col("end") - F.col("n"), F.col("rank")
    ranks = df.sparkSession.createDataFrame(wanted, "i int, rank long")
    hits = ranked.join(F.broadcast(ranks), "i").where((rank >= first) & (rank < F.col("end"))).select(
        "i", "rank", F.when(rank == first, F.col("least")).when(rank == F.col("end") - 1, F.col("most"))
        .when(F.col("least") == F.col("most"), F.col("least")).alias("value"))
    at = {(r["i"], r["rank"]): r["value"] for r in hits.collect()}

    missed = [names[i] for i in {i for (i, _), value in at.items() if value is None}]
    for i, c in enumerate(names):
        if rough[f"n{i}"] and c not in missed:
            places = [(rough[f"n{i}"] - 1) * q for q in probs]
            found[c] = [_between(at[i, math.floor(p)], at[i, math.ceil(p)], p) for p in places]
    return found | (column_quantiles(df, missed, probs, accuracy, 10 * slack) if missed else {})


def grouped_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float], pieces: int = PIECES) -> DataFrame:
    """Exact quantiles of ``value`` per group, as a DataFrame ``(keys..., q, value)``.

    Groups without a value, and rows with a NULL key, give no row.
    """
    rows = df.select(*[col(k) for k in keys], as_double(value).alias("_v")).dropna()
    cuts = rows.agg(F.percentile_approx("_v", [k / pieces for k in range(1, pieces)], 10 * pieces).alias("c")).first()["c"]
    counts = rows.groupBy(*[col(k) for k in keys], range_index(F.col("_v"), sorted(set(cuts or []))).alias("_piece"), "_v").agg(
        F.count("*").alias("_c"))

    group = Window.partitionBy(*[col(k) for k in keys])
    to_here = lambda w: w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = counts.groupBy(*[col(k) for k in keys], "_piece").agg(F.sum("_c").alias("_size")).withColumns({
        "_n": F.sum("_size").over(group),
        "_start": F.sum("_size").over(to_here(group.orderBy("_piece"))) - F.col("_size")})
    place = lambda q: (F.col("_n") - 1) * F.lit(float(q))
    ranks = F.array(*[F.struct(F.lit(j).alias("j"), F.lit(side).alias("side"), f(place(q)).cast("long").alias("rank"))
                      for j, q in enumerate(probs) for side, f in enumerate((F.floor, F.ceil))])
    held = F.filter(ranks, lambda t: (t["rank"] >= F.col("_start")) & (t["rank"] < F.col("_start") + F.col("_size")))
    wanted = sizes.withColumn("_held", held).where(F.size("_held") > 0).drop("_size")

    own = to_here(Window.partitionBy(*[col(k) for k in keys], "_piece").orderBy("_v"))
    ranked = counts.join(wanted, [*keys, "_piece"]).withColumn("_end", F.col("_start") + F.sum("_c").over(own))
    hits = ranked.select(*[col(k) for k in keys], "_n", "_v", F.explode(F.filter(
        "_held", lambda t: (t["rank"] >= F.col("_end") - F.col("_c")) & (t["rank"] < F.col("_end")))).alias("_t"))
    side = lambda s: F.max(F.when(F.col("_t.side") == s, F.col("_v")))
    ends = hits.groupBy(*[col(k) for k in keys], "_n", F.col("_t.j").alias("_j")).agg(side(0).alias("_low"), side(1).alias("_high"))
    q = F.array(*[F.lit(float(p)) for p in probs])[F.col("_j")]
    part = (F.col("_n") - 1) * q - F.floor((F.col("_n") - 1) * q)
    between = F.when(F.col("_low") == F.col("_high"), F.col("_low")).otherwise(
        F.col("_low") + (F.col("_high") - F.col("_low")) * part)
    return ends.select(*[col(k) for k in keys], q.alias("q"), between.alias("value"))
