"""Profiling reports: shape, types, distinct counts, summaries, correlations.

Reports take a table and return a long-format DataFrame; they never print.
Each one scans the table once for all requested columns (one aggregate or one
unpivot), so the number of jobs does not grow with the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import as_double, col, is_numeric, is_text, to_long_format, type_name
from ..functions.expressions import erfc_abs
from .moments import pair_moments
from .quantiles import column_quantiles


def _one_row_to_long(agg_row_df: DataFrame, entries: list[dict]) -> DataFrame:
    """Turn a one-row aggregate into one row per entry, lazily (no collect)."""
    structs = [F.struct(*[v.alias(k) for k, v in e.items()]) for e in entries]
    return agg_row_df.select(F.inline(F.array(*structs)))


# --- shape and counts ---------------------------------------------------------

def table_overview(df: DataFrame) -> DataFrame:
    """One row per column: position, type, rows, non-NULL and NULL counts."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count(col(f.name)).alias(f"__nn{i}") for i, f in enumerate(fields)])
    entries = [{
        "column": F.lit(f.name),
        "position": F.lit(i).cast("int"),
        "data_type": F.lit(type_name(f.dataType)),
        "rows": F.col("__rows"),
        "non_null": F.col(f"__nn{i}"),
        "nulls": F.col("__rows") - F.col(f"__nn{i}"),
    } for i, f in enumerate(fields)]
    return _one_row_to_long(agg, entries)


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column, nulls, non_nulls)`` for every column, from one aggregate."""
    cols = list(columns) if columns is not None else df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count(col(c)).alias(f"__nn{i}") for i, c in enumerate(cols)])
    entries = [{"column": F.lit(c), "nulls": F.col("__rows") - F.col(f"__nn{i}"),
                "non_nulls": F.col(f"__nn{i}")} for i, c in enumerate(cols)]
    return _one_row_to_long(agg, entries)


def _distinct_value_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, value)`` as exact text, with -0.0 folded into 0.0 for floats."""
    exprs = []
    for c in columns:
        dt = df.schema[c].dataType
        v = col(c)
        if isinstance(dt, (T.DoubleType, T.FloatType)):
            v = F.when(v == 0, F.lit(0.0)).otherwise(v)
        exprs.append(v.cast("string").alias(c))
    wide = df.select(*exprs)
    return wide.unpivot([], [col(c) for c in columns], "column", "value")


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct non-NULL values per column.

    One unpivot, one ``distinct`` shuffle of ``(column, value)`` and a small
    count, instead of one Expand copy of the table per ``count(DISTINCT ...)``.
    """
    cols = list(columns) if columns is not None else df.columns
    spark = df.sparkSession
    pairs = _distinct_value_text(df, cols).where(F.col("value").isNotNull()).distinct()
    counted = pairs.groupBy("column").agg(F.count(F.lit(1)).alias("n_distinct"))
    names = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, _pos int")
    return (names.join(counted, "column", "left")
            .select("column", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"), "_pos"))


def _sketch_input(c: str, dt: T.DataType) -> Column:
    """Value in a type the HLL sketch takes, distinct exactly when the values are.

    The sketch skips empty text, so every text gets a character in front.  Floats become their shortest exact text (with -0.0 folded into 0.0),
    timestamps their microsecond count; other non-integer types their text.
    """
    v = col(c)
    if isinstance(dt, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return v
    if isinstance(dt, (T.StringType, T.BinaryType)):
        return F.concat(F.lit("=").cast(dt), v)
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return F.when(v == 0, F.lit(0.0)).otherwise(v).cast("string")
    if isinstance(dt, T.TimestampType):
        return F.unix_micros(v)
    return v.cast("string")


def approx_distinct_counts(df: DataFrame, columns: Sequence[str] | None = None,
                           lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog distinct counts of every column in one pass.

    Each column is summarised by a DataSketches HLL sketch with 2^lg_config_k
    buckets (relative standard error about 1.04 / 2^(lg_config_k/2), 0.8% at
    the default).  Sketches merge map-side, so each task ships one small
    binary sketch per column; small cardinalities are counted exactly in the
    sketch's list and set modes.  The result does not depend on row order or
    partitioning.
    """
    cols = list(columns) if columns is not None else df.columns
    agg = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(c, df.schema[c].dataType), lg_config_k))
                   .alias(f"__d{i}") for i, c in enumerate(cols)])
    entries = [{"column": F.lit(c), "n_distinct_approx": F.col(f"__d{i}").cast("double")}
               for i, c in enumerate(cols)]
    return _one_row_to_long(agg, entries)


def classify_columns(df: DataFrame, cat_th: int = 10, car_th: int = 20,
                     counts: DataFrame | None = None) -> DataFrame:
    """Role of each column: ``categorical``, ``numeric``, ``cardinal`` or ``other``.

    Text and boolean columns are categorical up to ``car_th`` distinct values
    and cardinal above; numeric columns are categorical below ``cat_th`` and
    numeric otherwise.
    """
    counts = counts if counts is not None else distinct_counts(df)
    kinds = df.sparkSession.createDataFrame(
        [(f.name, "text" if is_text(f.dataType) else "numeric" if is_numeric(f.dataType) else "other")
         for f in df.schema.fields], "column string, _kind string")
    n = F.col("n_distinct")
    role = (F.when(F.col("_kind") == "text", F.when(n <= car_th, "categorical").otherwise("cardinal"))
            .when(F.col("_kind") == "numeric", F.when(n < cat_th, "categorical").otherwise("numeric"))
            .otherwise("other"))
    return counts.join(F.broadcast(kinds), "column").select(
        "column", role.alias("role"), n.alias("n_distinct"), "_pos").orderBy("_pos").drop("_pos")


def screened_distinct_counts(df: DataFrame, columns: Sequence[str], limit: int) -> dict[str, int]:
    """Distinct non-NULL counts that are exact up to ``limit`` and only known to exceed it above.

    One pass of HLL sketches settles the high-cardinality columns: for small
    sets the sketch holds every hashed value (list and set modes), so it never
    over-counts them, and an estimate above twice ``limit`` proves the count
    is above ``limit``.  Only the remaining columns get the exact distinct
    shuffle, which spares it the id-like columns of a wide table.
    """
    cols = list(columns)
    if not cols:
        return {}
    est = {r["column"]: r["n_distinct_approx"] for r in approx_distinct_counts(df, cols, 12).collect()}
    low = [c for c in cols if est[c] <= 2 * limit]
    out = {c: int(est[c]) for c in cols if c not in low}
    if low:
        out.update({r["column"]: int(r["n_distinct"]) for r in distinct_counts(df, low).collect()})
    return out


def column_roles(df: DataFrame, cat_th: int = 10, car_th: int = 20,
                 exclude: Sequence[str] = ()) -> dict[str, list[str]]:
    """Driver-side ``{role: [columns in table order]}`` (a few names per column).

    Roles only compare counts with the thresholds, so the counts are screened
    rather than exact for high-cardinality columns.
    """
    roles: dict[str, list[str]] = {"categorical": [], "numeric": [], "cardinal": [], "other": []}
    cols = [c for c in df.columns if c not in exclude]
    counts = screened_distinct_counts(df, cols, max(cat_th, car_th))
    for c in cols:
        dt = df.schema[c].dataType
        n = counts[c]
        if is_text(dt):
            roles["categorical" if n <= car_th else "cardinal"].append(c)
        elif is_numeric(dt):
            roles["categorical" if n < cat_th else "numeric"].append(c)
        else:
            roles["other"].append(c)
    return roles


def encoding_candidates(df: DataFrame, exclude: Sequence[str] = (), max_one_hot: int = 10) -> DataFrame:
    """Columns to label-encode (text with 2 values) or one-hot (3..``max_one_hot`` values)."""
    cols = [c for c in df.columns if c not in exclude]
    counts = distinct_counts(df, cols)
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    n = F.col("n_distinct")
    cand = (F.when((n == 2) & F.col("column").isin(text), "binary")
            .when((n >= 3) & (n <= max_one_hot), "one_hot"))
    return counts.select("column", "n_distinct", cand.alias("candidate"), "_pos") \
        .where(F.col("candidate").isNotNull()).orderBy("_pos").drop("_pos")


# --- numeric summaries ----------------------------------------------------------

def _pct_name(q: float) -> str:
    return "p%02d" % round(q * 100)


def numeric_summary(df: DataFrame, columns: Sequence[str],
                    percentiles: Sequence[float] = (0.05, 0.10, 0.20, 0.30, 0.40, 0.50,
                                                    0.60, 0.70, 0.80, 0.90, 0.95, 0.99)) -> DataFrame:
    """Count, mean, sample deviation, min, exact percentiles and max per column.

    Long format ``(column, statistic, value)``; percentiles are named ``p05``,
    ``p10``, ... and interpolate at ``(n - 1) * q``.
    """
    cols = list(columns)
    moments = df.agg(*[e for i, c in enumerate(cols) for e in (
        F.count(as_double(c)).alias(f"c{i}"), F.avg(as_double(c)).alias(f"m{i}"),
        F.stddev_samp(as_double(c)).alias(f"s{i}"), F.min(as_double(c)).alias(f"lo{i}"),
        F.max(as_double(c)).alias(f"hi{i}"))]).first()
    qs = column_quantiles(df, cols, list(percentiles))
    rows = []
    for i, c in enumerate(cols):
        count = moments[f"c{i}"]
        std = moments[f"s{i}"] if count >= 2 else None
        rows.append((c, "count", float(count)))
        rows.append((c, "mean", moments[f"m{i}"]))
        rows.append((c, "std", std))
        rows.append((c, "min", moments[f"lo{i}"]))
        for q, v in zip(percentiles, qs[c]):
            rows.append((c, _pct_name(q), v))
        rows.append((c, "max", moments[f"hi{i}"]))
    return df.sparkSession.createDataFrame(rows, "column string, statistic string, value double")


def quantile_table(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Exact interpolated quantiles, one row per ``(column, q)``."""
    qs = column_quantiles(df, list(columns), list(probs))
    rows = [(c, float(q), v) for c in columns for q, v in zip(probs, qs[c])]
    return df.sparkSession.createDataFrame(rows, "column string, q double, value double")


def approx_quantile_table(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                          rank_error: float = 0.001) -> DataFrame:
    """Quantiles whose ranks lie within ``rank_error * n`` of ``q * n``, in one pass.

    ``percentile_approx`` with accuracy ``ceil(1 / rank_error)`` merges
    Greenwald-Khanna summaries map-side; the answers are column elements.
    """
    accuracy = int(-(-1 // rank_error)) * 2
    long_df = to_long_format(df, list(columns))
    agg = long_df.where(F.col("value").isNotNull()).groupBy("column").agg(
        F.percentile_approx("value", [float(q) for q in probs], accuracy).alias("_p"))
    qarr = F.array(*[F.lit(float(q)) for q in probs])
    return agg.select("column", F.posexplode("_p").alias("_i", "value")).select(
        "column", qarr[F.col("_i")].alias("q"), "value")


def column_modes(df: DataFrame, columns: Sequence[str], value_type: str = "double") -> DataFrame:
    """Most frequent non-NULL value per column; ties go to the smallest value.

    ``(column, value)`` counts are aggregated map-side, then one ``min_by`` per
    column picks ``(-count, value)``; no group holds all its values at once.
    """
    long_df = to_long_format(df, list(columns), value_type)
    counts = long_df.where(F.col("value").isNotNull()).groupBy("column", "value").count()
    return counts.groupBy("column").agg(
        F.min_by("value", F.struct((-F.col("count")).alias("k"), F.col("value").alias("v"))).alias("mode"))


def column_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mean, exact median, min, sum and mode per numeric column."""
    cols = list(columns)
    moments = df.agg(*[e for i, c in enumerate(cols) for e in (
        F.avg(as_double(c)).alias(f"m{i}"), F.min(as_double(c)).alias(f"lo{i}"),
        F.sum(as_double(c)).alias(f"s{i}"))]).first()
    med = column_quantiles(df, cols, [0.5])
    modes = {r["column"]: r["mode"] for r in column_modes(df, cols).collect()}
    rows = [(c, moments[f"m{i}"], med[c][0], moments[f"lo{i}"], moments[f"s{i}"], modes.get(c))
            for i, c in enumerate(cols)]
    return df.sparkSession.createDataFrame(
        rows, "column string, mean double, median double, min double, sum double, mode double")


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 20) -> DataFrame:
    """Counts in ``bins`` equal-width bins ``[lo, hi)`` between min and max; the last holds the max.

    Every bin appears (empty ones with 0).  A constant column has one bin.
    """
    cols = list(columns)
    spark = df.sparkSession
    fit = df.agg(*[e for i, c in enumerate(cols) for e in (
        F.min(as_double(c)).alias(f"lo{i}"), F.max(as_double(c)).alias(f"hi{i}"))]).first()
    grid = []
    for i, c in enumerate(cols):
        lo, hi = fit[f"lo{i}"], fit[f"hi{i}"]
        if lo is None:
            continue
        if lo == hi:
            grid.append((c, 1, lo, hi))
            continue
        width = (hi - lo) / bins
        for b in range(1, bins + 1):
            grid.append((c, b, lo + (b - 1) * width, lo + b * width))
    grid_df = spark.createDataFrame(grid, "column string, bin int, lo double, hi double")
    long_df = to_long_format(df, cols).where(F.col("value").isNotNull())
    lo_map = F.create_map(*[x for i, c in enumerate(cols) if fit[f"lo{i}"] is not None
                            for x in (F.lit(c), F.lit(fit[f"lo{i}"]))])
    hi_map = F.create_map(*[x for i, c in enumerate(cols) if fit[f"lo{i}"] is not None
                            for x in (F.lit(c), F.lit(fit[f"hi{i}"]))])
    lo = lo_map[F.col("column")]
    hi = hi_map[F.col("column")]
    width = (hi - lo) / F.lit(float(bins))
    raw = F.floor((F.col("value") - lo) / width).cast("int") + 1
    # Settle floating-point edge cases against the bin edges themselves.
    b_lo = lo + (raw - 1) * width
    b_hi = lo + raw * width
    adj = F.when(F.col("value") < b_lo, raw - 1).when(F.col("value") >= b_hi, raw + 1).otherwise(raw)
    b = F.when(hi == lo, F.lit(1)).otherwise(F.least(F.greatest(adj, F.lit(1)), F.lit(bins)))
    counts = long_df.groupBy("column", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    return grid_df.join(counts, ["column", "bin"], "left").select(
        "column", "bin", "lo", "hi", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def box_stats(df: DataFrame, columns: Sequence[str], whisker: float = 1.5) -> DataFrame:
    """Quartiles, fences, whisker ends (extremes inside the fences) and outlier count."""
    cols = list(columns)
    qs = column_quantiles(df, cols, [0.25, 0.5, 0.75])
    fences = {}
    for c in cols:
        q1, med, q3 = qs[c]
        if q1 is None:
            fences[c] = (None, None, None, None, None)
        else:
            iqr = q3 - q1
            fences[c] = (q1, med, q3, q1 - whisker * iqr, q3 + whisker * iqr)
    aggs = []
    for i, c in enumerate(cols):
        v = as_double(c)
        _, _, _, low, up = fences[c]
        if low is None:
            aggs += [F.lit(None).cast("double").alias(f"wl{i}"), F.lit(None).cast("double").alias(f"wh{i}"),
                     F.lit(0).cast("bigint").alias(f"o{i}")]
            continue
        aggs += [F.min(F.when(v >= low, v)).alias(f"wl{i}"), F.max(F.when(v <= up, v)).alias(f"wh{i}"),
                 F.count(F.when((v < low) | (v > up), 1)).alias(f"o{i}")]
    res = df.agg(*aggs).first()
    rows = [(c, *fences[c], res[f"wl{i}"], res[f"wh{i}"], int(res[f"o{i}"])) for i, c in enumerate(cols)]
    return df.sparkSession.createDataFrame(
        rows, "column string, q1 double, median double, q3 double, low double, up double, "
              "whisker_low double, whisker_high double, n_outliers bigint")


# --- categories and targets ------------------------------------------------------

def _level_counts(df: DataFrame, columns: Sequence[str], target=None) -> DataFrame:
    """``(column, value, count[, target_sum, target_n], total)`` with NULL levels kept for totals."""
    keep = []
    base = df
    if target is not None:
        base = df.withColumn("__target", target.cast("double"))
        keep = ["__target"]
    long_df = to_long_format(base, list(columns), "string", keep=keep)
    aggs = [F.count(F.lit(1)).alias("count")]
    if target is not None:
        aggs += [F.sum("__target").alias("_tsum"), F.count("__target").alias("_tn")]
    counted = long_df.groupBy("column", "value").agg(*aggs)
    total = F.sum("count").over(Window.partitionBy("column"))
    levels = F.count("value").over(Window.partitionBy("column"))
    return counted.withColumn("_total", total).withColumn("n_levels", levels)


def category_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count and percent of all rows per non-NULL level of each column."""
    counted = _level_counts(df, columns)
    return counted.where(F.col("value").isNotNull()).select(
        "column", "value", F.col("count").cast("bigint").alias("count"),
        (F.lit(100.0) * F.col("count") / F.col("_total")).alias("percent"))


def target_by_category(df: DataFrame, target, columns: Sequence[str]) -> DataFrame:
    """Target mean, count and percent of all rows per non-NULL level of each column."""
    counted = _level_counts(df, columns, target)
    return counted.where(F.col("value").isNotNull()).select(
        "column", "value", (F.col("_tsum") / F.col("_tn")).alias("target_mean"),
        F.col("count").cast("bigint").alias("count"),
        (F.lit(100.0) * F.col("count") / F.col("_total")).alias("ratio"))


def rare_analysis(df: DataFrame, target, columns: Sequence[str]) -> DataFrame:
    """Per level: number of levels of its column, count, share of all rows, target mean."""
    counted = _level_counts(df, columns, target)
    return counted.where(F.col("value").isNotNull()).select(
        "column", "value", F.col("n_levels").cast("bigint").alias("n_levels"),
        F.col("count").cast("bigint").alias("count"),
        (F.col("count") / F.col("_total")).alias("ratio"),
        (F.col("_tsum") / F.col("_tn")).alias("target_mean"))


def numeric_by_target(df: DataFrame, target: str, columns: Sequence[str]) -> DataFrame:
    """Mean of each numeric column per target class, ``(target, column, mean)``."""
    agg = df.groupBy(col(target)).agg(*[F.avg(as_double(c)).alias(c) for c in columns])
    return agg.unpivot([col(target)], [col(c) for c in columns], "column", "mean")


def group_mean(df: DataFrame, key: str, columns: Sequence[str], suffix: str = "_mean") -> DataFrame:
    """Mean of columns per non-NULL key (NULL keys left out)."""
    return df.where(col(key).isNotNull()).groupBy(col(key)).agg(
        *[F.avg(as_double(c)).alias(f"{c}{suffix}") for c in columns])


def group_multi_agg(df: DataFrame, key: str, spec: dict[str, Sequence[str]],
                    drop_null_key: bool = True) -> DataFrame:
    """Several aggregates over several columns per key, named ``<column>_<aggregate>``.

    ``spec`` maps a column to aggregate names: mean, count, sum, min, max,
    median (approximate-free median needs ``grouped_quantiles``), std.
    """
    fns = {"mean": lambda c: F.avg(as_double(c)), "count": lambda c: F.count(col(c)),
           "sum": lambda c: F.sum(col(c)), "min": lambda c: F.min(col(c)),
           "max": lambda c: F.max(col(c)), "std": lambda c: F.stddev_samp(as_double(c))}
    base = df.where(col(key).isNotNull()) if drop_null_key else df
    return base.groupBy(col(key)).agg(
        *[fns[a](c).alias(f"{c}_{a}") for c, aggs in spec.items() for a in aggs])


# --- correlation and tests ----------------------------------------------------------

def pearson(a, b):
    """Guarded Pearson correlation over pairwise-complete rows.

    NULL when fewer than two pairs or either side is constant, where ``corr``
    would fail or give NaN.
    """
    return F.try_divide(F.regr_sxy(a, b), F.sqrt(F.regr_sxx(a, b) * F.regr_syy(a, b)))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(col_a, col_b, n, r)`` for every unordered pair, col_a before col_b in the given order.

    ``n`` counts the rows where both are present and ``r`` is their Pearson
    correlation (NULL below two rows or when a side is constant there).  The
    sums come from :func:`moments.pair_moments`, whose plan size does not grow
    with the number of pairs; the result has one row per pair.
    """
    cols = list(columns)
    mom = pair_moments(df, cols)
    rows = [(a, b, int(mom.n[i, j]), mom.pearson(i, j))
            for i, a in enumerate(cols) for j, b in enumerate(cols) if j > i]
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, n bigint, r double")


def target_correlation(df: DataFrame, target: str, columns: Sequence[str]) -> DataFrame:
    """Correlation of each column with the target, ranked high to low (NULL last, ties by name)."""
    t = as_double(target)
    agg = df.agg(*[pearson(t, as_double(c)).alias(f"r{i}") for i, c in enumerate(columns)])
    entries = [{"column": F.lit(c), "r": F.col(f"r{i}")} for i, c in enumerate(columns)]
    long_df = _one_row_to_long(agg, entries)
    w = Window.orderBy(F.col("r").desc_nulls_last(), F.col("column"))
    # The window runs over one row per column, never over table rows.
    return long_df.withColumn("rank", F.row_number().over(w).cast("int"))


def proportion_ztest(df: DataFrame, target: str, tests: dict[str, object]) -> DataFrame:
    """Two-proportion z-tests of a 0/1 target between group 1 (predicate true) and group 2.

    Counts come from one aggregate; z uses the pooled rate and the two-sided
    p-value is ``erfc(|z| / sqrt(2))``.  z and p are NULL when a group is empty
    or the pooled rate is 0 or 1.
    """
    t = col(target).cast("double")
    aggs = []
    for i, (name, pred) in enumerate(tests.items()):
        g1 = F.coalesce(pred, F.lit(False))
        aggs += [F.sum(F.when(g1, t)).alias(f"x1_{i}"), F.count(F.when(g1, 1)).alias(f"n1_{i}"),
                 F.sum(F.when(~g1, t)).alias(f"x2_{i}"), F.count(F.when(~g1, 1)).alias(f"n2_{i}")]
    agg = df.agg(*aggs)
    entries = []
    for i, name in enumerate(tests):
        x1 = F.coalesce(F.col(f"x1_{i}"), F.lit(0.0))
        x2 = F.coalesce(F.col(f"x2_{i}"), F.lit(0.0))
        n1, n2 = F.col(f"n1_{i}").cast("double"), F.col(f"n2_{i}").cast("double")
        p = (x1 + x2) / (n1 + n2)
        valid = (n1 > 0) & (n2 > 0) & (p > 0) & (p < 1)
        z = F.when(valid, (x1 / n1 - x2 / n2) / F.sqrt(p * (1 - p) * (1 / n1 + 1 / n2)))
        entries.append({"test": F.lit(name), "x1": x1.cast("bigint"), "n1": F.col(f"n1_{i}").cast("bigint"),
                        "x2": x2.cast("bigint"), "n2": F.col(f"n2_{i}").cast("bigint"),
                        "z": z, "p_value": erfc_abs(z / F.lit(2.0 ** 0.5))})
    return _one_row_to_long(agg, entries)
