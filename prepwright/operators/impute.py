"""Deleting and filling missing values.

Fills are fitted transforms: one small aggregate computes the statistics, and
the fill itself is a projection (or one join for group statistics).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import as_double, col
from .missing import null_count_map
from .profile import column_modes
from ..report import report
from ..session import cut_lineage
from .quantiles import column_quantiles


# --- deletion ------------------------------------------------------------------

def drop_rows_any_null(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    return df.na.drop("any", subset=list(subset) if subset else None)


def drop_rows_all_null(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    return df.na.drop("all", subset=list(subset) if subset else None)


def null_column_report(df: DataFrame, how: str) -> tuple[DataFrame, list[str]]:
    """Fit which columns to drop: ``any`` NULL or ``all`` NULL (non-empty table).

    Returns the report ``(column, nulls, dropped)`` and the kept column names.
    """
    rows, nulls = null_count_map(df)
    if how == "any":
        dropped = {c: nulls[c] > 0 for c in df.columns}
    else:
        dropped = {c: rows > 0 and nulls[c] == rows for c in df.columns}
    found = df.sparkSession.createDataFrame(
        [(c, nulls[c], dropped[c]) for c in df.columns], "column string, nulls bigint, dropped boolean")
    return found, [c for c in df.columns if not dropped[c]]


def drop_null_columns(df: DataFrame, how: str, output_path: str | None = None) -> DataFrame:
    """Drop columns with any (or only) NULLs; optionally write the narrowed table.

    Returns the report.  The narrowed table keeps every row and the remaining
    columns in their original order.
    """
    found, kept = null_column_report(df, how)
    if output_path is not None:
        df.select(*[col(c) for c in kept]).write.mode("errorifexists").parquet(output_path)
        report(f"drop_columns_{how}_null", table=output_path, columns=len(kept))
    return found


# --- constant and statistic fills -----------------------------------------------

def fill_constant(df: DataFrame, columns: Sequence[str], value) -> DataFrame:
    return df.withColumns({c: F.coalesce(col(c), F.lit(value).cast(df.schema[c].dataType)) for c in columns})


def fit_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    row = df.agg(*[F.avg(as_double(c)).alias(f"m{i}") for i, c in enumerate(columns)]).first()
    return {c: row[f"m{i}"] for i, c in enumerate(columns)}


def fit_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    qs = column_quantiles(df, list(columns), [0.5])
    return {c: qs[c][0] for c in columns}


def fit_modes(df: DataFrame, columns: Sequence[str], value_type: str = "string") -> dict:
    rows = column_modes(df, list(columns), value_type).collect()
    found = {r["column"]: r["mode"] for r in rows}
    return {c: found.get(c) for c in columns}


def apply_fill(df: DataFrame, values: dict, as_double_cols: bool = True) -> DataFrame:
    """Replace NULLs with fitted values; numeric columns become doubles first."""
    exprs = {}
    for c, v in values.items():
        if as_double_cols:
            exprs[c] = F.coalesce(as_double(c), F.lit(v).cast("double"))
        else:
            exprs[c] = F.coalesce(col(c), F.lit(v).cast(df.schema[c].dataType))
    return df.withColumns(exprs)


def fill_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return apply_fill(df, fit_means(df, columns))


def fill_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return apply_fill(df, fit_medians(df, columns))


def fill_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return apply_fill(df, fit_modes(df, columns), as_double_cols=False)


def fill_by_type(df: DataFrame, numeric: Sequence[str], text: Sequence[str], max_levels: int = 10) -> DataFrame:
    """Mean for numeric columns; mode for text with at most ``max_levels`` values; other text untouched."""
    from .profile import distinct_counts
    counts = {r["column"]: r["n_distinct"] for r in distinct_counts(df, list(text)).collect()} if text else {}
    low_card = [c for c in text if counts.get(c, 0) <= max_levels]
    out = apply_fill(df, fit_means(df, numeric))
    if low_card:
        out = apply_fill(out, fit_modes(df, low_card), as_double_cols=False)
    return out


def fill_group_mean(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """NULLs take their group's mean; a NULL key or a group without values stays NULL.

    One partial aggregate per group and one equi-join back.  The joined side
    has one row per group; AQE broadcasts it when it is small and otherwise
    splits a hot group's partition for the sort-merge join.
    """
    means = df.where(col(key).isNotNull()).groupBy(col(key).alias("__k")).agg(
        *[F.avg(as_double(c)).alias(f"__m{i}") for i, c in enumerate(columns)])
    joined = df.join(means, col(key) == F.col("__k"), "left")
    return joined.withColumns(
        {c: F.coalesce(as_double(c), F.col(f"__m{i}")) for i, c in enumerate(columns)}
    ).drop("__k", *[f"__m{i}" for i in range(len(columns))])


# --- ordered fills -----------------------------------------------------------------

def fill_ordered(df: DataFrame, order_by: str, columns: Sequence[str], direction: str = "forward",
                 rows_per_range: int = 1_000_000) -> DataFrame:
    """Forward or backward fill over one global order, without a single-task window.

    The table is range-partitioned by the order key into ranges of about ``rows_per_range`` rows and checkpointed, so
    a range keeps its rows when a task is repeated.  Each range fills within itself with a window; the last (or
    first) known value of every range forms a small table whose running carry crosses ranges that are
    wholly NULL, and is broadcast back.  Leading (trailing) NULLs stay NULL.
    """
    key = col(order_by)
    ranges = max(1, -(-df.count() // rows_per_range))
    with_bucket = cut_lineage(df.repartitionByRange(ranges, key).withColumn("__r", F.spark_partition_id()))
    # Backward is forward in descending order: a frame that only grows is kept up row by row, while one that
    # shrinks towards the end is evaluated anew for every row.
    down = direction != "forward"
    order = (lambda c: c.desc()) if down else (lambda c: c.asc())
    w = Window.partitionBy("__r").orderBy(order(key)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = {c: F.last(col(c), ignorenulls=True).over(w) for c in columns}
    filled = with_bucket.withColumns({f"__l{i}": e for i, e in enumerate(local.values())})

    # One row per range: its last (first) known value of each column.
    pick = F.min_by if down else F.max_by
    edges = with_bucket.groupBy("__r").agg(*[
        pick(col(c), F.when(col(c).isNotNull(), key)).alias(f"__e{i}") for i, c in enumerate(columns)])
    # Carry-in of a range: nearest earlier (later) range's known value.  This
    # window runs over one row per range.
    cw = Window.orderBy(order(F.col("__r"))).rowsBetween(Window.unboundedPreceding, -1)
    carry = {f"__c{i}": F.last(f"__e{i}", ignorenulls=True).over(cw) for i in range(len(columns))}
    carries = edges.select("__r", *[e.alias(k) for k, e in carry.items()])
    out = filled.join(F.broadcast(carries), "__r", "left")
    out = out.withColumns({c: F.coalesce(col(c), F.col(f"__l{i}"), F.col(f"__c{i}"))
                           for i, c in enumerate(columns)})
    return out.drop("__r", *[f"__l{i}" for i in range(len(columns))],
                    *[f"__c{i}" for i in range(len(columns))])
