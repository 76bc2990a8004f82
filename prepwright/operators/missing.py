"""Missing-value diagnosis: counts, flags, patterns and nullity correlation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import as_double, col
from ..functions.expressions import null_flag
from .profile import _one_row_to_long, correlation_matrix


def null_count_map(df: DataFrame, columns: Sequence[str] | None = None) -> tuple[int, dict[str, int]]:
    """Driver-side ``(rows, {column: nulls})`` from one aggregate."""
    cols = list(columns) if columns is not None else df.columns
    row = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count(col(c)).alias(f"__nn{i}") for i, c in enumerate(cols)]).first()
    rows = int(row["__rows"])
    return rows, {c: rows - int(row[f"__nn{i}"]) for i, c in enumerate(cols)}


def null_total(df: DataFrame) -> DataFrame:
    """One row: whether any cell is NULL, how many are, and rows times columns."""
    cols = df.columns
    nulls = F.lit(0).cast("bigint")
    for i in range(len(cols)):
        nulls = nulls + (F.col("__rows") - F.col(f"__nn{i}"))
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count(col(c)).alias(f"__nn{i}") for i, c in enumerate(cols)])
    return agg.select((nulls > 0).alias("any_null"), nulls.cast("bigint").alias("total_nulls"),
                      (F.col("__rows") * F.lit(len(cols))).cast("bigint").alias("cells"))


def null_indicators(df: DataFrame, id_col: str, columns: Sequence[str] | None = None,
                    suffix: str = "_NA_FLAG") -> DataFrame:
    """``id_col`` plus ``<column>_NA_FLAG`` (1 where NULL) for every other column."""
    cols = list(columns) if columns is not None else [c for c in df.columns if c != id_col]
    return df.select(col(id_col), *[null_flag(c).alias(f"{c}{suffix}") for c in cols])


def any_null(columns: Sequence[str]):
    out = F.lit(False)
    for c in columns:
        out = out | col(c).isNull()
    return out


def all_null(columns: Sequence[str]):
    out = F.lit(True)
    for c in columns:
        out = out & col(c).isNull()
    return out


def rows_with_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows with at least one NULL among ``columns`` (default: all)."""
    return df.where(any_null(list(columns) if columns is not None else df.columns))


def rows_all_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose ``columns`` are all NULL."""
    return df.where(all_null(columns))


def complete_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows with no NULL in ``subset`` (default: all columns)."""
    return df.where(~any_null(list(subset) if subset is not None else df.columns))


def missing_table(df: DataFrame) -> DataFrame:
    """Columns with NULLs: count, percent (2 decimals, halves to even), rank most missing first."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count(col(c)).alias(f"__nn{i}") for i, c in enumerate(cols)])
    entries = [{"column": F.lit(c), "_pos": F.lit(i), "n_miss": F.col("__rows") - F.col(f"__nn{i}"),
                "_rows": F.col("__rows")} for i, c in enumerate(cols)]
    long_df = _one_row_to_long(agg, entries).where(F.col("n_miss") > 0)
    # The ranking window sees one row per column, never table rows.
    w = Window.orderBy(F.col("n_miss").desc(), F.col("_pos"))
    return long_df.select(
        "column", F.col("n_miss").cast("bigint").alias("n_miss"),
        F.bround(F.lit(100.0) * F.col("n_miss") / F.col("_rows"), 2).alias("ratio"),
        F.row_number().over(w).cast("int").alias("rank"))


def completeness(df: DataFrame) -> DataFrame:
    """Present cells and their fraction of all rows, per column (NULL for an empty table)."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count(col(c)).alias(f"__nn{i}") for i, c in enumerate(cols)])
    entries = [{"column": F.lit(c), "present": F.col(f"__nn{i}").cast("bigint"),
                "fraction": F.try_divide(F.col(f"__nn{i}").cast("double"), F.col("__rows").cast("double"))}
               for i, c in enumerate(cols)]
    return _one_row_to_long(agg, entries)


def missing_by_target(df: DataFrame, target: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Target mean and row count per column with gaps, split by its NULL flag."""
    if columns is None:
        _, nulls = null_count_map(df)
        columns = [c for c in df.columns if nulls[c] > 0]
    cols = list(columns)
    if not cols:
        return df.sparkSession.createDataFrame([], "column string, na_flag int, target_mean double, count bigint")
    flags = df.select(as_double(target).alias("__t"), *[null_flag(c).alias(c) for c in cols])
    long_df = flags.unpivot(["__t"], [col(c) for c in cols], "column", "na_flag")
    return long_df.groupBy("column", "na_flag").agg(
        F.avg("__t").alias("target_mean"), F.count(F.lit(1)).cast("bigint").alias("count"))


def null_patterns(df: DataFrame) -> DataFrame:
    """Each distinct list of NULL columns (table order) with its number of rows."""
    names = F.array(*[F.when(col(c).isNull(), F.lit(c)) for c in df.columns])
    pattern = F.filter(names, lambda x: x.isNotNull())
    return df.select(pattern.alias("pattern")).groupBy("pattern").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"))


def nullity_correlation(df: DataFrame) -> DataFrame:
    """Correlation of NULL indicators for pairs of sometimes-but-not-always NULL columns."""
    rows, nulls = null_count_map(df)
    cols = [c for c in df.columns if 0 < nulls[c] < rows]
    flags = df.select(*[null_flag(c).alias(c) for c in cols])
    return correlation_matrix(flags, cols).select("col_a", "col_b", "r")
