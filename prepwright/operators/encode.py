"""Categorical encoders: label, binary, one-hot, ordinal and rare-level grouping.

Fitting collects only the distinct levels of a column, and only after checking
that there are at most ``max_levels`` of them, so a fit never pulls an
unbounded list to the driver.  These encoders are projections with the levels as
literals.  Text columns with more levels are encoded by a join with their level table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import col, to_long_format
from ..session import cut_lineage

MAX_LEVELS = 10_000


def fit_levels(df: DataFrame, columns: Sequence[str], max_levels: int = MAX_LEVELS) -> dict[str, list]:
    """Distinct non-NULL levels per column, sorted in their own type (text by code point)."""
    out: dict[str, list] = {}
    if not columns:
        return out
    cols = list(columns)
    counts = df.agg(*[F.approx_count_distinct(col(c)).alias(f"d{i}") for i, c in enumerate(cols)]).first()
    for i, c in enumerate(cols):
        if counts[f"d{i}"] > max_levels * 1.05:
            raise ValueError(f"column {c!r} has about {counts[f'd{i}']} levels, more than max_levels={max_levels}; "
                             "encode text columns through text_levels instead")
    found = df.agg(*[F.collect_set(col(c)).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    for i, c in enumerate(cols):
        vals = found[f"s{i}"]
        if len(vals) > max_levels:
            raise ValueError(f"column {c!r} has {len(vals)} levels, more than max_levels={max_levels}")
        out[c] = sorted(vals)
    return out


def label_code(c: Column | str, levels: Sequence) -> Column:
    """0-based place of the value in ``levels``; NULL or unknown gives NULL."""
    c = col(c) if isinstance(c, str) else c
    if not levels:
        return F.lit(None).cast("int")
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), c)
    return F.when(pos > 0, (pos - 1).cast("int"))


def label_decode(code: Column | str, levels: Sequence) -> Column:
    """Level at place ``code``; NULL or out-of-range gives NULL."""
    code = col(code) if isinstance(code, str) else code
    arr = F.array(*[F.lit(v) for v in levels])
    return F.when((code >= 0) & (code < len(levels)), F.element_at(arr, (code + 1).cast("int")))


def label_encode(df: DataFrame, columns: Sequence[str], levels: dict[str, list] | None = None) -> DataFrame:
    levels = levels if levels is not None else fit_levels(df, columns)
    return df.withColumns({c: label_code(c, levels[c]) for c in columns})


def text_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every distinct non-NULL value of text columns with its place in the sorted list: column, value, code.

    Works for any number of levels.  They are range-partitioned in order, so a code is the number of levels in earlier
    partitions plus the place within its own; no task sorts or holds a whole list.
    """
    levels = to_long_format(df, list(columns), "string").where("value IS NOT NULL").distinct()
    placed = cut_lineage(levels.repartitionByRange("column", "value").withColumn("part", F.spark_partition_id()))
    earlier = Window.partitionBy("column").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("column", "part").agg(F.count("*").alias("n")).select(
        "column", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("column", "part").orderBy("value"))
    return placed.join(starts, ["column", "part"]).select("column", "value", (F.col("start") + place - 1).alias("code"))


def encode_text(df: DataFrame, levels: DataFrame, columns: Sequence[str], suffix: str = "_code") -> DataFrame:
    """Add ``<column>_code`` from a table of ``text_levels``; NULL and unknown values give NULL."""
    for i, c in enumerate(columns):
        own = levels.where(F.col("column") == c).select(F.col("value").alias(f"__v{i}"), F.col("code").alias(c + suffix))
        df = df.join(own, col(c) == F.col(f"__v{i}"), "left").drop(f"__v{i}")
    return df


def one_hot(c: str, levels: Sequence, drop_first: bool = False, prefix: str | None = None,
            null_flag: bool = False) -> dict[str, Column]:
    """Flag columns ``<prefix>_<level>`` (0/1).  A NULL gives all zeros."""
    prefix = c if prefix is None else prefix
    use = list(levels)[1:] if drop_first else list(levels)
    out = {f"{prefix}_{v}": col(c).eqNullSafe(F.lit(v)).cast("int") for v in use}
    if null_flag:
        out[f"{prefix}_nan"] = col(c).isNull().cast("int")
    return out


def one_hot_encode(df: DataFrame, columns: Sequence[str], drop_first: bool = False,
                   levels: dict[str, list] | None = None) -> DataFrame:
    """Replace ``columns`` by their flag columns, placed at the end of the table."""
    levels = levels if levels is not None else fit_levels(df, columns)
    flags: dict[str, Column] = {}
    for c in columns:
        flags.update(one_hot(c, levels[c], drop_first))
    kept_names = [x for x in df.columns if x not in columns]
    taken = {n.lower() for n in kept_names}
    named = []
    for n, e in flags.items():
        # Spark resolves names case-insensitively, so levels that differ only
        # in case (or clash with an existing column) get a numbered suffix.
        unique, k = n, 2
        while unique.lower() in taken:
            unique, k = f"{n}_{k}", k + 1
        taken.add(unique.lower())
        named.append(e.alias(unique))
    return df.select(*[col(x) for x in kept_names], *named)


def ordinal_code(c: Column | str, levels: Sequence) -> Column:
    """Place of the value in a declared level order; undeclared and NULL give NULL."""
    return label_code(c, levels)


def fit_frequent_levels(df: DataFrame, columns: Sequence[str], rare_perc: float) -> dict[str, list]:
    """Levels whose share of all rows is at least ``rare_perc``.

    At most ``1 / rare_perc`` levels per column can qualify, so the collected
    list is bounded whatever the column's cardinality.
    """
    long_df = to_long_format(df, list(columns), "string")
    counted = long_df.groupBy("column", "value").count()
    total = df.count()
    share = F.col("count") / F.lit(float(total)) if total else F.lit(0.0)
    keep = counted.where(F.col("value").isNotNull() & (share >= F.lit(rare_perc))) \
        .select("column", "value").collect()
    out: dict[str, list] = {c: [] for c in columns}
    for r in keep:
        out[r["column"]].append(r["value"])
    return out


def rare_encode(df: DataFrame, columns: Sequence[str], rare_perc: float, label: str = "Rare",
                frequent: dict[str, list] | None = None) -> DataFrame:
    """Levels with share strictly below ``rare_perc`` become ``label``; NULL stays NULL."""
    frequent = frequent if frequent is not None else fit_frequent_levels(df, columns, rare_perc)
    exprs = {}
    for c in columns:
        keep = frequent[c]
        e = F.when(col(c).isNull(), F.lit(None).cast("string"))
        if keep:
            e = e.when(col(c).isin(keep), col(c))
        exprs[c] = e.otherwise(F.lit(label))
    return df.withColumns(exprs)
