"""Small Column helpers shared by every module: quoting, numeric cleaning, types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col(name: str) -> Column:
    """Column by exact name; names may hold dots, spaces, ``*`` or non-ASCII letters."""
    return F.col("`" + name.replace("`", "``") + "`")


def as_double(c: Column | str) -> Column:
    """Cast to double and turn NaN into NULL, the one missing-value marker."""
    c = col(c) if isinstance(c, str) else c
    d = c.cast("double")
    return F.when(F.isnan(d), F.lit(None).cast("double")).otherwise(d)


def range_index(value: Column, bounds: list) -> Column:
    """Number of ascending ``bounds`` that are at most ``value``, as a balanced tree of comparisons."""
    def build(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(value < F.lit(bounds[middle]), build(low, middle)).otherwise(build(middle + 1, high))
    return build(0, len(bounds))


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def is_text(dt: T.DataType) -> bool:
    return isinstance(dt, (T.StringType, T.BooleanType))


def numeric_columns(df: DataFrame, exclude: list[str] | tuple[str, ...] = ()) -> list[str]:
    """Names of numeric columns in table order, minus ``exclude``."""
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in exclude]


def text_columns(df: DataFrame, exclude: list[str] | tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if is_text(f.dataType) and f.name not in exclude]


def type_name(dt: T.DataType) -> str:
    """Lower-case Spark SQL type name (bigint, double, string, ...)."""
    return dt.simpleString().lower()


def as_text(c: Column | str, dt: T.DataType) -> Column:
    """Value written as text: integers as their integer text, others cast."""
    c = col(c) if isinstance(c, str) else c
    return c.cast("string")


def to_long_format(df: DataFrame, columns: list[str], value_type: str = "double",
                   keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Unpivot ``columns`` into ``(keep..., column, value)`` rows.

    Values are cast to ``value_type`` first (NaN becomes NULL for doubles), so
    numbers and text can share one value column.  Spark plans this as one
    Expand inside whole-stage code generation: one scan for all columns.
    """
    if value_type == "double":
        cast = [as_double(c).alias(c) for c in columns]
    else:
        cast = [col(c).cast(value_type).alias(c) for c in columns]
    wide = df.select(*[col(k) for k in keep], *cast)
    return wide.unpivot([col(k) for k in keep] if keep else [], [col(c) for c in columns],
                        "column", "value")
