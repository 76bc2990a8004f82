"""Named Parquet tables and CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load the Parquet table ``name`` from ``folder`` (``<folder>/<name>.parquet``).

    The read is lazy: Catalyst prunes columns and pushes filters into the scan.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


# Text that CSV readers conventionally treat as missing.
NA_TOKENS = ["", "NA", "N/A", "NaN", "nan", "NULL", "null", "None", "#N/A", "n/a", "<NA>"]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    na_tokens: list[str] | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read CSV with a header row.

    With ``schema`` the read is typed and needs no inference pass; without it
    Spark samples the files to infer types.  Cells whose trimmed text is one of
    ``na_tokens`` become NULL.  ``options`` pass through to Spark's CSV reader.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", False)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    tokens = NA_TOKENS if na_tokens is None else na_tokens
    exprs = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType) and tokens:
            c = F.when(F.trim(c).isin(tokens), F.lit(None).cast("string")).otherwise(c)
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.nanvl(c, F.lit(None).cast(field.dataType))
        exprs.append(c.alias(field.name))
    return df.select(*exprs)
