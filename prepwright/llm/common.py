"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepwright.session import scratch_path, ship_package
from prepwright.sources.tables import read_table

_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256)
)
#: Lower-cases A-Z and leaves all other bytes of UTF-8 text.
LOWER_BYTES = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def word_list(text: str | None) -> list[bytes]:
    """Words of a text: runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased, in UTF-8."""
    return text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split() if text else []


def load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table and make this package importable on the executors."""
    ship_package(spark)
    return read_table(spark, folder, table)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, so that later steps and retries start from files."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_remainder(column: str, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % modulus


def hashed_share(column: str, share: float) -> Column:
    """Whether a row belongs to a repeatable random ``share`` of all rows, chosen by the hash of its id."""
    return F.pmod(F.xxhash64(F.col(column)), F.lit(1 << 30)) < int(min(1.0, share) * (1 << 30))
