"""Versioned Parquet tables: replace a table without deleting what readers see.

Each write lands in a new ``v=<n>`` folder under the table root and readers
take the highest version (ML models are kept the same way).  A write never
removes or overwrites files, so a
job that reads the current version and writes the next one is safe, and a
failed write leaves the previous version current (Spark only commits a
folder's ``_SUCCESS`` marker when the write completes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def versions(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> list[int]:
    """Committed versions under ``root`` (those holding ``marker``), ascending."""
    fs, path = _fs(spark, root)
    if not fs.exists(path):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), marker)):
                out.append(int(name[2:]))
    return sorted(out)


def current_path(spark: SparkSession, root: str) -> str | None:
    vs = versions(spark, root)
    return f"{root}/v={vs[-1]:06d}" if vs else None


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    path = current_path(spark, root)
    return spark.read.parquet(path) if path else None


def _next_version(spark: SparkSession, root: str) -> str:
    fs, path = _fs(spark, root)
    existing = []
    if fs.exists(path):
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith("v=") and name[2:].isdigit():
                existing.append(int(name[2:]))
    nxt = (max(existing) + 1) if existing else 1
    return f"{root}/v={nxt:06d}"


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version of the table and return its folder."""
    target = _next_version(df.sparkSession, root)
    df.write.mode("errorifexists").parquet(target)
    return target


# A saved ML model is complete once its metadata folder is committed.
MODEL_MARKER = "metadata/_SUCCESS"


def save_model(spark: SparkSession, fitted, root: str) -> str:
    """Save an ML model as the next version under ``root``; earlier versions stay."""
    target = _next_version(spark, root)
    fitted.write().save(target)
    return target


def current_model_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the latest completely saved model version under ``root``."""
    vs = versions(spark, root, MODEL_MARKER)
    return f"{root}/v={vs[-1]:06d}" if vs else None
