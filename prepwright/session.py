"""Session-level helpers: the shared work folder, lineage cuts and table paths."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}
_SHIPPED: set[str] = set()


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this folder must be shared storage that every executor can
    reach.  Only a local session without the setting gets a private scratch
    folder (tests, notebooks); a cluster session without it is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) that every executor can reach"
        )
    key = spark.sparkContext.applicationId
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="prepwright-")
    folder = _LOCAL_FALLBACK[key]
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def table_path(spark: SparkSession, name: str, source: str, *tables: str) -> str:
    """Stable location of a persistent table derived from ``source``.

    The same source folder always maps to the same table, so reruns find the
    state (stream checkpoints, versioned tables) left by earlier runs.  State that
    only holds for the present contents of some ``tables`` of the folder names them:
    once one is replaced or grows, the location changes and the state is built anew.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def resolved(path: str):
        path = jvm.org.apache.hadoop.fs.Path(path)
        fs = path.getFileSystem(conf)
        return fs, fs.makeQualified(path)

    parts = [resolved(source)[1].toString()]
    for table in tables:
        fs, path = resolved(f"{source.rstrip('/')}/{table}.parquet")
        size = fs.getContentSummary(path)
        parts.append(f"{table} {size.getFileCount()} {size.getLength()} {fs.getFileStatus(path).getModificationTime()}")
    digest = hashlib.sha1("\n".join(parts).encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/tables/{name}-{digest}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work folder for one run's intermediate data."""
    return f"{work_dir(spark)}/scratch/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage.

    Reliable checkpoints survive executor loss, unlike cached or
    locally-checkpointed blocks.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_package(spark: SparkSession) -> None:
    """Make ``prepwright`` importable in Python workers of a local session.

    Operators that run Python on executors (grouped pandas functions, Arrow
    batch readers) need the package there.  On a cluster it is shipped with
    ``spark-submit --py-files``; a local session gets a zip of the installed
    package through ``addPyFile`` once per application.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    _SHIPPED.add(sc.applicationId)
    if not (sc.master or "").startswith("local"):
        return
    import zipfile

    import prepwright
    pkg_dir = os.path.dirname(os.path.abspath(prepwright.__file__))
    folder = tempfile.mkdtemp(prefix="prepwright-pyfiles-")
    target = os.path.join(folder, "prepwright.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(target)
