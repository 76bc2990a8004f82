"""Structured Streaming jobs over the course-review feed.

All three read the feed as a file stream with a declared schema, keep their
progress (offsets and state) in a checkpoint folder under the shared work
folder, and write only through exactly-once paths:

* the Parquet file sink, whose commit log makes every micro-batch appear once;
* ``foreachBatch`` writes into a folder named by the batch id, where a replayed
  batch finds its committed output and skips it.

A stopped job resumes from its checkpoint: no row is lost and none is counted
or written twice.  ``dropDuplicates`` on ``review_id`` keeps one state entry
per review; for very large feeds use the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.expressions import parse_iso_timestamp
from ..operators.quantiles import column_quantiles
from ..session import table_path
from ..sources import versioned

REVIEW_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()), T.StructField("course_id", T.LongType()),
    T.StructField("rating", T.DoubleType()), T.StructField("review_time", T.StringType()),
    T.StructField("enrolled", T.StringType()), T.StructField("progress", T.DoubleType()),
    T.StructField("questions_asked", T.DoubleType()), T.StructField("questions_answered", T.DoubleType()),
    T.StructField("comment", T.StringType()), T.StructField("ingested_at", T.TimestampNTZType()),
])


#: Files that one micro-batch takes, so that the first run over a long feed is cut into batches too.
FILES_PER_BATCH = 200


def review_stream(spark: SparkSession, folder: str, pattern: str = "course_reviews.parque[t]",
                  files_per_batch: int | None = None) -> DataFrame:
    """The feed as a stream, oldest files first: tables of ``folder`` matching ``pattern``, each a file or a folder of part files."""
    reader = spark.readStream.schema(REVIEW_SCHEMA).option("maxFilesPerTrigger", files_per_batch or FILES_PER_BATCH)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- exactly-once ingest --------------------------------------------------------------

def parsed_reviews(stream: DataFrame) -> DataFrame:
    """Parsed times, one row per review id however late its copies arrive."""
    parsed = stream.select(
        "review_id", "course_id", "rating",
        parse_iso_timestamp("review_time").alias("review_ts"),
        parse_iso_timestamp("enrolled").alias("enrolled_ts"),
        "progress", "questions_asked", "questions_answered", "comment", "ingested_at")
    return parsed.dropDuplicates(["review_id"])


def ingest_reviews(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Append each review once to the Parquet table at ``table``; resumable from ``checkpoint``."""
    query = (parsed_reviews(stream).writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(table))
    _run(query)


def review_stream_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the feed into the review table (each review exactly once) and return the table."""
    root = table_path(spark, "review_table", sf_dir)
    ingest_reviews(review_stream(spark, sf_dir), f"{root}/data", f"{root}/_checkpoint")
    return spark.read.schema(parsed_schema()).parquet(f"{root}/data")


def parsed_schema() -> T.StructType:
    return T.StructType([
        T.StructField("review_id", T.LongType()), T.StructField("course_id", T.LongType()),
        T.StructField("rating", T.DoubleType()), T.StructField("review_ts", T.TimestampNTZType()),
        T.StructField("enrolled_ts", T.TimestampNTZType()), T.StructField("progress", T.DoubleType()),
        T.StructField("questions_asked", T.DoubleType()), T.StructField("questions_answered", T.DoubleType()),
        T.StructField("comment", T.StringType()), T.StructField("ingested_at", T.TimestampNTZType()),
    ])


# --- batch-fitted transform applied to the stream ---------------------------------------

def fit_review_transform(batch: DataFrame) -> dict:
    """Rating mean and population deviation, progress quartile fences; one row per review."""
    unique = batch.dropDuplicates(["review_id"])
    row = unique.agg(F.avg("rating").alias("m"), F.stddev_pop("rating").alias("s")).first()
    q1, q3 = column_quantiles(unique, ["progress"], [0.25, 0.75])["progress"]
    sd = row["s"]
    stats = {"rating_mean": row["m"], "rating_sd": 1.0 if sd in (None, 0) else sd}
    if q1 is not None:
        stats.update(progress_low=q1 - 1.5 * (q3 - q1), progress_up=q3 + 1.5 * (q3 - q1))
    else:
        stats.update(progress_low=None, progress_up=None)
    return stats


def apply_review_transform(df: DataFrame, stats: dict) -> DataFrame:
    """Standardised rating and progress clamped to the fences; NULL stays NULL."""
    p = F.col("progress")
    if stats["progress_low"] is None:
        capped = p
    else:
        low, up = F.lit(stats["progress_low"]), F.lit(stats["progress_up"])
        capped = F.when(p < low, low).when(p > up, up).otherwise(p)
    rating = (F.col("rating") - F.lit(stats["rating_mean"])) / F.lit(stats["rating_sd"])
    return df.select("review_id", "course_id", rating.alias("rating_std"), capped.alias("progress_capped"))


def load_or_fit_stats(spark: SparkSession, root: str, batch: DataFrame) -> dict:
    """Fitted statistics persisted beside the output, so a restarted stream reuses them."""
    saved = versioned.read_current(spark, f"{root}/fitted")
    if saved is not None:
        return json.loads(saved.first()["stats"])
    stats = fit_review_transform(batch)
    versioned.write_version(spark.createDataFrame([(json.dumps(stats),)], "stats string"), f"{root}/fitted")
    return stats


def stream_fitted_transform(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit on the batch table, then apply the fitted transform to the feed read as a stream.

    A restart over the same reviews goes on with the same fit.  Once the table has changed, a new fit and a new
    output table start, so the result always equals the batch transform.
    """
    root = table_path(spark, "review_transform", sf_dir, "course_reviews")
    batch = spark.read.schema(REVIEW_SCHEMA).parquet(f"{sf_dir.rstrip('/')}/course_reviews.parquet")
    stats = load_or_fit_stats(spark, root, batch)
    stream = review_stream(spark, sf_dir).dropDuplicates(["review_id"])
    query = (apply_review_transform(stream, stats).writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True)
             .start(f"{root}/data"))
    _run(query)
    schema = "review_id long, course_id long, rating_std double, progress_capped double"
    return spark.read.schema(schema).parquet(f"{root}/data")


# --- running NULL monitor -------------------------------------------------------------------

def null_monitor_counts(stream: DataFrame) -> DataFrame:
    """One running aggregate: delivered rows and non-NULL cells per column."""
    cols = [f.name for f in REVIEW_SCHEMA.fields]
    return stream.agg(F.count(F.lit(1)).alias("rows"), *[F.count(F.col(c)).alias(f"nn_{c}") for c in cols])


def _write_batch_once(root: str):
    """``foreachBatch`` writer: a folder per batch id; a replayed batch that committed is skipped."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        base = jvm.org.apache.hadoop.fs.Path(root)
        fs = base.getFileSystem(conf)
        prefix = f"batch={batch_id:012d}-"
        if fs.exists(base):
            for st in fs.listStatus(base):
                name = st.getPath().getName()
                if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                    return
        batch.write.mode("errorifexists").parquet(f"{root}/{prefix}{uuid.uuid4().hex[:8]}")
    return write


def latest_batch(spark: SparkSession, root: str) -> DataFrame | None:
    """Output of the highest committed batch written by ``_write_batch_once``."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return None
    best = None
    for st in fs.listStatus(base):
        name = st.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            if best is None or name > best:
                best = name
    return spark.read.parquet(f"{root}/{best}") if best else None


def monitor_nulls(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Keep the running counts up to date; each micro-batch writes the updated totals."""
    query = (null_monitor_counts(stream).writeStream.outputMode("complete")
             .foreachBatch(_write_batch_once(out))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(query)


def streaming_null_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Final running rows and NULL cells per column of the feed, re-deliveries included."""
    root = table_path(spark, "review_null_monitor", sf_dir)
    monitor_nulls(review_stream(spark, sf_dir), f"{root}/counts", f"{root}/_checkpoint")
    counts = latest_batch(spark, f"{root}/counts")
    cols = [f.name for f in REVIEW_SCHEMA.fields]
    entries = [F.struct(F.lit(c).alias("column"), F.col("rows").alias("rows"),
                        (F.col("rows") - F.col(f"nn_{c}")).alias("nulls")) for c in cols]
    return counts.select(F.inline(F.array(*entries)))


# --- reference SQL (DuckDB, tables as views under their own names) ----------------

def _parse(c: str) -> str:
    t = f"trim({c})"
    return (f"CAST(CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}([ T]\\d{{2}}:\\d{{2}}:\\d{{2}})?') "
            f"THEN try_strptime(CASE WHEN length({t}) = 10 THEN {t} || ' 00:00:00' "
            f"ELSE replace({t}, 'T', ' ') END, '%Y-%m-%d %H:%M:%S') END AS TIMESTAMP)")


REVIEW_STREAM_INGEST_SQL = f"""
SELECT review_id, course_id, rating, {_parse('review_time')} AS review_ts, {_parse('enrolled')} AS enrolled_ts,
       progress, questions_asked, questions_answered, comment, ingested_at
FROM (SELECT DISTINCT ON (review_id) * FROM course_reviews)
"""

STREAMING_NULL_MONITOR_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS \"column\", count(*) AS rows, count(*) - count({f.name}) AS nulls FROM course_reviews"
    for f in REVIEW_SCHEMA.fields)

STREAM_FITTED_TRANSFORM_SQL = """
WITH u AS (SELECT DISTINCT ON (review_id) * FROM course_reviews),
s AS (SELECT avg(rating) AS m, CASE WHEN stddev_pop(rating) = 0 OR stddev_pop(rating) IS NULL THEN 1
                                    ELSE stddev_pop(rating) END AS sd,
             quantile_cont(progress, 0.25) AS q1, quantile_cont(progress, 0.75) AS q3 FROM u)
SELECT review_id, course_id, (rating - m) / sd AS rating_std,
       CASE WHEN progress < q1 - 1.5 * (q3 - q1) THEN q1 - 1.5 * (q3 - q1)
            WHEN progress > q3 + 1.5 * (q3 - q1) THEN q3 + 1.5 * (q3 - q1) ELSE progress END AS progress_capped
FROM u, s
"""
