"""Batch jobs over the course-review feed ``course_reviews``.

The largest table: one course holds a tenth of the rows, re-deliveries repeat
whole rows, and review times arrive as text in several formats.  The streaming
jobs over the same feed live in ``prepwright.streaming``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..operators import impute, profile
from ..operators.quantiles import grouped_quantiles
from ..session import cut_lineage
from ..sources.tables import read_table

NUMERIC = ["rating", "progress", "questions_asked", "questions_answered"]


def _load(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "course_reviews")


def contains_flag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """1 for reviews whose comment mentions ``recommend`` (case-sensitive)."""
    df = _load(spark, sf_dir)
    return df.select("review_id", X.contains_flag("comment", "recommend").alias("recommend_flag"))


def null_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """NULL and non-NULL cells per column of the feed, re-deliveries included."""
    return profile.null_counts(_load(spark, sf_dir))


def fill_constant(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Missing question counts filled with zero."""
    df = _load(spark, sf_dir).select("review_id", "questions_asked", "questions_answered")
    return impute.fill_constant(df, ["questions_asked", "questions_answered"], 0.0)


def review_date_features(spark: SparkSession, sf_dir: str, as_of: dt.date = dt.date(2026, 7, 1)) -> DataFrame:
    """Parsed review time, year, month, years and months before ``as_of``, weekday name."""
    df = _load(spark, sf_dir)
    ts = X.parse_iso_timestamp("review_time")
    ref = F.lit(as_of)
    parsed = df.select("review_id", ts.alias("review_ts"))
    r = F.col("review_ts")
    return parsed.select(
        "review_id", "review_ts", F.year(r).alias("year"), F.month(r).alias("month"),
        X.year_diff(r, ref).cast("int").alias("year_diff"), X.month_diff(r, ref).cast("int").alias("month_diff"),
        X.day_name(r).alias("day_name"))


def course_review_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per course: distinct reviews, rating mean and count, median progress, questions, last arrival.

    Re-deliveries collapse first (map-side, on ``review_id``), once: the
    de-duplicated columns are checkpointed, so the aggregate and the two passes
    of the median read them instead of repeating the shuffle.  Every per-course
    statistic aggregates partially, so the dominant course never sits whole in
    one task; the median uses the bracketed exact method.
    """
    needed = ["review_id", "course_id", "rating", "progress", "questions_asked", "ingested_at"]
    df = cut_lineage(_load(spark, sf_dir).select(*needed).dropDuplicates(["review_id"]))
    stats = df.groupBy("course_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.count("rating").cast("bigint").alias("rating_count"),
        F.avg("rating").alias("rating_mean"),
        F.coalesce(F.sum("questions_asked"), F.lit(0.0)).alias("questions_asked_sum"),
        F.max("ingested_at").alias("last_ingested_at"))
    med = grouped_quantiles(df, ["course_id"], "progress", [0.5]).select(
        "course_id", F.col("value").alias("progress_median"))
    return stats.join(med, "course_id", "left").select(
        "course_id", "reviews", "rating_count", "rating_mean", "progress_median", "questions_asked_sum",
        "last_ingested_at")


def approx_distinct_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """HyperLogLog distinct counts of every review column in one pass (about 0.8% error)."""
    return profile.approx_distinct_counts(_load(spark, sf_dir))


def approx_quantile_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantiles .01, .25, .5, .75, .99 of the numeric columns within 0.001 n ranks, one pass."""
    return profile.approx_quantile_table(_load(spark, sf_dir), NUMERIC, [0.01, 0.25, 0.5, 0.75, 0.99], 0.001)


# --- reference SQL (DuckDB, tables as views under their own names) ----------------

COLUMNS = ["review_id", "course_id", "rating", "review_time", "enrolled", "progress", "questions_asked",
           "questions_answered", "comment", "ingested_at"]

CONTAINS_FLAG_SQL = """
SELECT review_id, CASE WHEN contains(comment, 'recommend') THEN 1 ELSE 0 END AS recommend_flag FROM course_reviews
"""

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) - count({c}) AS nulls, count({c}) AS non_nulls FROM course_reviews"
    for c in COLUMNS)

FILL_CONSTANT_SQL = """
SELECT review_id, coalesce(questions_asked, 0.0) AS questions_asked,
       coalesce(questions_answered, 0.0) AS questions_answered
FROM course_reviews
"""


def parse_time_sql(c: str) -> str:
    """DuckDB form of ``parse_iso_timestamp``: trimmed ISO date-time or date, else NULL."""
    t = f"trim({c})"
    return (f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}([ T]\\d{{2}}:\\d{{2}}:\\d{{2}})?') "
            f"THEN try_strptime(CASE WHEN length({t}) = 10 THEN {t} || ' 00:00:00' "
            f"ELSE replace({t}, 'T', ' ') END, '%Y-%m-%d %H:%M:%S') END")


REVIEW_DATE_FEATURES_SQL = f"""
SELECT review_id, review_ts, CAST(year(review_ts) AS INTEGER) AS year, CAST(month(review_ts) AS INTEGER) AS month,
       CAST(2026 - year(review_ts) AS INTEGER) AS year_diff,
       CAST(12 * (2026 - year(review_ts)) + 7 - month(review_ts) AS INTEGER) AS month_diff,
       dayname(review_ts) AS day_name
FROM (SELECT review_id, CAST({parse_time_sql('review_time')} AS TIMESTAMP) AS review_ts FROM course_reviews)
"""

COURSE_REVIEW_SUMMARY_SQL = """
SELECT course_id, count(*) AS reviews, count(rating) AS rating_count, avg(rating) AS rating_mean,
       quantile_cont(progress, 0.5) AS progress_median, coalesce(sum(questions_asked), 0.0) AS questions_asked_sum,
       max(ingested_at) AS last_ingested_at
FROM (SELECT DISTINCT ON (review_id) * FROM course_reviews)
GROUP BY course_id
"""
