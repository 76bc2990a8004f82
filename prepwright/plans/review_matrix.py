"""The review feed as a sparse training table for rating models, with a flag for every course."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..functions.columns import as_double
from ..operators.quantiles import column_quantiles
from ..report import report
from ..session import cut_lineage, table_path
from ..sources import versioned
from ..sources.tables import read_table
from .reviews import parse_time_sql

NUMBERS = ["progress", "questions_asked", "questions_answered"]
#: Level columns with few values; courses may be any number and stay in a table.
DATE_PARTS = ["year", "month", "day_name"]


def rated_reviews(feed: DataFrame) -> DataFrame:
    """Reviews with a rating, once each, with the columns that features come from."""
    ts = F.col("review_ts")
    once = feed.select("review_id", "course_id", as_double("rating").alias("rating"), *[as_double(c).alias(c) for c in NUMBERS],
                       X.parse_iso_timestamp("review_time").alias("review_ts")).where("rating IS NOT NULL").dropDuplicates(["review_id"])
    return once.withColumns({"year": F.year(ts), "month": F.month(ts), "day_name": X.day_name(ts)}).drop("review_ts")


def fit_review_features(reviews: DataFrame) -> dict:
    """Smallest course, levels of the date parts, and minimum, median and maximum of the numbers."""
    row = reviews.agg(F.min("course_id").alias("course"), *[F.sort_array(F.collect_set(c)).alias(c) for c in DATE_PARTS]).first()
    return {"course": row["course"], "levels": {c: list(row[c]) for c in DATE_PARTS}, "numbers": column_quantiles(reviews, NUMBERS, [0.0, 0.5, 1.0])}


def sparse_features(reviews: DataFrame, fitted: dict, courses: DataFrame | None = None) -> DataFrame:
    """One row per review: review_id, rating and ``features``, an array of the (feature, value) pairs that aren't 0.

    The smallest level of each column has no flag, and neither do levels that were not fitted.  Reviews other than
    the fitted ones need the table of fitted ``courses``.
    """
    def feature(name: Column, value: Column, present: Column) -> Column:
        return F.when(present, F.struct(name.alias("feature"), value.cast("double").alias("value")))

    def flag(c: str, present: Column) -> Column:
        return feature(F.concat(F.lit(f"{c}_"), F.col(c).cast("string")), F.lit(1.0), present)

    known = F.lit(True)
    if courses is not None:
        reviews = reviews.join(courses.select("course_id", F.lit(True).alias("_known")), "course_id", "left")
        known = F.col("_known")
    pairs = [flag("course_id", known & (F.col("course_id") != F.lit(fitted["course"])))]
    pairs += [flag(c, F.col(c).isin(levels[1:])) for c, levels in fitted["levels"].items()]
    for c, (low, median, high) in fitted["numbers"].items():
        if median is not None and high > low:
            scaled = (F.coalesce(F.col(c), F.lit(median)) - F.lit(low)) / F.lit(high - low)
            pairs.append(feature(F.lit(c), scaled, scaled != 0))
    return reviews.select("review_id", "rating", F.array_compact(F.array(*pairs)).alias("features"))


def prepare_later_reviews(spark: SparkSession, sf_dir: str, feed: DataFrame) -> DataFrame:
    """Sparse feature rows of new reviews, by the levels, medians and ranges kept from the feed of ``sf_dir``."""
    fitted = versioned.read_current(spark, table_path(spark, "review_features", sf_dir)).first()["fitted"]
    courses = versioned.read_current(spark, table_path(spark, "review_courses", sf_dir))
    return sparse_features(rated_reviews(feed), json.loads(fitted), courses)


def review_training_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the sparse training table and what was fitted; return its values other than 0, and each review's rating."""
    reviews = cut_lineage(rated_reviews(read_table(spark, sf_dir, "course_reviews")))
    fitted = fit_review_features(reviews)
    versioned.write_version(reviews.select("course_id").distinct(), table_path(spark, "review_courses", sf_dir))
    versioned.write_version(spark.createDataFrame([(json.dumps(fitted),)], "fitted string"), table_path(spark, "review_features", sf_dir))
    path = versioned.write_version(sparse_features(reviews, fitted), table_path(spark, "review_matrix", sf_dir))
    report("review_training_matrix", table=path)
    rating = F.array(F.struct(F.lit("rating").alias("feature"), F.col("rating").alias("value")))
    return spark.read.parquet(path).select("review_id", F.inline(F.concat("features", rating)))


REVIEW_TRAINING_MATRIX_SQL = f"""
WITH once AS (
  SELECT DISTINCT ON (review_id) *, CAST({parse_time_sql('review_time')} AS TIMESTAMP) AS ts FROM course_reviews WHERE rating IS NOT NULL),
parts AS (SELECT *, year(ts) AS y, month(ts) AS m, dayname(ts) AS d FROM once),
fit AS (
  SELECT min(course_id) AS c0, min(y) AS y0, min(m) AS m0, min(d) AS d0,
         median(progress) AS p5, min(progress) AS p0, max(progress) AS p1,
         median(questions_asked) AS a5, min(questions_asked) AS a0, max(questions_asked) AS a1,
         median(questions_answered) AS r5, min(questions_answered) AS r0, max(questions_answered) AS r1 FROM parts)
SELECT review_id, 'rating' AS feature, rating AS value FROM parts
UNION ALL SELECT review_id, 'course_id_' || course_id, 1.0 FROM parts, fit WHERE course_id <> c0
UNION ALL SELECT review_id, 'year_' || y, 1.0 FROM parts, fit WHERE y <> y0
UNION ALL SELECT review_id, 'month_' || m, 1.0 FROM parts, fit WHERE m <> m0
UNION ALL SELECT review_id, 'day_name_' || d, 1.0 FROM parts, fit WHERE d <> d0
UNION ALL SELECT review_id, 'progress', (coalesce(progress, p5) - p0) / (p1 - p0) FROM parts, fit WHERE coalesce(progress, p5) > p0
UNION ALL SELECT review_id, 'questions_asked', (coalesce(questions_asked, a5) - a0) / (a1 - a0) FROM parts, fit WHERE coalesce(questions_asked, a5) > a0
UNION ALL SELECT review_id, 'questions_answered', (coalesce(questions_answered, r5) - r0) / (r1 - r0) FROM parts, fit WHERE coalesce(questions_answered, r5) > r0
"""
