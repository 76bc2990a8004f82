"""Local-outlier-factor jobs over ``diamonds``.

Rows with all seven measures present are scored on unscaled values with
k = 20 through the exact neighbour join; the threshold for filtering and
suppression is the score at 0-based rank 13.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import lof
from ..sources.tables import read_table

ID = "stone_id"
FEATURES = ["carat", "depth", "table", "price", "x", "y", "z"]
K = 20
THRESHOLD_RANK = 13
ELBOW_ROWS = 20


def _load(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "diamonds")


def _scores(spark: SparkSession, sf_dir: str, exact: bool = True) -> DataFrame:
    return lof.lof_scores(_load(spark, sf_dir), ID, FEATURES, K, exact=exact)


def lof_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Negative LOF of every complete stone (k = 20, unscaled measures)."""
    return _scores(spark, sf_dir)


def approx_lof_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """LOF from one pass of slab-local neighbours, without the exactness round."""
    return _scores(spark, sf_dir, exact=False)


def lof_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """-1 for stones scoring below the 10% quantile of all scores, else 1."""
    return lof.lof_labels(_scores(spark, sf_dir), contamination=0.1)


def lof_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stones below, at and above the score at rank 13."""
    return lof.lof_split(_scores(spark, sf_dir), ID, THRESHOLD_RANK)


def lof_elbow(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 lowest scores in order, from which the outlier threshold is chosen."""
    return lof.lowest_scores(_scores(spark, sf_dir), ID, ELBOW_ROWS)


def diamond_lof_treatment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Outlying stones take all seven measures of the threshold stone."""
    df = _load(spark, sf_dir)
    scores = _scores(spark, sf_dir)
    rows = df.select(ID, *[F.col(f).cast("double").alias(f) for f in FEATURES])
    return lof.lof_suppress(rows, scores, ID, FEATURES, THRESHOLD_RANK)


def drop_rows_by_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The full diamond table minus the stones the LOF split marks as outliers."""
    df = _load(spark, sf_dir)
    split = lof.lof_split(_scores(spark, sf_dir), ID, THRESHOLD_RANK)
    return df.join(split.where(F.col("side") == "below").select(ID), ID, "left_anti")


# --- reference SQL (DuckDB, tables as views under their own names) ----------------

# Brute force over all pairs; fine for checking at small scale only.
_LOF_CTE = """
WITH pts AS (
  SELECT stone_id AS id, carat, depth, "table" AS tbl, CAST(price AS DOUBLE) AS price, x, y, z FROM diamonds
  WHERE carat IS NOT NULL AND depth IS NOT NULL AND "table" IS NOT NULL AND price IS NOT NULL
    AND x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL),
kk AS (SELECT least(20, count(*) - 1) AS k FROM pts),
pairs AS (
  SELECT a.id AS p, b.id AS o,
         sqrt(pow(a.carat - b.carat, 2) + pow(a.depth - b.depth, 2) + pow(a.tbl - b.tbl, 2)
              + pow(a.price - b.price, 2) + pow(a.x - b.x, 2) + pow(a.y - b.y, 2) + pow(a.z - b.z, 2)) AS d
  FROM pts a JOIN pts b ON a.id <> b.id),
nn AS (
  SELECT p, o, d FROM (
    SELECT p, o, d, row_number() OVER (PARTITION BY p ORDER BY d, o) AS rn FROM pairs) , kk
  WHERE rn <= kk.k),
kd AS (SELECT p AS o, max(d) AS kdist FROM nn GROUP BY p),
lrd AS (SELECT nn.p, 1.0 / (avg(greatest(kd.kdist, nn.d)) + 1e-10) AS lrd FROM nn JOIN kd USING (o) GROUP BY nn.p),
scores AS (
  SELECT nn.p AS stone_id, -(avg(l2.lrd)) / any_value(l1.lrd) AS lof_score
  FROM nn JOIN lrd l2 ON nn.o = l2.p JOIN lrd l1 ON nn.p = l1.p GROUP BY nn.p)
"""

LOF_SCORES_SQL = _LOF_CTE + "SELECT stone_id, lof_score FROM scores"

LOF_ELBOW_SQL = _LOF_CTE + """
SELECT CAST(row_number() OVER (ORDER BY lof_score, stone_id) - 1 AS INTEGER) AS position, stone_id, lof_score
FROM scores ORDER BY lof_score, stone_id LIMIT 20
"""

LOF_LABELS_SQL = _LOF_CTE + """
SELECT stone_id, lof_score,
       CASE WHEN lof_score < (SELECT quantile_cont(lof_score, 0.1) FROM scores) THEN -1 ELSE 1 END AS label
FROM scores
"""

_THRESHOLD = """
, ranked AS (SELECT stone_id, lof_score, row_number() OVER (ORDER BY lof_score, stone_id) - 1 AS pos FROM scores),
thr AS (SELECT lof_score AS t FROM ranked
        WHERE pos = (SELECT least(13, count(*) - 1) FROM scores))
"""

LOF_FILTER_SQL = _LOF_CTE + _THRESHOLD + """
SELECT stone_id, lof_score, t AS threshold,
       CASE WHEN lof_score < t THEN 'below' WHEN lof_score = t THEN 'at' ELSE 'above' END AS side
FROM scores, thr
"""

DIAMOND_LOF_TREATMENT_SQL = _LOF_CTE + _THRESHOLD + """
, ref AS (SELECT d.* FROM diamonds d WHERE d.stone_id = (
    SELECT min(stone_id) FROM scores, thr WHERE lof_score = t))
SELECT s.stone_id,
""" + ",\n".join(
    f"CASE WHEN s.lof_score < thr.t THEN CAST(ref.\"{c}\" AS DOUBLE) ELSE CAST(d.\"{c}\" AS DOUBLE) END AS \"{c}\""
    for c in FEATURES) + """,
       s.lof_score, s.lof_score < thr.t AS treated
FROM scores s JOIN diamonds d USING (stone_id), thr, ref
"""

DROP_ROWS_BY_ID_SQL = _LOF_CTE + _THRESHOLD + """
SELECT d.* FROM diamonds d
WHERE d.stone_id NOT IN (SELECT stone_id FROM scores, thr WHERE lof_score < t)
"""
