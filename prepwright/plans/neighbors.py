"""Neighbour-based imputation jobs over ``passengers``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import as_double, col
from ..operators import impute, knn_impute, model, scale
from ..sources.tables import read_table

ID = "PassengerId"


def _load(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "passengers")


def nearest_passenger_ages(passengers: DataFrame, wanted: Column | None = None) -> DataFrame:
    """Ages from the five nearest passengers on one-hot, min-max scaled features: PassengerId, age_imputed_knn.

    Present ages come back unchanged.  With ``wanted``, rows without an age that don't meet it are left out after scaling.
    """
    flags = {
        "Sex_male": F.coalesce(col("Sex") == "male", F.lit(False)).cast("double"),
        "Embarked_Q": F.coalesce(col("Embarked") == "Q", F.lit(False)).cast("double"),
        "Embarked_S": F.coalesce(col("Embarked") == "S", F.lit(False)).cast("double"),
    }
    numeric = ["Survived", "Pclass", "SibSp", "Parch", "Age", "Fare"]
    base = passengers.select(ID, *[col(c).cast("double").alias(c) for c in numeric], *[e.alias(n) for n, e in flags.items()],
                             (F.lit(True) if wanted is None else wanted).alias("_wanted"))
    features = numeric + list(flags)
    scaler = scale.fit_minmax(base, features)
    scaled = base.where(col("Age").isNotNull() | F.col("_wanted")).select(ID, *[scaler.expr(c).alias(c) for c in features])
    filled = knn_impute.knn_impute(scaled, ID, features, ["Age"], k=5)
    return filled.select(ID, scaler.inverse_expr("Age").alias("age_imputed_knn"))


def passenger_knn_imputation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ages imputed from the five nearest passengers on one-hot, min-max scaled features.

    The imputed age is placed beside the original; present ages are copied.
    """
    df = _load(spark, sf_dir)
    return df.select(ID, col("Age").cast("double").alias("Age")).join(nearest_passenger_ages(df), ID).select(
        ID, "Age", F.coalesce(col("Age"), col("age_imputed_knn")).alias("age_imputed_knn"))


def imputation_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How well four methods restore known ages that were hidden from them: mean, median, mean of the sex, neighbours.

    A tenth of the known ages, drawn by hashed id, is hidden.  Returns per method how many were hidden and filled, and
    the mean absolute and root mean square error of the filled ones.
    """
    known = F.col("true_age").isNotNull()
    rows = _load(spark, sf_dir).withColumn("true_age", as_double("Age"))
    rows = rows.withColumn("hidden", known & model.held_out(ID, 17, 0.10)).withColumn("Age", F.when(~F.col("hidden"), F.col("true_age")))
    mean, median = impute.fit_means(rows, ["Age"])["Age"], impute.fit_medians(rows, ["Age"])["Age"]
    by_sex = rows.where("Sex IS NOT NULL").groupBy("Sex").agg(F.avg("Age").alias("sex_mean"))
    filled = (rows.where("hidden").select(ID, "Sex", "true_age", F.lit(mean).cast("double").alias("mean"), F.lit(median).cast("double").alias("median"))
              .join(by_sex, "Sex", "left").join(nearest_passenger_ages(rows, F.col("hidden")).withColumnRenamed("age_imputed_knn", "knn"), ID, "left"))
    methods = ["mean", "median", "sex_mean", "knn"]
    error = {m: F.col(m) - F.col("true_age") for m in methods}
    sums = filled.agg(*[F.struct(F.lit(m).alias("method"), F.count("*").alias("hidden"), F.count(m).alias("filled"),
                                 F.avg(F.abs(error[m])).alias("mae"), F.sqrt(F.avg(error[m] ** 2)).alias("rmse")).alias(m) for m in methods])
    return sums.select(F.inline(F.array(*methods)))


def impute_knn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ages imputed by the plain mean of the five nearest passengers on min-max scaled numeric columns."""
    df = _load(spark, sf_dir)
    features = ["Survived", "Pclass", "SibSp", "Parch", "Age", "Fare"]
    base = df.select(ID, *[col(c).cast("double").alias(c) for c in features])
    scaler = scale.fit_minmax(base, features)
    scaled = base.select(ID, *[scaler.expr(c).alias(c) for c in features])
    filled = knn_impute.knn_impute(scaled, ID, features, ["Age"], k=5)
    restored = filled.select(ID, scaler.inverse_expr("Age").alias("age_imputed_knn"))
    return base.select(ID, "Age").join(restored, ID).select(
        ID, "Age", F.coalesce(col("Age"), col("age_imputed_knn")).alias("age_imputed_knn"))


def impute_knn_weighted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Age and fare gaps filled from the four nearest passengers, inverse-distance weighted."""
    df = _load(spark, sf_dir)
    features = ["Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"]
    base = df.select(ID, *[col(c).cast("double").alias(c) for c in features])
    filled = knn_impute.knn_impute(base, ID, features, ["Age", "Fare"], k=4, weighted=True)
    return filled.select(ID, "Age", "Fare")


# --- reference SQL (DuckDB, tables as views under their own names) ----------------
# Brute force over all query-donor pairs; fine for checking at small scale only.

_PKI_FEATURES = ["Survived", "Pclass", "SibSp", "Parch", "Age", "Fare", "Sex_male", "Embarked_Q", "Embarked_S"]
_PKI_BASE = """
base AS (SELECT PassengerId AS id, CAST(Survived AS DOUBLE) AS Survived, CAST(Pclass AS DOUBLE) AS Pclass,
                CAST(SibSp AS DOUBLE) AS SibSp, CAST(Parch AS DOUBLE) AS Parch, Age, Fare,
                CASE WHEN Sex = 'male' THEN 1.0 ELSE 0.0 END AS Sex_male,
                CASE WHEN Embarked = 'Q' THEN 1.0 ELSE 0.0 END AS Embarked_Q,
                CASE WHEN Embarked = 'S' THEN 1.0 ELSE 0.0 END AS Embarked_S FROM passengers),
mm AS (SELECT """ + ", ".join(
    f"min({c}) AS {c}_lo, CASE WHEN max({c}) = min({c}) THEN 1 ELSE max({c}) - min({c}) END AS {c}_sp"
    for c in _PKI_FEATURES) + """ FROM base),
sc AS (SELECT id, """ + ", ".join(f"({c} - {c}_lo) / {c}_sp AS {c}" for c in _PKI_FEATURES) + """ FROM base, mm)
"""


def _pair_terms(features: list[str]) -> tuple[str, str]:
    ss = " + ".join(f"CASE WHEN q.{c} IS NOT NULL AND d.{c} IS NOT NULL THEN pow(q.{c} - d.{c}, 2) ELSE 0 END"
                    for c in features)
    m = " + ".join(f"CASE WHEN q.{c} IS NOT NULL AND d.{c} IS NOT NULL THEN 1 ELSE 0 END" for c in features)
    return ss, m


_SS, _M = _pair_terms(_PKI_FEATURES)
PASSENGER_KNN_IMPUTATION_SQL = "WITH " + _PKI_BASE + f""",
pairs AS (SELECT q.id AS qid, d.id AS nid, d.Age AS v, {_SS} AS ss, {_M} AS m
          FROM sc q JOIN sc d ON q.Age IS NULL AND d.Age IS NOT NULL),
dist AS (SELECT qid, nid, v, sqrt(9.0 / m * ss) AS dd FROM pairs WHERE m > 0),
top AS (SELECT qid, avg(v) AS imp FROM (
          SELECT *, row_number() OVER (PARTITION BY qid ORDER BY dd, nid) AS rn FROM dist) WHERE rn <= 5
        GROUP BY qid)
SELECT p.PassengerId, p.Age,
       coalesce(p.Age, coalesce(top.imp, (SELECT avg(Age) FROM sc)) * mm.Age_sp + mm.Age_lo) AS age_imputed_knn
FROM passengers p LEFT JOIN top ON p.PassengerId = top.qid, mm
"""

_W_FEATURES = ["Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"]
_WS, _WM = _pair_terms(_W_FEATURES)


def _weighted(target: str) -> str:
    return f"""
{target}_pairs AS (SELECT q.id AS qid, d.id AS nid, d.{target} AS v, {_WS} AS ss, {_WM} AS m
          FROM b q JOIN b d ON q.{target} IS NULL AND d.{target} IS NOT NULL),
{target}_top AS (
  SELECT qid, sum(v / greatest(dd, 1e-6)) / sum(1.0 / greatest(dd, 1e-6)) AS imp FROM (
    SELECT *, row_number() OVER (PARTITION BY qid ORDER BY dd, nid) AS rn
    FROM (SELECT qid, nid, v, sqrt(6.0 / m * ss) AS dd FROM {target}_pairs WHERE m > 0)) WHERE rn <= 4
  GROUP BY qid)"""


IMPUTE_KNN_WEIGHTED_SQL = f"""
WITH b AS (SELECT PassengerId AS id, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _W_FEATURES)}
           FROM passengers),
{_weighted("Age")},
{_weighted("Fare")}
SELECT b.id AS PassengerId, coalesce(b.Age, a.imp, (SELECT avg(Age) FROM b)) AS Age,
       coalesce(b.Fare, f.imp, (SELECT avg(Fare) FROM b)) AS Fare
FROM b LEFT JOIN Age_top a ON b.id = a.qid LEFT JOIN Fare_top f ON b.id = f.qid
"""

_NUM_FEATURES = ["Survived", "Pclass", "SibSp", "Parch", "Age", "Fare"]
_NS, _NM = _pair_terms(_NUM_FEATURES)
IMPUTE_KNN_SQL = """
WITH base AS (SELECT PassengerId AS id, """ + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _NUM_FEATURES) + """
              FROM passengers),
mm AS (SELECT """ + ", ".join(
    f"min({c}) AS {c}_lo, CASE WHEN max({c}) = min({c}) THEN 1 ELSE max({c}) - min({c}) END AS {c}_sp"
    for c in _NUM_FEATURES) + """ FROM base),
sc AS (SELECT id, """ + ", ".join(f"({c} - {c}_lo) / {c}_sp AS {c}" for c in _NUM_FEATURES) + f""" FROM base, mm),
pairs AS (SELECT q.id AS qid, d.id AS nid, d.Age AS v, {_NS} AS ss, {_NM} AS m
          FROM sc q JOIN sc d ON q.Age IS NULL AND d.Age IS NOT NULL),
dist AS (SELECT qid, nid, v, sqrt(6.0 / m * ss) AS dd FROM pairs WHERE m > 0),
top AS (SELECT qid, avg(v) AS imp FROM (
          SELECT *, row_number() OVER (PARTITION BY qid ORDER BY dd, nid) AS rn FROM dist) WHERE rn <= 5
        GROUP BY qid)
SELECT p.PassengerId, p.Age,
       coalesce(p.Age, coalesce(top.imp, (SELECT avg(Age) FROM sc)) * mm.Age_sp + mm.Age_lo) AS age_imputed_knn
FROM passengers p LEFT JOIN top ON p.PassengerId = top.qid, mm
"""

# Hidden ages count as NULL in everything that a method learns from.
IMPUTATION_COMPARISON_SQL = "WITH raw AS (SELECT * FROM passengers), marked AS (SELECT *, Age IS NOT NULL AND " \
    "CAST('0x' || substr(md5('17:' || PassengerId), 1, 8) AS BIGINT) / 4294967296.0 < 0.10 AS hidden FROM raw), " \
    "seen AS (SELECT * EXCLUDE (Age), Age AS truth, CASE WHEN NOT hidden THEN Age END AS Age FROM marked), " \
    + _PKI_BASE.strip().replace("FROM passengers", "FROM seen") + f""",
pairs AS (SELECT q.id AS qid, d.id AS nid, d.Age AS v, {_SS} AS ss, {_M} AS m
          FROM sc q JOIN seen h ON h.PassengerId = q.id AND h.hidden JOIN sc d ON d.Age IS NOT NULL),
top AS (SELECT qid, avg(v) AS imp FROM (
          SELECT *, row_number() OVER (PARTITION BY qid ORDER BY sqrt(9.0 / m * ss), nid) AS rn FROM pairs WHERE m > 0) WHERE rn <= 5
        GROUP BY qid),
filled AS (SELECT truth, (SELECT avg(Age) FROM seen) AS mean, (SELECT quantile_cont(Age, 0.5) FROM seen) AS median,
             (SELECT avg(s.Age) FROM seen s WHERE s.Sex = h.Sex) AS sex_mean,
             coalesce(top.imp, (SELECT avg(Age) FROM sc)) * mm.Age_sp + mm.Age_lo AS knn
           FROM seen h LEFT JOIN top ON top.qid = h.PassengerId, mm WHERE hidden)
""" + " UNION ALL ".join(f"SELECT '{m}' AS method, count(*) AS hidden, count({m}) AS filled, avg(abs({m} - truth)) AS mae, "
                         f"sqrt(avg(pow({m} - truth, 2))) AS rmse FROM filled" for m in ("mean", "median", "sex_mean", "knn"))
