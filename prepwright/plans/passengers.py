"""Jobs over the ship passenger manifest ``passengers``.

Ages are often missing, cabins mostly missing, fares heavy-tailed: the table
for feature extraction, target analysis and scaler checks.  The neighbour
imputations on it live in ``plans.neighbors``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..functions.columns import col, numeric_columns
from ..operators import encode, impute, missing, outliers, profile, scale
from ..report import report
from ..session import table_path
from ..sources import versioned
from ..sources.tables import read_table

ID = "PassengerId"


def _load(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "passengers")


def passenger_features(df: DataFrame) -> dict:
    """Flag, text, pattern and interaction features of a passenger row."""
    age = col("Age")
    family = col("SibSp") + col("Parch")
    return {
        "NEW_CABIN_BOOL": X.presence_flag("Cabin"),
        "NEW_IS_ALONE": X.zero_sum_label(family, "NO", "YES"),
        "NEW_NAME_COUNT": X.char_count("Name"),
        "NEW_NAME_WORD_COUNT": X.word_count("Name"),
        "NEW_NAME_DR": X.prefix_token_count("Name", "Dr"),
        "NEW_TITLE": X.regex_feature("Name", X.TITLE_PATTERN),
        "NEW_AGE_PCLASS": X.product_feature(age, col("Pclass")).cast("double"),
        "NEW_FAMILY_SIZE": X.sum_feature(["SibSp", "Parch"], 1).cast("bigint"),
        "NEW_SEX_CAT": F.when(col("Sex") == "male", X.range_labels(age, [
            (None, 21, "youngmale", False, True),
            (21, 50, "maturemale", False, True),
            (50, None, "seniormale", False, False)])),
    }


def passenger_feature_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derived flag, text, title and interaction features per passenger."""
    df = _load(spark, sf_dir)
    feats = passenger_features(df)
    return df.select(ID, *[e.alias(n) for n, e in feats.items()])


def group_multi_agg(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per title: survival rate, number of known ages and mean age."""
    df = _load(spark, sf_dir).withColumn("NEW_TITLE", X.regex_feature("Name", X.TITLE_PATTERN))
    out = profile.group_multi_agg(df, "NEW_TITLE", {"Survived": ["mean"], "Age": ["count", "mean"]})
    return out.select("NEW_TITLE", "Survived_mean", F.col("Age_count").cast("bigint"), "Age_mean")


def outlier_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passengers whose fare lies outside the quartile fences."""
    df = _load(spark, sf_dir).select(ID, "Fare")
    fence = outliers.fit_fences(df, ["Fare"])["Fare"]
    return outliers.outlier_rows(df, "Fare", fence)


def complete_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passengers with age, fare and port of embarkation all known."""
    return missing.complete_rows(_load(spark, sf_dir), ["Age", "Fare", "Embarked"])


def missing_by_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Survival rate and count split by whether each column with gaps is missing."""
    return missing.missing_by_target(_load(spark, sf_dir), "Survived")


def fill_by_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Numeric gaps take the mean, low-cardinality text gaps the mode; other text is left."""
    df = _load(spark, sf_dir)
    numeric = numeric_columns(df, exclude=[ID])
    text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return impute.fill_by_type(df, numeric, text, max_levels=10)


def box_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quartiles, fences, whisker ends and outlier counts of fare and age."""
    return profile.box_stats(_load(spark, sf_dir), ["Fare", "Age"])


def robust_scale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Age minus its median, over its interquartile range."""
    df = _load(spark, sf_dir).select(ID, "Age")
    model = scale.fit_robust(df, ["Age"])
    return df.select(ID, model.expr("Age").alias("age_robust_scaler"))


def quantile_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ages in five equal-frequency bins with exact quantile edges."""
    df = _load(spark, sf_dir).select(ID, "Age")
    edges = scale.fit_quantile_edges(df, "Age", 5)
    if not edges:
        return df.select(ID, F.lit(None).cast("int").alias("age_bin"), F.lit(None).cast("double").alias("bin_lo"),
                         F.lit(None).cast("double").alias("bin_hi"))
    b = F.col("age_bin")
    lo = hi = None
    for i in range(1, len(edges)):
        lo = F.when(b == i, F.lit(edges[i - 1])) if lo is None else lo.when(b == i, F.lit(edges[i - 1]))
        hi = F.when(b == i, F.lit(edges[i])) if hi is None else hi.when(b == i, F.lit(edges[i]))
    binned = df.select(ID, scale.bin_index("Age", edges).cast("int").alias("age_bin"))
    return binned.select(ID, "age_bin", lo.alias("bin_lo"), hi.alias("bin_hi"))


def scaled_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Centre, spread and range of age after standard, robust and min-max scaling."""
    df = _load(spark, sf_dir).select(ID, "Age")
    std = scale.fit_standard(df, ["Age"])
    rob = scale.fit_robust(df, ["Age"])
    mm = scale.fit_minmax(df, ["Age"])
    scaled = df.select(std.expr("Age").alias("age_std_scaler"), rob.expr("Age").alias("age_robust_scaler"),
                       mm.expr("Age").alias("age_min_max_scaler"))
    cols = ["age_std_scaler", "age_robust_scaler", "age_min_max_scaler"]
    summary = profile.numeric_summary(scaled, cols, percentiles=[0.25, 0.5, 0.75])
    return summary


def rare_analysis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Levels, counts, shares and survival rate of every categorical column."""
    df = _load(spark, sf_dir)
    roles = profile.column_roles(df, 10, 20, exclude=["Survived"])
    return profile.rare_analysis(df, col("Survived"), roles["categorical"])


def proportion_ztest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Survival-rate z-tests: cabin versus none, alone versus with family."""
    df = _load(spark, sf_dir)
    return profile.proportion_ztest(df, "Survived", {
        "cabin": col("Cabin").isNotNull(),
        "alone": (col("SibSp") + col("Parch")) == 0,
    })



def minmax_scale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Age and fare mapped onto [0, 1] by their range, and mapped back to check the round trip."""
    df = _load(spark, sf_dir).select(ID, "Age", "Fare")
    model = scale.fit_minmax(df, ["Age", "Fare"])
    scaled = model.transform(df, "_scaled")
    return scaled.select(ID, "Age", "Age_scaled", model.inverse_expr("Age", F.col("Age_scaled")).alias("Age_restored"),
                         "Fare", "Fare_scaled",
                         model.inverse_expr("Fare", F.col("Fare_scaled")).alias("Fare_restored"))


def top_fares(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest fares with their passengers, ranked (ties by the smaller id).

    ``orderBy`` plus ``limit`` plans as a per-partition top-k followed by a
    merge of ``k`` rows per partition, not a full sort.
    """
    df = _load(spark, sf_dir).where(F.col("Fare").isNotNull()).select(ID, "Name", "Pclass", "Fare")
    top = df.orderBy(F.col("Fare").desc(), F.col(ID)).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("Fare").desc(), F.col(ID))))


def head_tail_rows(spark: SparkSession, sf_dir: str, n: int = 5) -> DataFrame:
    """The first and last ``n`` passengers by id, tagged ``head`` or ``tail`` with their 1-based place.

    Each end is an ``orderBy`` plus ``limit``, planned as a per-partition
    top-n and a merge of ``n`` rows per partition, never a full sort.
    """
    df = _load(spark, sf_dir).select(ID, "Name", "Survived", "Pclass")
    head = df.orderBy(F.col(ID)).limit(n).withColumn("end", F.lit("head")) \
        .withColumn("place", F.row_number().over(Window.orderBy(F.col(ID))))
    tail = df.orderBy(F.col(ID).desc()).limit(n).withColumn("end", F.lit("tail")) \
        .withColumn("place", F.row_number().over(Window.orderBy(F.col(ID).desc())))
    return head.unionByName(tail).select("end", "place", ID, "Name", "Survived", "Pclass")


def label_encode_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of every text column, names and tickets with almost a level per row included.

    Writes the levels with their codes as a versioned table, for decoding.
    """
    df = _load(spark, sf_dir).select(ID, *TEXT)
    path = versioned.write_version(encode.text_levels(df, TEXT), table_path(spark, "passenger_levels", sf_dir))
    report("label_encode_text", levels=path)
    return encode.encode_text(df, spark.read.parquet(path), TEXT).drop(*TEXT)


# --- reference SQL (DuckDB, tables as views under their own names) ----------------

LABEL_ENCODE_TEXT_SQL = "SELECT PassengerId, " + ", ".join(
    f"CASE WHEN {c} IS NOT NULL THEN dense_rank() OVER (ORDER BY {c} NULLS LAST) - 1 END AS {c}_code"
    for c in ["Name", "Sex", "Ticket", "Cabin", "Embarked"]) + " FROM passengers"

COLUMNS = ["PassengerId", "Survived", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch", "Ticket", "Fare", "Cabin",
           "Embarked"]
TEXT = ["Name", "Sex", "Ticket", "Cabin", "Embarked"]
_TITLE = "CASE WHEN regexp_matches(Name, ' ([A-Za-z]+)\\.') THEN regexp_extract(Name, ' ([A-Za-z]+)\\.', 1) END"

PASSENGER_FEATURE_EXTRACTION_SQL = f"""
SELECT PassengerId,
       CAST(Cabin IS NOT NULL AS INTEGER) AS NEW_CABIN_BOOL,
       CASE WHEN SibSp + Parch > 0 THEN 'NO' WHEN SibSp + Parch = 0 THEN 'YES' END AS NEW_IS_ALONE,
       CAST(length(Name) AS INTEGER) AS NEW_NAME_COUNT,
       CAST(len(string_split(Name, ' ')) AS INTEGER) AS NEW_NAME_WORD_COUNT,
       CAST(len(list_filter(regexp_split_to_array(Name, '\\s+'), lambda t: starts_with(t, 'Dr'))) AS INTEGER)
         AS NEW_NAME_DR,
       {_TITLE} AS NEW_TITLE,
       Age * Pclass AS NEW_AGE_PCLASS,
       SibSp + Parch + 1 AS NEW_FAMILY_SIZE,
       CASE WHEN Sex = 'male' THEN CASE WHEN Age <= 21 THEN 'youngmale' WHEN Age <= 50 THEN 'maturemale'
                                        WHEN Age > 50 THEN 'seniormale' END END AS NEW_SEX_CAT
FROM passengers
"""

GROUP_MULTI_AGG_SQL = f"""
SELECT NEW_TITLE, avg(Survived) AS Survived_mean, count(Age) AS Age_count, avg(Age) AS Age_mean
FROM (SELECT *, {_TITLE} AS NEW_TITLE FROM passengers) WHERE NEW_TITLE IS NOT NULL GROUP BY NEW_TITLE
"""

_FARE_FENCE = """(SELECT q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS up
  FROM (SELECT quantile_cont(Fare, 0.25) AS q1, quantile_cont(Fare, 0.75) AS q3 FROM passengers))"""

OUTLIER_ROWS_SQL = f"SELECT PassengerId, Fare FROM passengers, {_FARE_FENCE} f WHERE Fare < f.low OR Fare > f.up"

COMPLETE_ROWS_SQL = "SELECT * FROM passengers WHERE Age IS NOT NULL AND Fare IS NOT NULL AND Embarked IS NOT NULL"

MISSING_BY_TARGET_SQL = "SELECT \"column\", na_flag, target_mean, count FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST({c} IS NULL AS INTEGER) AS na_flag, avg(Survived) AS target_mean, "
    f"count(*) AS count, (SELECT count(*) - count({c}) FROM passengers) AS gaps "
    f"FROM passengers GROUP BY 2" for c in COLUMNS) + ") WHERE gaps > 0"


def _mode(c: str) -> str:
    return f"(SELECT {c} FROM passengers WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"


FILL_BY_TYPE_SQL = "SELECT PassengerId, " + ", ".join(
    (f"CASE WHEN (SELECT count(DISTINCT {c}) FROM passengers) <= 10 THEN coalesce({c}, {_mode(c)}) ELSE {c} END "
     f"AS {c}") if c in TEXT else f"coalesce(CAST({c} AS DOUBLE), (SELECT avg({c}) FROM passengers)) AS {c}"
    for c in COLUMNS[1:]) + " FROM passengers"

BOX_STATS_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS "column", q1, med AS median, q3, low, up,
       (SELECT min({c}) FROM passengers WHERE {c} >= low) AS whisker_low,
       (SELECT max({c}) FROM passengers WHERE {c} <= up) AS whisker_high,
       (SELECT count(*) FROM passengers WHERE {c} < low OR {c} > up) AS n_outliers
FROM (SELECT q1, med, q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS up
      FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS med, quantile_cont({c}, 0.75) AS q3
            FROM passengers))""" for c in ("Fare", "Age"))

_ROBUST = """(SELECT med, CASE WHEN q3 - q1 = 0 THEN 1 ELSE q3 - q1 END AS iqr
  FROM (SELECT quantile_cont(Age, 0.25) AS q1, quantile_cont(Age, 0.5) AS med, quantile_cont(Age, 0.75) AS q3
        FROM passengers))"""

ROBUST_SCALE_SQL = f"SELECT PassengerId, (Age - r.med) / r.iqr AS age_robust_scaler FROM passengers, {_ROBUST} r"

QUANTILE_BINS_SQL = """
WITH e AS (SELECT quantile_cont(Age, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS q FROM passengers)
SELECT PassengerId, CAST(b AS INTEGER) AS age_bin, e.q[b] AS bin_lo, e.q[b + 1] AS bin_hi
FROM (SELECT PassengerId,
             CASE WHEN Age IS NULL THEN NULL
                  WHEN Age <= e.q[2] THEN 1 WHEN Age <= e.q[3] THEN 2 WHEN Age <= e.q[4] THEN 3
                  WHEN Age <= e.q[5] THEN 4 WHEN Age <= e.q[6] THEN 5 END AS b
      FROM passengers, e), e
"""

_SCALED_STATS = [("count", "CAST(count(v) AS DOUBLE)"), ("mean", "avg(v)"),
                 ("std", "CASE WHEN count(v) < 2 THEN NULL ELSE stddev_samp(v) END"), ("min", "min(v)"),
                 ("p25", "quantile_cont(v, 0.25)"), ("p50", "quantile_cont(v, 0.5)"),
                 ("p75", "quantile_cont(v, 0.75)"), ("max", "max(v)")]
_SCALERS = {
    "age_std_scaler": "(Age - (SELECT avg(Age) FROM passengers)) / (SELECT CASE WHEN stddev_pop(Age) = 0 THEN 1 "
                      "ELSE stddev_pop(Age) END FROM passengers)",
    "age_robust_scaler": f"(Age - (SELECT med FROM {_ROBUST})) / (SELECT iqr FROM {_ROBUST})",
    "age_min_max_scaler": "(Age - (SELECT min(Age) FROM passengers)) / (SELECT CASE WHEN max(Age) = min(Age) THEN 1 "
                          "ELSE max(Age) - min(Age) END FROM passengers)",
}
SCALED_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS \"column\", '{stat}' AS statistic, CAST({expr} AS DOUBLE) AS value "
    f"FROM (SELECT {scaled} AS v FROM passengers)"
    for name, scaled in _SCALERS.items() for stat, expr in _SCALED_STATS)

_CATEGORICAL_CHECK = {c: ("<= 20" if c in TEXT else "< 10") for c in COLUMNS if c != "Survived"}
RARE_ANALYSIS_SQL = " UNION ALL ".join(f"""
SELECT * FROM (
  SELECT '{c}' AS "column", CAST({c} AS VARCHAR) AS value,
         (SELECT count(DISTINCT {c}) FROM passengers) AS n_levels, count(*) AS count,
         CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM passengers) AS ratio, avg(Survived) AS target_mean
  FROM passengers WHERE {c} IS NOT NULL GROUP BY {c})
WHERE n_levels {check}""" for c, check in _CATEGORICAL_CHECK.items())

PROPORTION_ZTEST_SQL = """
WITH g AS (
  SELECT 'cabin' AS test, sum(CASE WHEN Cabin IS NOT NULL THEN Survived END) AS x1,
         count(CASE WHEN Cabin IS NOT NULL THEN 1 END) AS n1,
         sum(CASE WHEN Cabin IS NULL THEN Survived END) AS x2, count(CASE WHEN Cabin IS NULL THEN 1 END) AS n2
  FROM passengers
  UNION ALL
  SELECT 'alone', sum(CASE WHEN SibSp + Parch = 0 THEN Survived END), count(CASE WHEN SibSp + Parch = 0 THEN 1 END),
         sum(CASE WHEN SibSp + Parch > 0 THEN Survived END), count(CASE WHEN SibSp + Parch > 0 THEN 1 END)
  FROM passengers),
z AS (
  SELECT test, CAST(coalesce(x1, 0) AS BIGINT) AS x1, n1, CAST(coalesce(x2, 0) AS BIGINT) AS x2, n2,
         (coalesce(x1, 0) + coalesce(x2, 0)) / (n1 + n2) AS p FROM g),
s AS (
  SELECT *, CASE WHEN n1 > 0 AND n2 > 0 AND p > 0 AND p < 1
                 THEN (x1 / n1 - x2 / n2) / sqrt(p * (1 - p) * (1.0 / n1 + 1.0 / n2)) END AS zz FROM z)
SELECT test, x1, n1, x2, n2, zz AS z,
       CASE WHEN zz IS NULL THEN NULL ELSE
         (1.0 / (1.0 + 0.3275911 * abs(zz) / sqrt(2.0))) * (0.254829592 + (1.0 / (1.0 + 0.3275911 * abs(zz) / sqrt(2.0)))
         * (-0.284496736 + (1.0 / (1.0 + 0.3275911 * abs(zz) / sqrt(2.0))) * (1.421413741
         + (1.0 / (1.0 + 0.3275911 * abs(zz) / sqrt(2.0))) * (-1.453152027
         + (1.0 / (1.0 + 0.3275911 * abs(zz) / sqrt(2.0))) * 1.061405429)))) * exp(-(zz * zz) / 2.0) END AS p_value
FROM s
"""

MINMAX_SCALE_SQL = """
WITH r AS (SELECT min(Age) AS a0, max(Age) AS a1, min(Fare) AS f0, max(Fare) AS f1 FROM passengers)
SELECT PassengerId, Age, (Age - a0) / (a1 - a0) AS Age_scaled, (Age - a0) / (a1 - a0) * (a1 - a0) + a0 AS Age_restored,
       Fare, (Fare - f0) / (f1 - f0) AS Fare_scaled, (Fare - f0) / (f1 - f0) * (f1 - f0) + f0 AS Fare_restored
FROM passengers, r
"""

TOP_FARES_SQL = """
SELECT PassengerId, Name, Pclass, Fare, CAST(row_number() OVER (ORDER BY Fare DESC, PassengerId) AS INTEGER) AS rank
FROM passengers WHERE Fare IS NOT NULL ORDER BY Fare DESC, PassengerId LIMIT 10
"""

HEAD_TAIL_ROWS_SQL = """
SELECT * FROM (
  SELECT 'head' AS "end", CAST(row_number() OVER (ORDER BY PassengerId) AS INTEGER) AS place,
         PassengerId, Name, Survived, Pclass FROM passengers ORDER BY PassengerId LIMIT 5)
UNION ALL
SELECT * FROM (
  SELECT 'tail' AS "end", CAST(row_number() OVER (ORDER BY PassengerId DESC) AS INTEGER) AS place,
         PassengerId, Name, Survived, Pclass FROM passengers ORDER BY PassengerId DESC LIMIT 5)
"""
