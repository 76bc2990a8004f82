"""Jobs over the wide credit-application table ``applications``.

Many numeric columns, sparse external scores, a sentinel in ``days_employed``
and extreme incomes: the table the column-wise reports are sized for.
"""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from ..functions.columns import numeric_columns
from ..operators import impute, missing, outliers, profile
from ..operators.features import FeatureTable
from ..report import report
from ..session import scratch_path, table_path
from ..sources import versioned
from ..sources.tables import read_table

ID = "app_id"


def _load(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "applications")


def outlier_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incomes outside the quartile fences, on both sides and on the low side only."""
    df = _load(spark, sf_dir).select(ID, "income_total")
    fence = outliers.fit_fences(df, ["income_total"])["income_total"]
    return df.select(ID, "income_total",
                     outliers.outlier_flag("income_total", fence, "both").alias("is_outlier"),
                     outliers.outlier_flag("income_total", fence, "low").alias("low_outlier"))


def application_outlier_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quartile fences and outlier counts of every numeric column with at least 10 values."""
    df = _load(spark, sf_dir)
    cols = numeric_columns(df, exclude=[ID])
    counts = profile.screened_distinct_counts(df, cols, 10)
    scanned = [c for c in cols if counts[c] >= 10]
    fences = outliers.fit_fences(df, scanned)
    return outliers.outlier_counts(df, fences)


def approx_outlier_fences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quartile fences of every numeric column from one pass of approximate quartiles."""
    df = _load(spark, sf_dir)
    cols = numeric_columns(df, exclude=[ID])
    fences = outliers.approx_fences(df, cols, rank_error=0.0001)
    return spark.createDataFrame([(c, f.q1, f.q3, f.low, f.up) for c, f in fences.items()],
                                 "column string, q1 double, q3 double, low double, up double")


def drop_columns_any_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop every column with a missing value, write the narrowed table, report which went."""
    df = _load(spark, sf_dir)
    return impute.drop_null_columns(df, "any", scratch_path(spark, "applications_complete_columns"))


def completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fraction of present values per column."""
    return missing.completeness(_load(spark, sf_dir))


def table_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shape, types and NULL counts, one row per column."""
    return profile.table_overview(_load(spark, sf_dir))


def classify_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Categorical, numeric or cardinal role of each column (thresholds 10 and 20)."""
    return profile.classify_columns(_load(spark, sf_dir), 10, 20)


def numeric_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, mean, deviation, min, twelve percentiles and max of every numeric column."""
    df = _load(spark, sf_dir)
    return profile.numeric_summary(df, numeric_columns(df, exclude=[ID]))


def correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pearson correlation of every numeric column pair on pairwise-complete rows."""
    df = _load(spark, sf_dir)
    return profile.correlation_matrix(df, numeric_columns(df, exclude=[ID]))


def target_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correlation of each numeric column with the target, ranked."""
    df = _load(spark, sf_dir)
    return profile.target_correlation(df, "target", numeric_columns(df, exclude=[ID, "target"]))


CAPPED = ["income_total", "credit_amount", "annuity"]
MEDIAN_FILLED = ["ext_score_1", "ext_score_2", "ext_score_3"]


def cap_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Income, credit and annuity clamped to their quartile fences on both sides; NULL stays NULL."""
    df = _load(spark, sf_dir).select(ID, *CAPPED)
    return outliers.cap_outliers(df, outliers.fit_fences(df, CAPPED))


def fill_median(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Missing external scores filled with each score's exact median."""
    df = _load(spark, sf_dir).select(ID, *MEDIAN_FILLED)
    return impute.fill_median(df, MEDIAN_FILLED)


def application_feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prepare every column for a model and describe the features: source, kind, mean and population deviation.

    Writes the feature table, one row per application with its id and target, and the fitted preparation, which gives
    later applications the same columns.
    """
    df = _load(spark, sf_dir)
    fitted = FeatureTable.fit(df, exclude=[ID, "target"])
    root = table_path(spark, "application_features", sf_dir)
    state = spark.createDataFrame([(fitted.to_json(),)], "preparation string")
    report("application_feature_table", table=versioned.write_version(fitted.transform(df, [ID, "target"]), f"{root}/table"),
           preparation=versioned.write_version(state.coalesce(1), f"{root}/preparation"))
    return spark.createDataFrame([astuple(f) for f in fitted.features],
                                 "feature string, source string, kind string, mean double, deviation double")


# --- reference SQL (DuckDB, tables as views under their own names) ----------------

# Schema of the applications table in table order: (column, Spark type name).
SCHEMA = [("app_id", "bigint"), ("target", "bigint"), ("contract_type", "string"), ("gender", "string"),
          ("owns_car", "string"), ("children", "bigint"), ("income_total", "double"), ("credit_amount", "double"),
          ("annuity", "double"), ("goods_price", "double"), ("income_type", "string"), ("education", "string"),
          ("days_birth", "bigint"), ("days_employed", "bigint"), ("car_age", "double"), ("occupation", "string"),
          ("organization", "string"), ("ext_score_1", "double"), ("ext_score_2", "double"),
          ("ext_score_3", "double"), ("region_rating", "bigint"), ("family_members", "double")]
NUMERIC_SQL_COLS = [c for c, t in SCHEMA if t in ("bigint", "double") and c != ID]


OUTLIER_FLAGS_SQL = """
WITH f AS (SELECT quantile_cont(income_total, 0.25) AS q1, quantile_cont(income_total, 0.75) AS q3
           FROM applications)
SELECT app_id, income_total,
       coalesce(income_total < q1 - 1.5 * (q3 - q1) OR income_total > q3 + 1.5 * (q3 - q1), false) AS is_outlier,
       coalesce(income_total < q1 - 1.5 * (q3 - q1), false) AS low_outlier
FROM applications, f
"""

APPLICATION_OUTLIER_SCAN_SQL = " UNION ALL ".join(f"""
SELECT * FROM (
  SELECT '{c}' AS "column", q1, q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS up,
         (SELECT count(*) FROM applications WHERE {c} < q1 - 1.5 * (q3 - q1)) AS n_below,
         (SELECT count(*) FROM applications WHERE {c} > q3 + 1.5 * (q3 - q1)) AS n_above,
         (SELECT count(DISTINCT {c}) FROM applications) AS nd
  FROM (SELECT CAST(quantile_cont({c}, 0.25) AS DOUBLE) AS q1, CAST(quantile_cont({c}, 0.75) AS DOUBLE) AS q3
        FROM applications))
""" for c in NUMERIC_SQL_COLS)
APPLICATION_OUTLIER_SCAN_SQL = (
    "SELECT \"column\", q1, q3, low, up, n_below, n_above, (n_below + n_above) > 0 AS has_outliers FROM ("
    + APPLICATION_OUTLIER_SCAN_SQL + ") WHERE nd >= 10")

DROP_COLUMNS_ANY_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) - count({c}) AS nulls, count(*) - count({c}) > 0 AS dropped "
    f"FROM applications" for c, _ in SCHEMA)

COMPLETENESS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS present, "
    f"CASE WHEN count(*) = 0 THEN NULL ELSE CAST(count({c}) AS DOUBLE) / count(*) END AS fraction "
    f"FROM applications" for c, _ in SCHEMA)

TABLE_OVERVIEW_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST({i} AS INTEGER) AS position, '{t}' AS data_type, count(*) AS rows, "
    f"count({c}) AS non_null, count(*) - count({c}) AS nulls FROM applications" for i, (c, t) in enumerate(SCHEMA))

CLASSIFY_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", "
    + (f"CASE WHEN count(DISTINCT {c}) <= 20 THEN 'categorical' ELSE 'cardinal' END" if t == "string" else
       f"CASE WHEN count(DISTINCT {c}) < 10 THEN 'categorical' ELSE 'numeric' END")
    + f" AS role, count(DISTINCT {c}) AS n_distinct FROM applications" for c, t in SCHEMA)

_STATS = [("count", "CAST(count({c}) AS DOUBLE)"), ("mean", "avg({c})"),
          ("std", "CASE WHEN count({c}) < 2 THEN NULL ELSE stddev_samp({c}) END"),
          ("min", "CAST(min({c}) AS DOUBLE)"), ("max", "CAST(max({c}) AS DOUBLE)")] + [
    (f"p{round(q * 100):02d}", f"CAST(quantile_cont({{c}}, {q}) AS DOUBLE)")
    for q in (0.05, 0.10, 0.20, 0.30, 0.40, 0.50, 0.60, 0.70, 0.80, 0.90, 0.95, 0.99)]

NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", '{name}' AS statistic, {expr.format(c=c)} AS value FROM applications"
    for c in NUMERIC_SQL_COLS for name, expr in _STATS)


def _r(a: str, b: str) -> str:
    a, b = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
    return (f"CASE WHEN regr_count({a}, {b}) < 2 OR regr_sxx({a}, {b}) = 0 OR regr_syy({a}, {b}) = 0 THEN NULL "
            f"ELSE regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END")


CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, regr_count(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) AS n, "
    f"{_r(a, b)} AS r FROM applications"
    for i, a in enumerate(NUMERIC_SQL_COLS) for b in NUMERIC_SQL_COLS[i + 1:])

TARGET_CORRELATION_SQL = "SELECT \"column\", r, CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, \"column\") " \
    "AS INTEGER) AS rank FROM (" + " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", {_r('target', c)} AS r FROM applications"
        for c in NUMERIC_SQL_COLS if c != "target") + ")"

def _fence_sql(c: str) -> str:
    q = (f"(SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM applications)")
    return (f"(SELECT q1 - 1.5 * (q3 - q1) FROM {q})", f"(SELECT q3 + 1.5 * (q3 - q1) FROM {q})")


CAP_OUTLIERS_SQL = "SELECT app_id, " + ", ".join(
    f"CASE WHEN {c} < {_fence_sql(c)[0]} THEN {_fence_sql(c)[0]} "
    f"WHEN {c} > {_fence_sql(c)[1]} THEN {_fence_sql(c)[1]} ELSE CAST({c} AS DOUBLE) END AS {c}"
    for c in CAPPED) + " FROM applications"

FILL_MEDIAN_SQL = "SELECT app_id, " + ", ".join(
    f"coalesce({c}, (SELECT quantile_cont({c}, 0.5) FROM applications)) AS {c}" for c in MEDIAN_FILLED
) + " FROM applications"

_TEXT = ["contract_type", "gender", "owns_car", "income_type", "education", "occupation", "organization"]
_NUMBERS = ["children", "days_birth", "days_employed", "region_rating", "income_total", "credit_amount", "annuity", "goods_price",
            "car_age", "ext_score_1", "ext_score_2", "ext_score_3", "family_members"]


def _flags_sql(c: str) -> str:
    return f"""SELECT CASE WHEN k = 2 THEN '{c}' ELSE '{c}_' || v END AS feature, '{c}' AS source,
      CASE WHEN k = 2 THEN 'binary' ELSE 'flag' END AS kind, p AS mean, sqrt(p * (1 - p)) AS deviation
    FROM (SELECT v, rn, k, n / CASE WHEN k = 2 THEN known ELSE total END AS p FROM (
      SELECT v, sum(n) AS n, row_number() OVER (ORDER BY v) AS rn, count(*) OVER () AS k, sum(sum(n)) OVER () AS known,
             any_value(total) AS total
      FROM (SELECT CASE WHEN count(*) < 0.01 * total THEN 'Rare' ELSE {c} END AS v, count(*) AS n, total
            FROM applications, (SELECT count(*) AS total FROM applications) WHERE {c} IS NOT NULL GROUP BY {c}, total) GROUP BY v))
    WHERE rn > 1"""


def _number_sql(c: str) -> str:
    return f"""SELECT '{c}', '{c}', 'numeric', avg(x), stddev_pop(x) FROM (
      SELECT greatest(least(x, q[2] + 1.5 * (q[2] - q[1])), q[1] - 1.5 * (q[2] - q[1])) AS x FROM
        (SELECT coalesce({c}, (SELECT quantile_cont(CAST({c} AS DOUBLE), 0.5) FROM applications)) AS x FROM applications),
        (SELECT quantile_cont(CAST(coalesce({c}, (SELECT quantile_cont(CAST({c} AS DOUBLE), 0.5) FROM applications)) AS DOUBLE),
                              [0.05, 0.95]) AS q FROM applications))"""


APPLICATION_FEATURE_TABLE_SQL = " UNION ALL ".join([_flags_sql(c) for c in _TEXT] + [_number_sql(c) for c in _NUMBERS])
