"""Jobs over the survey workbook table ``respondents``.

Answer columns have gaps everywhere; department blanks come in runs, so the
ordered fills must cross many rows; education has spelling variants and an
undeclared level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import col
from ..operators import em_impute, encode, forest_impute, impute, missing, profile
from ..session import scratch_path
from ..sources.tables import read_table
from ..sources.workbooks import read_workbooks

NUMERIC = ["yas", "maas", "d1", "d2"]
CATEGORICAL = ["cinsiyet", "arac_renk", "egitim", "departman"]

# Declared types of a respondent row, as stored in the respondent table.
RESPONDENT_SCHEMA = T.StructType([
    T.StructField("respondent_id", T.LongType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("cinsiyet", T.StringType()),
    T.StructField("arac_renk", T.StringType()),
    T.StructField("egitim", T.StringType()),
    T.StructField("yas", T.DoubleType()),
    T.StructField("maas", T.DoubleType()),
    T.StructField("departman", T.StringType()),
    T.StructField("d1", T.DoubleType()),
    T.StructField("d2", T.DoubleType()),
    T.StructField("notlar", T.StringType()),
])


def _load(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "respondents")


def fill_forward(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Department carried forward over gaps in respondent order, across sheets."""
    df = _load(spark, sf_dir).select("respondent_id", "departman")
    return impute.fill_ordered(df, "respondent_id", ["departman"], "forward")


def fill_backward(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Department carried backward over gaps in respondent order, across sheets."""
    df = _load(spark, sf_dir).select("respondent_id", "departman")
    return impute.fill_ordered(df, "respondent_id", ["departman"], "backward")


def null_total(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether any survey cell is missing, how many are, and the number of cells."""
    return missing.null_total(_load(spark, sf_dir))


def null_indicators(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-row NULL flags of every column except the respondent id."""
    return missing.null_indicators(_load(spark, sf_dir), "respondent_id")


def rows_all_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Respondents who answered nothing (every answer column NULL)."""
    df = _load(spark, sf_dir)
    answers = [c for c in df.columns if c not in ("respondent_id", "sheet")]
    return missing.rows_all_null(df, answers).select("respondent_id", "sheet")


def null_patterns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct combinations of missing columns with their row counts."""
    return missing.null_patterns(_load(spark, sf_dir))


def nullity_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correlation of missing-value indicators between columns that are sometimes missing."""
    return missing.nullity_correlation(_load(spark, sf_dir))


def missing_randomness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether the gaps of each column pair look random (|indicator correlation| < 0.8)."""
    out = missing.nullity_correlation(_load(spark, sf_dir))
    return out.withColumn("random", F.coalesce(F.abs(F.col("r")) < 0.8, F.lit(False)))


def drop_rows_all_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Respondents with at least one measured value among age, salary, d1 and d2."""
    return impute.drop_rows_all_null(_load(spark, sf_dir), NUMERIC)


def drop_columns_all_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop wholly empty survey columns, write the narrowed table, report which went."""
    df = _load(spark, sf_dir)
    return impute.drop_null_columns(df, "all", scratch_path(spark, "respondents_without_empty_columns"))


def fill_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Numeric survey gaps filled with their column means."""
    df = _load(spark, sf_dir).select("respondent_id", *NUMERIC)
    return impute.fill_mean(df, NUMERIC)


def fill_mode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Categorical survey gaps filled with each column's most frequent value."""
    df = _load(spark, sf_dir).select("respondent_id", *CATEGORICAL)
    return impute.fill_mode(df, CATEGORICAL)


def fill_group_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Missing salaries filled with the department's mean salary."""
    df = _load(spark, sf_dir).select("respondent_id", "departman", "maas")
    return impute.fill_group_mean(df, "departman", ["maas"])


def column_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean, median, minimum, sum and mode of the numeric survey columns."""
    return profile.column_stats(_load(spark, sf_dir), NUMERIC)


def group_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean salary per department."""
    return profile.group_mean(_load(spark, sf_dir), "departman", ["maas"])


def declared_levels(spark: SparkSession, sf_dir: str, column: str) -> list[str]:
    """Declared level order of ``column`` from the ``level_orders`` lookup table."""
    lookup = read_table(spark, sf_dir, "level_orders").where(F.col("column_name") == column)
    rows = lookup.select("level", "position").distinct().limit(encode.MAX_LEVELS + 1).collect()
    if len(rows) > encode.MAX_LEVELS:
        raise ValueError(f"too many declared levels for {column!r}")
    return [r["level"] for r in sorted(rows, key=lambda r: r["position"])]


def ordinal_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Education coded by its declared order; variants and undeclared levels give NULL."""
    levels = declared_levels(spark, sf_dir, "egitim")
    df = _load(spark, sf_dir).select("respondent_id", "egitim")
    return df.withColumn("egitim_code", encode.ordinal_code("egitim", levels))


def rare_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Survey text levels under 1% of rows replaced by ``Rare``."""
    df = _load(spark, sf_dir).select("respondent_id", *CATEGORICAL)
    return encode.rare_encode(df, CATEGORICAL, 0.01)


def impute_em(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Numeric gaps filled with conditional means under a normal law fitted by EM."""
    cols = ["d1", "d2", "yas", "maas"]
    df = _load(spark, sf_dir).select("respondent_id", *cols)
    return em_impute.impute_em(df, cols)


def impute_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Numeric gaps imputed by rounds of random forests over the other numeric answers."""
    df = _load(spark, sf_dir).select("respondent_id", *NUMERIC)
    return forest_impute.forest_impute(df, "respondent_id", NUMERIC)


def ingest_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Every survey workbook of ``folder`` read against the respondent schema.

    ``sheet`` records the workbook's file name; empty cells become NULL and
    text is kept exactly as written.
    """
    return read_workbooks(spark, folder, RESPONDENT_SCHEMA, source_column="sheet")


# --- reference SQL (DuckDB, tables as views under their own names) ----------------

COLUMNS = ["respondent_id", "sheet", "cinsiyet", "arac_renk", "egitim", "yas", "maas", "departman", "d1", "d2",
           "notlar"]

FILL_FORWARD_SQL = """
SELECT respondent_id,
       coalesce(departman, last_value(departman IGNORE NULLS) OVER (
           ORDER BY respondent_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS departman
FROM respondents
"""

FILL_BACKWARD_SQL = """
SELECT respondent_id,
       coalesce(departman, first_value(departman IGNORE NULLS) OVER (
           ORDER BY respondent_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS departman
FROM respondents
"""

NULL_TOTAL_SQL = f"""
SELECT total_nulls > 0 AS any_null, total_nulls, cells FROM (
  SELECT CAST({" + ".join(f"(count(*) - count({c}))" for c in COLUMNS)} AS BIGINT) AS total_nulls,
         CAST(count(*) * {len(COLUMNS)} AS BIGINT) AS cells
  FROM respondents)
"""

NULL_INDICATORS_SQL = "SELECT respondent_id, " + ", ".join(
    f"CAST({c} IS NULL AS INTEGER) AS {c}_NA_FLAG" for c in COLUMNS[1:]) + " FROM respondents"

ROWS_ALL_NULL_SQL = "SELECT respondent_id, sheet FROM respondents WHERE " + " AND ".join(
    f"{c} IS NULL" for c in COLUMNS[2:])

NULL_PATTERNS_SQL = """
SELECT pattern, count(*) AS rows FROM (
  SELECT list_filter([""" + ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in COLUMNS) + """],
                     lambda x: x IS NOT NULL) AS pattern
  FROM respondents)
GROUP BY pattern
"""


def _indicator_pairs_sql(extra: str = "") -> str:
    parts = []
    for i, a in enumerate(COLUMNS):
        for b in COLUMNS[i + 1:]:
            ia, ib = f"CAST({a} IS NULL AS DOUBLE)", f"CAST({b} IS NULL AS DOUBLE)"
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, {i} AS pos, "
                f"CASE WHEN regr_sxx({ia}, {ib}) = 0 OR regr_syy({ia}, {ib}) = 0 THEN NULL "
                f"ELSE regr_sxy({ia}, {ib}) / sqrt(regr_sxx({ia}, {ib}) * regr_syy({ia}, {ib})) END AS r, "
                f"sum({ia}) AS na, sum({ib}) AS nb, count(*) AS n FROM respondents")
    body = " UNION ALL ".join(parts)
    return (f"SELECT col_a, col_b, r{extra} FROM ({body}) "
            "WHERE na > 0 AND na < n AND nb > 0 AND nb < n")


NULLITY_CORRELATION_SQL = _indicator_pairs_sql()
MISSING_RANDOMNESS_SQL = _indicator_pairs_sql(", coalesce(abs(r) < 0.8, false) AS random")

DROP_ROWS_ALL_NULL_SQL = """
SELECT * FROM respondents
WHERE NOT (yas IS NULL AND maas IS NULL AND d1 IS NULL AND d2 IS NULL)
"""

DROP_COLUMNS_ALL_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST(count(*) - count({c}) AS BIGINT) AS nulls, "
    f"(count(*) > 0 AND count({c}) = 0) AS dropped FROM respondents" for c in COLUMNS)

FILL_MEAN_SQL = "SELECT respondent_id, " + ", ".join(
    f"coalesce({c}, avg({c}) OVER ()) AS {c}" for c in NUMERIC) + " FROM respondents"


def _mode_sql(c: str) -> str:
    return (f"(SELECT {c} FROM respondents WHERE {c} IS NOT NULL GROUP BY {c} "
            f"ORDER BY count(*) DESC, {c} ASC LIMIT 1)")


FILL_MODE_SQL = "SELECT respondent_id, " + ", ".join(
    f"coalesce({c}, {_mode_sql(c)}) AS {c}" for c in CATEGORICAL) + " FROM respondents"

FILL_GROUP_MEAN_SQL = """
SELECT respondent_id, departman,
       CASE WHEN departman IS NULL THEN maas
            ELSE coalesce(maas, avg(maas) OVER (PARTITION BY departman)) END AS maas
FROM respondents
"""

COLUMN_STATS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", avg({c}) AS mean, quantile_cont({c}, 0.5) AS median, "
    f"CAST(min({c}) AS DOUBLE) AS min, sum({c}) AS sum, CAST({_mode_sql(c)} AS DOUBLE) AS mode FROM respondents"
    for c in NUMERIC)

GROUP_MEAN_SQL = """
SELECT departman, avg(maas) AS maas_mean FROM respondents WHERE departman IS NOT NULL GROUP BY departman
"""

ORDINAL_ENCODE_SQL = """
SELECT r.respondent_id, r.egitim, CAST(l.position AS INTEGER) AS egitim_code
FROM respondents r
LEFT JOIN (SELECT DISTINCT level, position FROM level_orders WHERE column_name = 'egitim') l
  ON r.egitim = l.level
"""

RARE_ENCODE_SQL = "SELECT respondent_id, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL "
    f"WHEN CAST(count(*) OVER (PARTITION BY {c}) AS DOUBLE) / count(*) OVER () < 0.01 THEN 'Rare' "
    f"ELSE {c} END AS {c}" for c in CATEGORICAL) + " FROM respondents"
