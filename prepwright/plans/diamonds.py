"""Jobs over the graded-stone table ``diamonds`` (outliers, encoding, shape).

The LOF jobs on the same table live in ``plans.lof``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import as_double
from ..operators import encode, outliers, profile, scale
from ..report import report
from ..sources.tables import read_table

MEASURES = ["carat", "depth", "table", "price", "x", "y", "z"]


def _load(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "diamonds")


def remove_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stones whose table width is inside its quartile fences, plus those without one."""
    df = _load(spark, sf_dir)
    return outliers.remove_outliers(df, outliers.fit_fences(df, ["table"]))


def remove_outliers_any(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stones inside the fences of every measure, all fences fitted on the input."""
    df = _load(spark, sf_dir)
    fences = outliers.fit_fences(df, MEASURES)
    pred = F.lit(False)
    for c, f in fences.items():
        pred = pred | outliers.outlier_flag(c, f)
    counts = df.agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(pred, 1)).alias("dropped")).first()
    report("remove_outliers_any", rows=counts["rows"], dropped=counts["dropped"])
    return df.where(~pred)


def outliers_to_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Outlying table widths replaced by the mean width (outliers included in the mean)."""
    df = _load(spark, sf_dir).select("stone_id", "table")
    fence = outliers.fit_fences(df, ["table"])["table"]
    mean = df.agg(F.avg(as_double("table"))).first()[0]
    return outliers.outliers_to_mean(df, "table", fence, mean)


def label_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cut grades coded 0..k-1 in sorted level order."""
    df = _load(spark, sf_dir).select("stone_id", "cut")
    levels = encode.fit_levels(df, ["cut"])
    return df.withColumn("cut_code", encode.label_code("cut", levels["cut"]))


def label_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Colour codes turned back into colour labels through the fitted level list."""
    df = _load(spark, sf_dir).select("stone_id", "color")
    levels = encode.fit_levels(df, ["color"])["color"]
    coded = df.select("stone_id", encode.label_code("color", levels).alias("color_code"))
    return coded.withColumn("color_decoded", encode.label_decode("color_code", levels))


def normalize_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each stone's x, y, z scaled to unit Euclidean length."""
    df = _load(spark, sf_dir).select("stone_id", "x", "y", "z")
    out = scale.normalize_columns(df, ["x", "y", "z"], suffix="_n")
    return out.select("stone_id", "x_n", "y_n", "z_n")


def quantile_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact quantiles 0, .05, .5, .95, .99 and 1 of every measure."""
    return profile.quantile_table(_load(spark, sf_dir), MEASURES, [0.0, 0.05, 0.5, 0.95, 0.99, 1.0])


def histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of carat and price in 20 equal-width bins."""
    return profile.histogram(_load(spark, sf_dir), ["carat", "price"], 20)


def one_hot_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cut, colour and clarity replaced by one 0/1 flag per level, levels in sorted order."""
    df = _load(spark, sf_dir).select("stone_id", "cut", "color", "clarity")
    return encode.one_hot_encode(df, ["cut", "color", "clarity"])


# --- reference SQL (DuckDB, tables as views under their own names) ----------------

def _fences(c: str) -> str:
    return (f"(SELECT q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS up FROM "
            f"(SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM diamonds))")


REMOVE_OUTLIERS_SQL = f"""
SELECT d.* FROM diamonds d, {_fences('"table"')} f
WHERE NOT coalesce(d."table" < f.low OR d."table" > f.up, false)
"""

REMOVE_OUTLIERS_ANY_SQL = "SELECT d.* FROM diamonds d, " + ", ".join(
    f"{_fences(f'CAST(\"{c}\" AS DOUBLE)')} f{i}"
    for i, c in enumerate(MEASURES)) + " WHERE NOT (" + " OR ".join(
    f"coalesce(d.\"{c}\" < f{i}.low OR d.\"{c}\" > f{i}.up, false)" for i, c in enumerate(MEASURES)) + ")"

OUTLIERS_TO_MEAN_SQL = f"""
SELECT stone_id,
       CASE WHEN coalesce("table" < f.low OR "table" > f.up, false) THEN (SELECT avg("table") FROM diamonds)
            ELSE "table" END AS "table"
FROM diamonds, {_fences('"table"')} f
"""

LABEL_ENCODE_SQL = """
SELECT stone_id, cut, CAST(l.code AS INTEGER) AS cut_code
FROM diamonds LEFT JOIN (
  SELECT cut AS level, row_number() OVER (ORDER BY cut) - 1 AS code
  FROM (SELECT DISTINCT cut FROM diamonds WHERE cut IS NOT NULL)) l ON cut = l.level
"""

LABEL_DECODE_SQL = """
SELECT stone_id, CAST(l.code AS INTEGER) AS color_code, l.level AS color_decoded
FROM diamonds LEFT JOIN (
  SELECT color AS level, row_number() OVER (ORDER BY color) - 1 AS code
  FROM (SELECT DISTINCT color FROM diamonds WHERE color IS NOT NULL)) l ON color = l.level
"""

NORMALIZE_ROWS_SQL = """
SELECT stone_id,
       CASE WHEN s = 0 THEN x ELSE x / s END AS x_n,
       CASE WHEN s = 0 THEN y ELSE y / s END AS y_n,
       CASE WHEN s = 0 THEN z ELSE z / s END AS z_n
FROM (SELECT stone_id, x, y, z, sqrt(x * x + y * y + z * z) AS s FROM diamonds)
"""

QUANTILE_TABLE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST({q} AS DOUBLE) AS q, CAST(quantile_cont(\"{c}\", {q}) AS DOUBLE) AS value "
    f"FROM diamonds" for c in MEASURES for q in (0.0, 0.05, 0.5, 0.95, 0.99, 1.0))

HISTOGRAM_SQL = " UNION ALL ".join(f"""
SELECT * FROM (
  WITH m AS (SELECT CAST(min({c}) AS DOUBLE) AS lo, CAST(max({c}) AS DOUBLE) AS hi FROM diamonds),
  g AS (SELECT CAST(b AS INTEGER) AS bin,
               CASE WHEN m.lo = m.hi THEN m.lo ELSE m.lo + (b - 1) * ((m.hi - m.lo) / 20) END AS lo,
               CASE WHEN m.lo = m.hi THEN m.hi ELSE m.lo + b * ((m.hi - m.lo) / 20) END AS hi,
               m.lo = m.hi AS const, m.hi AS top
        FROM m, range(1, 21) t(b) WHERE m.lo < m.hi OR b = 1)
  SELECT '{c}' AS "column", g.bin, g.lo, g.hi,
         (SELECT count(*) FROM diamonds d
          WHERE CAST(d.{c} AS DOUBLE) >= g.lo
            AND (CAST(d.{c} AS DOUBLE) < g.hi OR g.const OR (g.bin = 20 AND CAST(d.{c} AS DOUBLE) <= g.top))) AS count
  FROM g)
""" for c in ("carat", "price"))

# Grade levels of the three text columns, each in sorted order.
GRADE_LEVELS = {
    "cut": ["Fair", "Good", "Ideal", "Premium", "Very Good"],
    "color": ["D", "E", "F", "G", "H", "I", "J"],
    "clarity": ["I1", "IF", "SI1", "SI2", "VS1", "VS2", "VVS1", "VVS2"],
}

ONE_HOT_ENCODE_SQL = "SELECT stone_id, " + ", ".join(
    f"CAST({c} IS NOT DISTINCT FROM '{v}' AS INTEGER) AS \"{c}_{v}\"" for c, vs in GRADE_LEVELS.items() for v in vs
) + " FROM diamonds"
