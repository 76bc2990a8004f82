"""Collected survey answers as one clean table: one spelling per answer, ordered education, no avoidable gaps."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import as_double, to_long_format
from ..operators import impute, outliers
from ..session import cut_lineage, ship_package
from ..sources.tables import read_table
from .survey import CATEGORICAL, NUMERIC


def fold(text: str) -> str:
    """Text without case, accents, edge spaces and the dot of an i."""
    plain = "".join(c for c in unicodedata.normalize("NFD", text.strip()) if not unicodedata.combining(c))
    return plain.replace("ı", "i").lower()


@F.pandas_udf(T.StringType())
def _folded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield texts.map(fold, na_action="ignore")


def _trimmed(c: str) -> Column:
    """White space at both ends removed; blank text is missing."""
    return F.nullif(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""), F.lit(""))


def common_spellings(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column and trimmed value: its folded form and the commonest spelling of that form, ties by code-point order.

    Only the distinct values are folded, not every row.
    """
    values = to_long_format(df, columns, "string").where("value IS NOT NULL").groupBy("column", "value").count()
    values = cut_lineage(values.withColumn("form", _folded("value")))
    best = values.groupBy("column", "form").agg(F.min_by("value", F.struct(-F.col("count"), F.col("value"))).alias("spelling"))
    return values.join(best, ["column", "form"]).select("column", "value", "form", "spelling")


def survey_clean_answers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One clean row per respondent.

    Alike spellings become one, education takes its declared level and position, a missing department the one before
    it, missing ages and salaries the mean of their sex and department, and implausible ones are capped.
    """
    ship_package(spark)
    rows = read_table(spark, sf_dir, "respondents").select(
        "respondent_id", *[_trimmed(c).alias(c) for c in CATEGORICAL], *[as_double(c).alias(c) for c in NUMERIC])
    spellings = common_spellings(rows, CATEGORICAL)
    declared = read_table(spark, sf_dir, "level_orders").where("column_name = 'egitim'").select(
        _folded("level").alias("form"), "level", F.col("position").cast("int").alias("egitim_code"))
    declared = declared.groupBy("form").agg(F.min_by(F.struct("level", "egitim_code"), "egitim_code").alias("declared"))
    spellings = cut_lineage(spellings.join(declared.withColumn("column", F.lit("egitim")), ["column", "form"], "left"))

    def respell(df: DataFrame, c: str) -> DataFrame:
        known = spellings.where(F.col("column") == c).select(
            F.col("value").alias(c), F.coalesce("declared.level", "spelling").alias("_new"), F.col("declared.egitim_code").alias("_code"))
        df = df.join(known, c, "left").withColumn(c, F.col("_new"))
        return (df.withColumn("egitim_code", F.col("_code")) if c == "egitim" else df).drop("_new", "_code")

    rows = impute.fill_ordered(reduce(respell, CATEGORICAL, rows), "respondent_id", ["departman"])
    rows = impute.fill_group_mean(rows, "cinsiyet", ["yas"])
    rows = impute.fill_group_mean(rows, "departman", ["maas"])
    rows = cut_lineage(impute.fill_mean(rows, ["d1", "d2"]))
    capped = outliers.cap_outliers(rows, outliers.fit_fences(rows, ["yas", "maas"]))
    return capped.select("respondent_id", "cinsiyet", "arac_renk", "egitim", "egitim_code", "departman", *NUMERIC)


SURVEY_CLEAN_ANSWERS_SQL = r"""
WITH long AS (
  UNPIVOT (SELECT respondent_id, nullif(trim(cinsiyet), '') AS cinsiyet, nullif(trim(arac_renk), '') AS arac_renk,
                  nullif(trim(egitim), '') AS egitim, nullif(trim(departman), '') AS departman FROM respondents)
  ON cinsiyet, arac_renk, egitim, departman INTO NAME field VALUE v),
folded AS (SELECT *, lower(replace(strip_accents(v), 'ı', 'i')) AS form FROM long),
best AS (
  SELECT field, form, v AS spelling FROM folded GROUP BY field, form, v
  QUALIFY row_number() OVER (PARTITION BY field, form ORDER BY count(*) DESC, v) = 1),
levels AS (SELECT 'egitim' AS field, lower(replace(strip_accents(trim(level)), 'ı', 'i')) AS form, level, position FROM level_orders WHERE column_name = 'egitim'),
texts AS (
  SELECT respondent_id, max(CASE WHEN field = 'cinsiyet' THEN spelling END) AS cinsiyet, max(CASE WHEN field = 'arac_renk' THEN spelling END) AS arac_renk,
         max(CASE WHEN field = 'egitim' THEN coalesce(level, spelling) END) AS egitim, max(position) AS egitim_code,
         max(CASE WHEN field = 'departman' THEN spelling END) AS departman
  FROM folded JOIN best USING (field, form) LEFT JOIN levels USING (field, form) GROUP BY respondent_id),
carried AS (
  SELECT r.respondent_id, cinsiyet, arac_renk, egitim, egitim_code, yas, maas, d1, d2,
         last_value(t.departman IGNORE NULLS) OVER (ORDER BY r.respondent_id ROWS UNBOUNDED PRECEDING) AS departman
  FROM (SELECT respondent_id, yas, maas, d1, d2 FROM respondents) r LEFT JOIN texts t USING (respondent_id)),
filled AS (
  SELECT respondent_id, cinsiyet, arac_renk, egitim, egitim_code, departman,
         coalesce(yas, CASE WHEN cinsiyet IS NOT NULL THEN avg(yas) OVER (PARTITION BY cinsiyet) END) AS yas,
         coalesce(maas, CASE WHEN departman IS NOT NULL THEN avg(maas) OVER (PARTITION BY departman) END) AS maas,
         coalesce(d1, avg(d1) OVER ()) AS d1, coalesce(d2, avg(d2) OVER ()) AS d2
  FROM carried),
q AS (SELECT quantile_cont(yas, 0.25) AS y1, quantile_cont(yas, 0.75) AS y3, quantile_cont(maas, 0.25) AS m1, quantile_cont(maas, 0.75) AS m3 FROM filled)
SELECT respondent_id, cinsiyet, arac_renk, egitim, egitim_code, departman,
       CASE WHEN yas IS NOT NULL THEN least(greatest(yas, y1 - 1.5 * (y3 - y1)), y3 + 1.5 * (y3 - y1)) END AS yas,
       CASE WHEN maas IS NOT NULL THEN least(greatest(maas, m1 - 1.5 * (m3 - m1)), m3 + 1.5 * (m3 - m1)) END AS maas, d1, d2
FROM filled, q
"""
