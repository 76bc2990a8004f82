"""The whole preparation of a wide table: values by hand, later rows, and columns that are empty or constant."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from prepwright.operators.features import FeatureTable
from prepwright.plans.applications import application_feature_table
from prepwright.report import last
from prepwright.sources.versioned import read_current


def _table(spark):
    rows = [(k, "yes" if k % 4 else "no", ["a", "A", "b"][k % 3] if k % 10 else None, f"level {k}", float(k) if k else None, 7.0, None)
            for k in range(200)]
    return spark.createDataFrame(rows, "id long, two string, three string, many string, x double, same double, none double")


def test_values_by_hand(spark):
    df = _table(spark)
    fitted = FeatureTable.from_json(FeatureTable.fit(df, ["id"]).to_json())
    assert [f.feature for f in fitted.features] == ["two", "three_a", "three_b", "x", "same", "none"]
    rows = {r["id"]: r for r in fitted.transform(df, ["id"]).collect()}
    assert len(rows) == 200
    assert [rows[1][c] for c in ("two", "three_a", "three_b", "same")] == [1, 0, 0, 0]
    assert [rows[10][c] for c in ("two", "three_a", "three_b")] == [1, 0, 0]  # no level, no flag
    x = next(f for f in fitted.features if f.feature == "x")
    filled = [100.0, *range(1, 200)]
    mean = sum(filled) / 200
    deviation = (sum((v - mean) ** 2 for v in filled) / 200) ** 0.5
    assert (x.mean, x.deviation) == (pytest.approx(mean), pytest.approx(deviation))
    assert rows[0]["x"] == pytest.approx((100 - mean) / deviation)
    assert rows[0]["none"] is None


def test_later_rows_get_the_same_columns(spark):
    df = _table(spark)
    fitted = FeatureTable.fit(df, ["id"])
    later = df.limit(3).withColumns({"two": F.lit("maybe"), "three": F.lit("c"), "x": F.lit(1e9)})
    got = fitted.transform(later, ["id"])
    assert got.columns == fitted.transform(df, ["id"]).columns
    row = got.first()
    assert (row["two"], row["three_a"], row["three_b"]) == (None, 0, 0)
    assert row["x"] < 10  # capped as fitted
    assert FeatureTable.fit(df.limit(0), ["id"]).transform(df.limit(0)).count() == 0


def test_many_levels_stay_few_columns(spark):
    df = spark.range(60_000).select(F.col("id").cast("string").alias("code"), F.when(F.col("id") < 30_000, "common").otherwise(
        F.col("id").cast("string")).alias("mixed"))
    fitted = FeatureTable.fit(df)
    assert [(f.feature, f.kind, f.mean) for f in fitted.features] == [("mixed", "binary", 0.5)]


def test_written_applications(spark, sf001):
    features = {r["feature"]: r for r in application_feature_table(spark, sf001).collect()}
    table = spark.read.parquet(last("application_feature_table")["table"])
    assert table.columns == ["app_id", "target", *features]
    found = table.agg(*[F.avg(F.col(f"`{c}`")).alias(c) for c in features]).first()
    for name, f in features.items():
        assert found[name] == pytest.approx(0 if f["kind"] == "numeric" else f["mean"], abs=1e-6)
    saved = read_current(spark, last("application_feature_table")["preparation"].rsplit("/", 1)[0]).first()["preparation"]
    assert [f.feature for f in FeatureTable.from_json(saved).features] == list(features)
