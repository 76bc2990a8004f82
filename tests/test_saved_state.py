"""Saved tables follow their source, and keep what was delivered."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from prepwright.operators import encode, profile
from prepwright.plans import applications, churn, diabetes
from prepwright.report import last
from prepwright.session import table_path


def _write(folder, rows):
    rows.write.mode("overwrite").parquet(os.path.join(folder, "subscribers.parquet"))


def test_a_new_export_is_ingested_again(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="exports-")
    export = spark.read.parquet(os.path.join(sf0001, "subscribers.parquet"))
    _write(folder, export.limit(150))
    first = churn.binary_encode(spark, folder).count()
    _write(folder, export)
    assert churn.binary_encode(spark, folder).count() > first


def test_quarantine_keeps_the_delivered_text(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="exports-")
    export = spark.read.parquet(os.path.join(sf0001, "subscribers.parquet")).limit(50)
    # Made up: a gender that no rule can repair.
    _write(folder, export.withColumn("gender", F.lit(" unclear ")))
    churn.subscriber_export_ingest(spark, folder)
    root = table_path(spark, "subscribers_quarantine", folder)
    found = spark.read.parquet(root).drop("v")
    assert found.count() == 50 and found.where("gender = ' unclear ' AND reason LIKE '%gender%'").count() == 50
    assert last("subscriber_export_ingest")["invalid"] == 50


def test_location_does_not_depend_on_the_current_folder(spark, monkeypatch):
    before = table_path(spark, "t", "file:///data/in")
    monkeypatch.chdir("/")
    assert table_path(spark, "t", "file:///data/in") == before == table_path(spark, "t", "/data/in")


def test_empty_text_counts_as_a_value(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "t string")
    assert profile.approx_distinct_counts(df).first()["n_distinct_approx"] == 3


def test_narrowed_table_is_written_where_the_job_says(spark, sf0001):
    rows = applications.drop_columns_any_null(spark, sf0001).collect()
    written = spark.read.parquet(last("drop_columns_any_null")["table"])
    assert written.columns == [r["column"] for r in rows if not r["dropped"]]
    assert written.count() == spark.read.parquet(os.path.join(sf0001, "applications.parquet")).count()


def test_corrections_merged_twice_change_nothing(spark, sf0001):
    first, second = (churn.charge_correction_upsert(spark, sf0001) for _ in range(2))
    assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()


def test_importances_add_up_and_are_ranked(spark, sf0001):
    found = diabetes.feature_importance(spark, sf0001).toPandas().sort_values("rank")
    assert abs(found["importance"].sum() - 1) < 1e-9
    assert found["rank"].tolist() == list(range(1, len(found) + 1)) and found["importance"].is_monotonic_decreasing


def test_churn_preparation_encodes_long_level_lists(spark, sf0001):
    export = spark.read.parquet(os.path.join(sf0001, "subscribers.parquet"))
    kinds = F.concat(F.lit("kind "), (F.abs(F.xxhash64("customerID")) % 15).cast("string"))
    export = export.withColumn("PaymentMethod", kinds)
    columns = churn.ChurnPreparation.fit(export).transform(export).columns
    assert sum(c.startswith("PaymentMethod_kind") for c in columns) == 14


def test_codes_of_more_levels_than_a_literal_list_holds(spark):
    df = spark.range(12_000).select("id", F.format_string("%06d", "id").alias("t"))
    coded = encode.encode_text(df, encode.text_levels(df, ["t"]), ["t"])
    assert coded.where("t_code = id").count() == 12_000
