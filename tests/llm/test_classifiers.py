"""Learned models: accuracy on documents they have not seen, and odd rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from prepwright.llm.language import language_of, language_report, learn_dictionaries, with_known_language
from prepwright.llm.quality import features_of, fit_additive_model, fit_quality, quality_report, quality_score
from prepwright.llm.toxicity import fit_ordinal, fit_severity, severity_of, toxicity_report, without_toxic

from .odd_rows import documents, odd


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_language(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = language_report(spark, folder).join(docs.select("doc_id", "lang", "text"), "doc_id").where("held_out AND lang IS NOT NULL")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95
    assert with_known_language(docs).count() > 0.9 * docs.count()


def test_language_of_odd_rows(spark):
    docs = documents(spark, odd())
    rows = docs.select("doc_id", language_of({}, spark, F.col("text")).alias("g")).collect()
    assert {r["g"]["lang"] for r in rows} == {"und"}
    assert learn_dictionaries(docs) == {}
    guess = language_of({"a": b"word one", "b": b"wort eins"}, spark, F.col("text"))
    found = {r["doc_id"]: r["g"]["lang"] for r in docs.select("doc_id", guess.alias("g")).collect()}
    assert [found[k] for k in (1, 2, 3, 4)] == ["und"] * 4 and found[5] == found[6] == "a"
    assert with_known_language(docs).columns == docs.columns


def test_quality(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = quality_report(spark, folder).join(labels, "doc_id").where("held_out AND quality IS NOT NULL").toPandas()
    assert (found["predicted"] == found["quality"]).mean() > max(found["quality"].mean(), 1 - found["quality"].mean()) + 0.03
    ranks = found["score"].rank().to_numpy()
    good = found["quality"].to_numpy() == 1
    area = (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert area > 0.9


def test_quality_of_odd_rows(spark):
    features = features_of(documents(spark, odd()))
    labels = spark.createDataFrame([(5, 1), (6, 0), (7, None), (None, 1)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        scores = [r[0] for r in features.select(quality_score(fit_quality(features, known), spark, F.col("features"))).collect()]
        assert len(scores) == len(odd()) and all(0 <= s <= 1 for s in scores)


def test_pairs_of_features_add_up():
    x = np.random.default_rng(0).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)  # neither feature tells anything by itself
    model = fit_additive_model(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) >= 0.5) == y[3000:]).mean() > 0.9


def test_toxicity(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    unseen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 0
    model = fit_severity(docs, labels.where(~unseen))
    found = (docs.join(labels.where(unseen & F.col("toxic").isNotNull()), "doc_id")
             .select(F.col("toxic").alias("marked"), severity_of(model, spark, F.col("text")).alias("f"))
             .select("marked", "f.*").toPandas())
    bad = found["marked"] == 1
    assert found.loc[bad, "severity"].mean() > found.loc[~bad, "severity"].mean() + 0.5
    assert found.loc[bad, "grade"].ne("none").mean() > 0.85 and found.loc[~bad, "grade"].eq("none").mean() > 0.99
    assert toxicity_report(spark, folder).count() == docs.count()


def test_one_abusive_word_is_toxic(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    unseen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 0
    model = fit_severity(docs, labels.where(~unseen))
    abuse = ["clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless"]
    words = F.array_intersect(F.split(F.lower("text"), "[^a-z]+"), F.array(*map(F.lit, abuse)))
    new = docs.join(labels.where(~unseen & F.col("toxic").isNotNull()), "doc_id", "left_anti")
    lone = new.where(F.size(words) == 1).select("text")
    # Made up for the test: texts marked as not toxic, with one abusive word put behind them.
    fine = docs.join(labels.where(unseen & (F.col("toxic") == 0)), "doc_id").select(F.concat("text", F.lit(" You idiot.")).alias("text"))
    for texts in (lone, fine):
        found = [r["f"]["toxic"] for r in texts.select(severity_of(model, spark, F.col("text")).alias("f")).collect()]
        assert len(found) > 10 and all(found)


def test_toxicity_of_odd_rows(spark):
    docs = documents(spark, odd())
    labels = spark.createDataFrame([(5, 1), (6, 0), (7, None), (None, 1)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        found = docs.select(severity_of(fit_severity(docs, known), spark, F.col("text")).alias("f")).select("f.*").collect()
        assert len(found) == len(odd()) and all(0 <= r["severity"] <= 2 for r in found)
    assert without_toxic(docs, labels).columns == docs.columns


def test_grades_share_weights():
    rng = np.random.default_rng(0)
    marks = rng.random((3000, 4)) < 0.3
    grades = np.minimum(marks[:, :3].sum(axis=1), 2)
    rows, columns = np.nonzero(marks)
    weights, thresholds = fit_ordinal(rows, columns, 4, grades)
    assert thresholds[0] < thresholds[1] and weights[:3].min() > 1 > abs(weights[3])
