"""Grade how severe a text's abuse is, by cumulative-link ordinal regression on its words.

All grades share one weight per word; only the thresholds between grades differ.  Labels tell toxic from not
toxic.  Toxic training texts are divided into mild and severe by how many different words that mark toxic texts
they use.  Most toxic texts hold several such words, which would share the weight between them.  So every word is also
a training text by itself, once for every toxic text that holds it: a mildly toxic one if the word is hardly ever in
other texts, else a harmless one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepwright.llm.common import hashed_share, load, stored
from prepwright.llm.language import _LETTERS

#: Labelled documents that a fit learns from, about.
TRAINING_ROWS = 20_000
#: Words with the clearest lean towards or away from toxic texts, at most; the features of the model.
VOCABULARY = 4096
#: A feature word occurs in at least so many toxic texts and leans by so many standard errors.
LEAST_TEXTS = 3
LEAST_LEAN = 4.5
#: A word by itself is a toxic training text if at least this share of the texts with it is toxic.  One text and this part of all toxic texts
#: count as further texts with the word that are not: copies of a few toxic texts make many a harmless word look toxic.
LEAST_SHARE = 0.8
DOUBT = 0.01
GRADES = ["none", "mild", "severe"]


def letters_only(text: str | None) -> list[bytes]:
    """Lower-case words of a text without digits and punctuation."""
    return text.lower().encode("utf-8", "surrogatepass").translate(_LETTERS).split() if text else []


@dataclass
class SeverityModel:
    """A weight per word and the thresholds between neighbouring grades."""

    weights: dict[bytes, float]
    thresholds: np.ndarray

    def __post_init__(self) -> None:
        self.words = frozenset(self.weights)

    def above(self, text: str | None) -> np.ndarray:
        """Probability that the text's grade is above 0, above 1 and so on."""
        total = sum(self.weights[w] for w in sorted(self.words.intersection(letters_only(text))))
        return 1 / (1 + np.exp(np.clip(self.thresholds - total, -30, 30)))


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, width: int, grades: np.ndarray, steps: int = 400,
                penalty: float = 2e-5) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds of P(grade > k) = sigmoid(x w - threshold_k), by gradient steps.

    ``rows`` and ``columns`` place the ones of the sparse 0/1 feature matrix.
    """
    levels = int(grades.max(initial=0)) if len(grades) else 0
    levels = max(levels, len(GRADES) - 1)
    target = grades[:, None] > np.arange(levels)
    share = (target.sum(axis=0) + 0.5) / (len(grades) + 1)
    start = np.maximum.accumulate(np.log((1 - share) / share))
    params = np.concatenate([np.zeros(width), start[:1], np.log(np.maximum(np.diff(start), 0.05))])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        gaps = np.exp(params[width + 1:])
        thresholds = params[width] + np.append(0, np.cumsum(gaps))
        total = np.bincount(rows, params[columns], len(grades))
        # Each grade's likelihood is the difference of two neighbouring cumulative probabilities.
        above = 1 / (1 + np.exp(np.clip(thresholds - total[:, None], -30, 30)))
        edge = np.concatenate([np.ones((len(grades), 1)), above, np.zeros((len(grades), 1))], axis=1)
        at = np.arange(len(grades))
        slope = edge * (1 - edge)
        likelihood = np.maximum(edge[at, grades] - edge[at, grades + 1], 1e-9)
        upper, lower = slope[at, grades] / likelihood, slope[at, grades + 1] / likelihood
        by_total = (lower - upper) / len(grades)
        by_threshold = np.zeros(levels + 2)
        np.add.at(by_threshold, grades, upper / len(grades))
        np.add.at(by_threshold, grades + 1, -lower / len(grades))
        by_threshold = by_threshold[1:-1]
        tail = np.cumsum(by_threshold[::-1])[::-1]
        slopes = np.concatenate([np.bincount(columns, by_total[rows], width) + penalty * params[:width],
                                 tail[:1], tail[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * slopes, 0.999 * square + 0.001 * slopes**2
        params = params - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return params[:width], params[width] + np.append(0, np.cumsum(np.exp(params[width + 1:])))


def fit_severity(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """Fit on a repeatable random sample of about TRAINING_ROWS labelled documents (labels: doc_id, toxic 0 or 1).

    Unless there are labels of both kinds, every text gets the overall share; without any label, none is toxic.
    """
    labels = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic")
    n = labels.count()
    sample = labels.where(hashed_share("doc_id", TRAINING_ROWS / max(1, n)))

    @F.pandas_udf("array<binary>")
    def distinct_words(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(set(letters_only(t))) for t in texts], dtype=object)

    rows = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
                  .select("doc_id", "toxic", "text", distinct_words.asNondeterministic()("text").alias("words")), "toxicity-sample")
    sizes = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    bad, fine = sizes.get(1, 0), sizes.get(0, 0)
    if not bad or not fine:
        share = (bad + 0.5) / (bad + fine + 2)
        return SeverityModel({}, np.log((1 - share) / share) + np.arange(len(GRADES) - 1.0))
    tally = rows.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("fine"))
    share = (F.col("bad") + F.col("fine") + 1) / (bad + fine + 2)
    lean = (F.col("bad") / bad - F.col("fine") / fine) / F.sqrt(share * (1 - share) * (1 / bad + 1 / fine))
    found = (tally.where(F.col("bad") >= LEAST_TEXTS).withColumn("lean", lean).where(F.abs("lean") >= LEAST_LEAN)
             .orderBy(F.desc(F.abs("lean")), "word").limit(VOCABULARY).collect())
    vocabulary = {bytes(r["word"]): k for k, r in enumerate(found)}
    marks = frozenset(bytes(r["word"]) for r in found if r["bad"] * fine > 4 * r["fine"] * bad)

    @F.pandas_udf("columns array<int>, marks int")
    def design(texts: pd.Series) -> pd.DataFrame:
        out = []
        for t in texts:
            words = vocabulary.keys() & set(letters_only(t))
            out.append((sorted(vocabulary[w] for w in words), len(words & marks)))
        return pd.DataFrame(out, columns=["columns", "marks"])

    table = (rows.select("doc_id", "toxic", design.asNondeterministic()("text").alias("x"))
             .select("doc_id", "toxic", "x.*").toPandas().sort_values("doc_id"))
    toxic = table["toxic"].to_numpy().astype(int)
    used = table["marks"].to_numpy()
    grades = toxic + ((toxic == 1) & (used > np.median(used[toxic == 1])))
    counts = table["columns"].map(len).to_numpy()
    columns = np.concatenate([np.asarray(c, dtype=int) for c in table["columns"]])
    times = np.array([r["bad"] for r in found], dtype=int)
    marking = np.array([r["bad"] >= LEAST_SHARE * (r["bad"] + r["fine"] + 1 + DOUBT * bad) for r in found], dtype=int)
    alone = np.repeat(np.arange(len(found)), times)
    rows_of = np.concatenate([np.repeat(np.arange(len(table)), counts), len(table) + np.arange(len(alone))])
    weights, thresholds = fit_ordinal(rows_of, np.concatenate([columns, alone]), len(vocabulary),
                                      np.concatenate([grades, marking[alone]]))
    return SeverityModel(dict(zip(vocabulary, weights.tolist())), thresholds)


def severity_of(model: SeverityModel, spark: SparkSession, text: Column) -> Column:
    """A struct column: severity (the expected grade, 0 to 2), grade (the likeliest) and toxic (likelier than not).

    Null and empty texts count as texts without any known word.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("severity double, grade string, toxic boolean")
    def grade(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            above = np.stack([shared.value.above(t) for t in texts]) if len(texts) else np.empty((0, len(GRADES) - 1))
            each = -np.diff(above, axis=1, prepend=1, append=0)
            yield pd.DataFrame({"severity": above.sum(axis=1), "grade": np.array(GRADES)[each.argmax(axis=1)],
                                "toxic": above[:, 0] >= 0.5})

    return grade.asNondeterministic()(text)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that are not toxic, with their columns unchanged."""
    found = severity_of(fit_severity(docs, labels), docs.sparkSession, F.col("text"))
    rows = docs.select(F.struct("*").alias("row"), found.alias("found"))
    return rows.where("NOT found.toxic").select("row.*")


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document, its likeliest grade and whether it counts as toxic."""
    docs = load(spark, folder, "documents")
    model = fit_severity(docs, load(spark, folder, "labels"))
    return docs.select("doc_id", severity_of(model, spark, F.col("text")).alias("found")).select("doc_id", "found.*")
