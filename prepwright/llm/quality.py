"""Score text quality with a generalised additive model with pairwise interactions.

Shallow trees, boosted feature by feature in turn, add up to one lookup table per feature; a few pairs of
features get a small grid each.  Scoring a text adds up one table entry per feature and pair.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepwright.llm.common import hashed_share, id_remainder, load, stored

#: Labelled rows that the driver reads for a fit, about.
TRAINING_ROWS = 40_000
BINS = 32
GRID = 8
PAIRS = 6
ROUNDS = 120
RATE = 0.15
FEATURES = [
    "log_bytes", "log_words", "word_length", "distinct_words", "repeated_neighbours", "top_word_share", "upper_case",
    "digits", "punctuation", "symbols", "bars", "line_length", "distinct_lines", "non_ascii", "byte_entropy", "symbol_words",
]

_CODES = np.arange(256)
_CLASSES = np.stack([
    (_CODES >= 65) & (_CODES <= 90), (_CODES >= 48) & (_CODES <= 57), np.isin(_CODES, list(b".,;:?'\"()-")),
    np.isin(_CODES, list(b"!#$%&*+/<=>@[\\]^_`{}~")), _CODES == ord("|"), _CODES >= 128,
]).astype(float)
_SYMBOL_WORD = re.compile(r"[!#$%&*@^~]{2}")


def text_features(text: str | None) -> list[float]:
    """The features of a whole text; null counts as empty, whose features are all zero."""
    if not text:
        return [0.0] * len(FEATURES)
    data = text.encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    upper, digits, marks, symbols, bars, wide = (_CLASSES @ counts / len(data)).tolist()
    share = counts[counts > 0] / len(data)
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    tally: dict[str, int] = {}
    for w in words:
        tally[w] = tally.get(w, 0) + 1
    same = sum(map(str.__eq__, words, words[1:]))
    return [
        float(np.log1p(len(data))), float(np.log1p(len(words))), len(text) / n, len(tally) / n, same / n,
        max(tally.values(), default=0) / n, upper, digits, marks, symbols, bars, float(np.log1p(len(text) / len(lines))),
        len(set(lines)) / len(lines), wide, float(-(share * np.log2(share)).sum()), len(_SYMBOL_WORD.findall(text)) / n,
    ]


def _best_cut(g: np.ndarray, h: np.ndarray) -> tuple[int, float]:
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    all_g, all_h = g.sum(), h.sum()
    gain = left_g**2 / (left_h + 1) + (all_g - left_g) ** 2 / (all_h - left_h + 1)
    return (int(gain.argmax()) + 1, float(gain.max() - all_g**2 / (all_h + 1))) if len(gain) else (len(g), 0.0)


def _shallow_tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Leaf values over the bins of a tree of depth two."""
    out = np.zeros(len(g))
    cut, _ = _best_cut(g, h)
    for a, b in ((0, cut), (cut, len(g))):
        inner = a + _best_cut(g[a:b], h[a:b])[0]
        for c, d in ((a, inner), (inner, b)):
            if d > c:
                out[c:d] = g[c:d].sum() / (h[c:d].sum() + 1)
    return out


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables per feature, and grids per pair of features."""

    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    coarse: list[np.ndarray] = field(default_factory=list)
    grids: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def margin(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for k, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[k], x[:, k], side="right")]
        for (i, j), grid in self.grids.items():
            total += grid[np.searchsorted(self.coarse[i], x[:, i], side="right"),
                          np.searchsorted(self.coarse[j], x[:, j], side="right")]
        return total

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -30, 30)))


def fit_additive_model(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Fit by cyclic boosting.  Without rows every score is one half; with one class only, near that class."""
    model = AdditiveModel()
    if not len(y):
        return model
    rate = (y.sum() + 0.5) / (len(y) + 1)
    model.base = float(np.log(rate / (1 - rate)))
    cuts = lambda k, n: np.unique(np.quantile(x[:, k], np.arange(1, n) / n))
    model.edges = [cuts(k, BINS) for k in range(x.shape[1])]
    model.coarse = [cuts(k, GRID) for k in range(x.shape[1])]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    bins = [np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(model.edges)]
    total = np.full(len(y), model.base)

    def slopes(code: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(code, y - p, n), np.bincount(code, p * (1 - p), n)

    for _ in range(ROUNDS):
        for k, code in enumerate(bins):
            step = RATE * _shallow_tree(*slopes(code, len(model.tables[k])))
            model.tables[k] += step
            total += step[code]

    rough = [np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(model.coarse)]
    shape = lambda i, j: (len(model.coarse[i]) + 1, len(model.coarse[j]) + 1)

    def quadrants(i: int, j: int) -> tuple[np.ndarray, np.ndarray, float]:
        """One cut per feature makes four leaves: the best cut of each feature by itself and within the other's halves."""
        code = rough[i] * shape(i, j)[1] + rough[j]
        g, h = (v.reshape(shape(i, j)) for v in slopes(code, int(np.prod(shape(i, j)))))
        row = _best_cut(g.sum(axis=1), h.sum(axis=1))[0]
        out, gain = np.zeros_like(g), 0.0
        for part in (slice(0, row), slice(row, None)):
            if g[part].size:
                cut = _best_cut(g[part].sum(axis=0), h[part].sum(axis=0))[0]
                for side in (slice(0, cut), slice(cut, None)):
                    gs, hs = g[part, side].sum(), h[part, side].sum()
                    out[part, side] = gs / (hs + 1)
                    gain += gs**2 / (hs + 1)
        return code, out, gain

    pairs = sorted(combinations(range(x.shape[1]), 2), key=lambda p: -quadrants(*p)[2])[:PAIRS]
    model.grids = {p: np.zeros(shape(*p)) for p in pairs}
    for _ in range(ROUNDS // 4):
        for p in pairs:
            code, step, _ = quadrants(*p)
            model.grids[p] += RATE * step
            total += RATE * step.ravel()[code]
    return model


def features_of(docs: DataFrame) -> DataFrame:
    """Features of each document (doc_id, text), computed once and stored."""

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts], dtype=object)

    return stored(docs.select("doc_id", features.asNondeterministic()("text").alias("features")), "quality-features")


def fit_quality(features: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Fit on a repeatable random sample of about TRAINING_ROWS labelled documents (labels: doc_id, quality 0 or 1).

    Rows without a label or an id are left out.
    """
    labels = labels.where("quality IN (0, 1)").select("doc_id", "quality")
    n = labels.count()
    rows = features.join(labels.where(hashed_share("doc_id", TRAINING_ROWS / max(1, n))), "doc_id").orderBy("doc_id")
    found = rows.select("features", "quality").toArrow()
    x = np.array(found["features"].combine_chunks().flatten()).reshape(-1, len(FEATURES))
    return fit_additive_model(x, found["quality"].to_numpy().astype(float))


def quality_score(model: AdditiveModel, spark: SparkSession, features: Column) -> Column:
    """Score from 0 to 1 of a features column; higher means label 1 is likelier."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series(shared.value.score(np.stack(rows.to_numpy())) if len(rows) else [], dtype=float)

    return score(features)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the documents is never learned from."""
    features = features_of(load(spark, folder, "documents"))
    held_out = id_remainder("doc_id", 3) == 1
    model = fit_quality(features, load(spark, folder, "labels").where(~held_out))
    scored = features.select("doc_id", held_out.alias("held_out"), quality_score(model, spark, F.col("features")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
