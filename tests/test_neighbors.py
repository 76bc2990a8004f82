"""The exact neighbour join equals brute force, also with missing values, and its work grows with the table."""

from __future__ import annotations

import numpy as np
import pandas as pd

from prepwright.operators.neighbors import knn_join
from prepwright.report import last


def _points(seed: int) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    dense = rng.normal(0, 1, size=(600, 3))
    far = rng.normal(0, 1, size=(12, 3)) * 40            # sparse points far from the rest
    copies = np.repeat(dense[:3], 30, axis=0)            # odd rows: one location many times
    xyz = np.vstack([dense, far, copies])
    return pd.DataFrame({"id": np.arange(len(xyz), dtype=np.int64), "a": xyz[:, 0], "b": xyz[:, 1], "c": xyz[:, 2]})


def _brute_force_knn(pdf: pd.DataFrame, features: list[str], k: int) -> pd.DataFrame:
    """The k nearest other rows of every row, by comparing all pairs over the features both have."""
    points, ids, rows = pdf[features].to_numpy(), pdf["id"].to_numpy(), []
    for own, point in zip(ids, points):
        diff = points - point
        common = (~np.isnan(diff)).sum(axis=1)
        dist = np.where(common > 0, np.sqrt(len(features) / np.maximum(common, 1) * np.nansum(diff ** 2, axis=1)), np.inf)
        order = [i for i in np.lexsort((ids, dist)) if ids[i] != own and dist[i] < np.inf][:k]
        rows += [(own, ids[i], dist[i]) for i in order]
    return pd.DataFrame(rows, columns=["qid", "nid", "dist"])


def _assert_same(got: pd.DataFrame, want: pd.DataFrame) -> None:
    got, want = (x.sort_values(["qid", "dist", "nid"]).reset_index(drop=True) for x in (got, want))
    assert len(got) == len(want)
    assert (got["qid"].to_numpy() == want["qid"].to_numpy()).all()
    np.testing.assert_allclose(got["dist"].to_numpy(), want["dist"].to_numpy(), rtol=1e-12)
    # Ties (the repeated location) break by the smaller neighbour id on both sides.
    assert (got["nid"].to_numpy() == want["nid"].to_numpy()).all()


def test_knn_join_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr("prepwright.operators.neighbors.QUERIES_TO_TASK", 10)
    pdf = _points(5)
    df = spark.createDataFrame(pdf)
    got = knn_join(df, df, ["a", "b", "c"], 5, exclude_self=True, cell_rows=32).toPandas()
    assert last("knn_join")["cells"] > 15
    assert len(got) == 5 * len(pdf)
    _assert_same(got, _brute_force_knn(pdf, ["a", "b", "c"], 5))


def test_many_missing_value_patterns(spark):
    """Eight features with over 200 mixes of gaps, among them rows without any value."""
    rng = np.random.default_rng(8)
    values = rng.normal(size=(1500, 8)).round(3)
    values[rng.random(values.shape) < 0.5] = np.nan
    values[:3] = np.nan
    assert len(np.unique(np.isnan(values), axis=0)) > 200
    names = list("abcdefgh")
    pdf = pd.DataFrame(values, columns=names).assign(id=np.arange(len(values)))
    df = spark.createDataFrame(pdf)
    got = knn_join(df, df, names, 4, exclude_self=True, cell_rows=64).toPandas()
    _assert_same(got, _brute_force_knn(pdf, names, 4))


def test_candidates_per_query_stay_flat(spark):
    rng = np.random.default_rng(1)
    compared = []
    for n in (2000, 16000):
        df = spark.createDataFrame(pd.DataFrame(rng.normal(size=(n, 2)), columns=["a", "b"]).assign(id=np.arange(n)))
        knn_join(df, df, ["a", "b"], 3, exclude_self=True, cell_rows=50)
        compared.append(last("knn_join")["compared"] / n)
    assert compared[1] < 1.3 * compared[0]


def test_no_candidates(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None)], "id long, a double")
    assert knn_join(df, df.limit(0), ["a"], 3).isEmpty()
    assert knn_join(df.limit(0), df, ["a"], 3).isEmpty()
    assert knn_join(df, df, ["a"], 3, exclude_self=True).isEmpty()


def test_pairs_of_neighbours_are_stored_as_lists(spark, monkeypatch):
    """What is written between steps grows with the rows, not with rows times neighbours."""
    from prepwright.operators import lof, neighbors

    counts, cut = [], neighbors.cut_lineage

    def counted(df):
        out = cut(df)
        counts.append(out.count())
        return out

    monkeypatch.setattr(neighbors, "cut_lineage", counted)
    monkeypatch.setattr(lof, "cut_lineage", counted)
    df = spark.range(3000).selectExpr("id", "rand(1) AS a", "rand(2) AS b")
    assert lof.lof_scores(df, "id", ["a", "b"], 20).where("lof_score < 0").count() == 3000
    assert max(counts) < 10 * 3000
