"""Local Outlier Factor (Breunig et al., SIGMOD 2000) on a kNN edge table.

With ``N(p)`` the k nearest other rows (ties by smaller id)::

    kdist(o)   = distance from o to its k-th neighbour
    reach(p,o) = max(kdist(o), dist(p, o))
    lrd(p)     = 1 / (mean reach(p, o) over N(p) + 1e-10)
    score(p)   = -(mean lrd(o) over N(p)) / lrd(p)

Scores near -1 are normal; lower is more outlying.  After the neighbour join
everything is two equi-joins and two aggregations on the edge table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import col
from ..session import cut_lineage
from .neighbors import knn_join
from .quantiles import column_quantiles


def lof_from_edges(edges: DataFrame) -> DataFrame:
    """``(id, lof_score)`` from ``(qid, nid, dist)`` edges."""
    kdist = edges.groupBy(F.col("qid").alias("nid")).agg(F.max("dist").alias("_kdist"))
    reach = edges.join(kdist, "nid").withColumn("_reach", F.greatest("_kdist", "dist"))
    lrd = reach.groupBy("qid").agg((F.lit(1.0) / (F.avg("_reach") + F.lit(1e-10))).alias("_lrd"))
    lrd = cut_lineage(lrd)
    neigh = edges.join(lrd.select(F.col("qid").alias("nid"), F.col("_lrd").alias("_nlrd")), "nid")
    mean_n = neigh.groupBy("qid").agg(F.avg("_nlrd").alias("_mean"))
    return mean_n.join(lrd, "qid").select(F.col("qid").alias("id"),
                                          (-F.col("_mean") / F.col("_lrd")).alias("lof_score"))


def lof_scores(df: DataFrame, id_col: str, features: Sequence[str], k: int = 20, exact: bool = True) -> DataFrame:
    """Negative LOF of every row whose features are all present; ``k`` capped at n - 1."""
    complete = df.select(col(id_col).alias("id"), *[col(f).cast("double").alias(f) for f in features])
    complete = complete.na.drop("any", subset=list(features))
    n = complete.count()
    kk = min(k, max(n - 1, 0))
    if kk == 0:
        # Zero or one complete row: no neighbour, so no score.
        return complete.select(F.col("id").alias(id_col), F.lit(None).cast("double").alias("lof_score"))
    edges = knn_join(complete, complete, list(features), kk, exclude_self=True, exact=exact)
    # Stored once: averages may differ in the last digit between runs, and thresholds are compared for equality.
    return cut_lineage(lof_from_edges(edges)).withColumnRenamed("id", id_col)


def lof_labels(scores: DataFrame, contamination: float | None = 0.1, cut: float = -1.5) -> DataFrame:
    """-1 below the contamination quantile of the scores (or below ``cut``), else 1."""
    if contamination is not None:
        cut = column_quantiles(scores, ["lof_score"], [contamination])["lof_score"][0]
    return scores.withColumn("label", F.when(F.col("lof_score") < F.lit(cut), -1).otherwise(1))


def lof_threshold(scores: DataFrame, id_col: str, rank: int) -> tuple[float, object]:
    """Score at 0-based ``rank`` of the ascending order (ties by id), or the last one.

    ``orderBy(...).limit`` plans as a top-k per task, so only ``rank + 1``
    rows per partition reach the driver.  Returns ``(threshold, stone id)``,
    the id being the smallest with that score.
    """
    top = scores.orderBy("lof_score", id_col).limit(rank + 1).collect()
    if not top:
        return None, None
    t = top[-1]["lof_score"]
    first = min((r[id_col] for r in top if r["lof_score"] == t))
    return t, first


def lof_split(scores: DataFrame, id_col: str, rank: int) -> DataFrame:
    """Rows ``below`` (outliers), ``at`` or ``above`` (inliers) the rank threshold."""
    t, _ = lof_threshold(scores, id_col, rank)
    side = F.when(F.col("lof_score") < F.lit(t), "below").when(F.col("lof_score") == F.lit(t), "at") \
        .otherwise("above")
    return scores.select(id_col, "lof_score", F.lit(t).cast("double").alias("threshold"), side.alias("side"))


def lof_suppress(rows: DataFrame, scores: DataFrame, id_col: str, features: Sequence[str], rank: int) -> DataFrame:
    """Outliers (below the threshold) take every feature value of the threshold row.

    The threshold row's values become literals, so besides the id join with
    the scores the update is a single projection.
    """
    t, tid = lof_threshold(scores, id_col, rank)
    ref = rows.where(col(id_col) == F.lit(tid)).select(*features).first()
    scored = rows.join(scores, id_col)
    treated = F.col("lof_score") < F.lit(t)
    return scored.select(
        id_col, *[F.when(treated, F.lit(ref[f]).cast("double")).otherwise(col(f).cast("double")).alias(f)
                  for f in features], "lof_score", treated.alias("treated"))


def lowest_scores(scores: DataFrame, id_col: str, n: int) -> DataFrame:
    """The ``n`` lowest scores with their 0-based ``position``, ties by id, to see where the curve bends."""
    top = scores.orderBy("lof_score", id_col).limit(n)
    # The window runs over the n collected-size rows of the top-k only.
    place = F.row_number().over(Window.orderBy("lof_score", id_col)) - 1
    return top.select(place.alias("position"), id_col, "lof_score")
