"""KNN imputation with NaN-aware Euclidean distance (Troyanskaya et al., 2001).

Between two rows over ``d`` features with ``m`` present in both, the distance
is ``sqrt(d / m * sum of squared differences)`` over those ``m``.  Donors for a
missing cell are rows where that column is present; imputed values never act
as donors.

The neighbour join (``neighbors.knn_join``) compares rows with any mix of gaps, so one search serves all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import col
from ..session import cut_lineage
from .neighbors import knn_join

def donor_edges(df: DataFrame, id_col: str, features: Sequence[str], target: str, k: int) -> DataFrame:
    """``(qid, nid, dist, value)``: the ``k`` nearest donors of each row missing ``target``."""
    others = [f for f in features if f != target]
    queries, donors = df.where(col(target).isNull()), df.where(col(target).isNotNull())
    edges = knn_join(queries, donors, others, k, query_id=id_col, cand_id=id_col, width=len(features))
    values = donors.select(col(id_col).alias("nid"), col(target).cast("double").alias("value"))
    return cut_lineage(edges.join(values, "nid"))


def knn_impute(df: DataFrame, id_col: str, features: Sequence[str], targets: Sequence[str], k: int,
               weighted: bool = False, min_distance: float = 1e-6) -> DataFrame:
    """Fill each target's NULLs from its ``k`` nearest donors.

    Plain mean of the donor values, or with ``weighted`` the inverse-distance
    mean ``sum(w v) / sum(w)`` with ``w = 1 / max(distance, min_distance)``.
    Without any donor the column mean is used.  Present values are unchanged.
    """
    out = df
    means = df.agg(*[F.avg(col(t).cast("double")).alias(f"_m{i}") for i, t in enumerate(targets)]).first()
    for i, t in enumerate(targets):
        edges = donor_edges(df, id_col, features, t, k)
        if weighted:
            w = F.lit(1.0) / F.greatest(F.col("dist"), F.lit(min_distance))
            agg = edges.groupBy("qid").agg((F.sum(w * F.col("value")) / F.sum(w)).alias("_imp"))
        else:
            agg = edges.groupBy("qid").agg(F.avg("value").alias("_imp"))
        mean = means[f"_m{i}"]
        out = out.join(agg.withColumnRenamed("qid", "_qid"), col(id_col) == F.col("_qid"), "left") \
            .withColumn(t, F.coalesce(col(t).cast("double"), F.col("_imp"), F.lit(mean).cast("double"))) \
            .drop("_qid", "_imp")
    return out
