"""Iterative random-forest imputation of numeric columns (the MissForest scheme).

Gaps start at their column means.  Each round visits the incomplete columns
from fewest to most NULLs, fits a Spark ML random forest on the rows where the
column was observed (features: the current values of the other columns) and
replaces the originally NULL cells by the forest's prediction.  The round's
result is checkpointed to the reliable checkpoint folder, so a lost executor
recomputes at most one round and the lineage never grows with the rounds.

The normalised change between rounds, sum((new - old)^2) / sum(new^2) over
the imputed columns, usually falls and then turns up once the forests only
chase their own noise; the job stops at the first growth and keeps the round
before it, or after ``max_rounds`` rounds.  Forest predictions are averages of
observed values, so each imputed cell lies within its column's observed range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import col
from ..report import report
from ..session import cut_lineage


def _flag(c: str) -> str:
    return f"__was_null_{c}"


def _prev(c: str) -> str:
    return f"__prev_{c}"


def forest_impute(df: DataFrame, id_col: str, columns: Sequence[str], max_rounds: int = 10,
                  num_trees: int = 30, max_depth: int = 8, seed: int = 17,
                  job: str = "impute_forest") -> DataFrame:
    """Impute NULLs of ``columns`` by iterated random forests; returns ``id_col`` and ``columns``.

    Observed cells never change; a column with no observed value stays NULL
    and is not used as a feature.  Reports the rounds run and the change of
    each round.
    """
    columns = list(columns)
    base = df.select(col(id_col), *[col(c).cast("double").alias(c) for c in columns],
                     *[col(c).isNull().alias(_flag(c)) for c in columns])
    stats = base.agg(*[F.sum(F.col(_flag(c)).cast("long")).alias(f"n_{c}") for c in columns],
                     *[F.avg(c).alias(f"m_{c}") for c in columns]).first()
    means = {c: stats[f"m_{c}"] for c in columns}
    nulls = {c: stats[f"n_{c}"] or 0 for c in columns}
    usable = [c for c in columns if means[c] is not None]
    # Fewest NULLs first; the given column order breaks ties.
    visit = sorted((c for c in usable if nulls[c] > 0), key=lambda c: (nulls[c], columns.index(c)))
    current = cut_lineage(base.fillna({c: means[c] for c in usable}))
    changes: list[float] = []
    kept = current
    rounds = 0
    for rnd in range(1, max_rounds + 1):
        if not visit:
            break
        step = current.select("*", *[F.col(c).alias(_prev(c)) for c in visit])
        for target in visit:
            features = [c for c in usable if c != target]
            if not features:
                continue
            assembler = VectorAssembler(inputCols=features, outputCol="__features")
            train = assembler.transform(step.filter(~F.col(_flag(target))))
            forest = RandomForestRegressor(labelCol=target, featuresCol="__features", predictionCol="__pred",
                                           numTrees=num_trees, maxDepth=max_depth, seed=seed + rnd)
            model = forest.fit(train)
            scored = model.transform(assembler.transform(step))
            step = scored.withColumn(target, F.when(F.col(_flag(target)), F.col("__pred"))
                                     .otherwise(F.col(target))).drop("__features", "__pred")
        step = cut_lineage(step)
        agg = step.agg(
            F.sum(sum((F.col(c) - F.col(_prev(c))) ** 2 for c in visit)).alias("num"),
            F.sum(sum(F.col(c) ** 2 for c in visit)).alias("den"),
        ).first()
        change = float(agg["num"] or 0.0) / float(agg["den"]) if agg["den"] else 0.0
        changes.append(change)
        if len(changes) >= 2 and change > changes[-2]:
            break
        rounds = rnd
        kept = step.drop(*[_prev(c) for c in visit])
        current = kept
    report(job, rounds=len(changes), kept_round=rounds, changes=changes)
    return kept.select(id_col, *columns)
