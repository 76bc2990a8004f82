"""Hash splits, MLlib classifiers and their evaluation.

The split is a pure function of a seed and the row id, so it does not depend
on partitioning or reruns, and all rows of one id land on the same side.
Training is MLlib's distributed tree learning; evaluation is one aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import col


def held_out(id_col: Column | str, seed: int = 17, test_size: float = 0.30) -> Column:
    """True when the first 8 hex digits of ``md5('<seed>:<id>')`` / 2^32 fall under ``test_size``."""
    c = col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))
    frac = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(2.0 ** 32)
    return frac < F.lit(test_size)


def assemble(df: DataFrame, features: Sequence[str], output: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid="error").transform(df)


def train_forest(train: DataFrame, features: Sequence[str], label: str, seed: int = 46,
                 num_trees: int = 100, max_depth: int = 12):
    model = RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=num_trees,
                                   maxDepth=max_depth, seed=seed, maxBins=64)
    return model.fit(assemble(train, features))


def train_boosted(train: DataFrame, features: Sequence[str], label: str, seed: int = 12345,
                  max_iter: int = 100, max_depth: int = 4, step_size: float = 0.05,
                  min_rows_per_leaf: int = 20, subsample: float = 0.8):
    """Gradient-boosted trees, regularised by default.

    Many small steps, shallow trees, a minimum leaf size and row subsampling
    keep a boosted model from memorising small or noisy training sets.
    """
    model = GBTClassifier(featuresCol="features", labelCol=label, maxIter=max_iter, maxDepth=max_depth,
                          stepSize=step_size, minInstancesPerNode=min_rows_per_leaf,
                          subsamplingRate=subsample, seed=seed, maxBins=64)
    return model.fit(assemble(train, features))


def classification_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Accuracy, recall, precision, F1 and hard-label AUC, positive class 1, in one aggregate."""
    y = col(label).cast("int")
    p = col(prediction).cast("int")
    agg = pred.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count(F.when(y == 1, 1)).alias("n_test_positive"),
        F.count(F.when((y == 1) & (p == 1), 1)).alias("tp"),
        F.count(F.when((y == 0) & (p == 1), 1)).alias("fp"),
        F.count(F.when((y == 0) & (p == 0), 1)).alias("tn"),
        F.count(F.when((y == 1) & (p == 0), 1)).alias("fn"),
    )
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    recall = F.try_divide(tp, tp + fn)
    precision = F.try_divide(tp, tp + fp)
    specificity = F.try_divide(tn, tn + fp)
    return agg.select(
        F.col("n_test").cast("bigint"), F.col("n_test_positive").cast("bigint"),
        F.try_divide(tp + tn, F.col("n_test").cast("double")).alias("accuracy"),
        recall.alias("recall"), precision.alias("precision"),
        F.try_divide(2 * precision * recall, precision + recall).alias("f1"),
        ((recall + specificity) / 2).alias("auc"))


def importance_table(spark, model, features: Sequence[str]) -> DataFrame:
    """``(feature, importance, rank)`` from a fitted tree ensemble; rank 1 is the largest."""
    imp = model.featureImportances.toArray()
    rows = [(f, float(imp[i])) for i, f in enumerate(features)]
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(f, v, i + 1) for i, (f, v) in enumerate(ordered)],
                                 "feature string, importance double, rank int")
