"""A whole fitted preparation of a wide table for modelling: text to flags, numbers filled, capped and standardised.

Fitting reads the table a few times, whatever the number of columns, and keeps only levels and statistics.  Applying it
is one projection, so later rows get the same columns in the same order.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import col, numeric_columns, text_columns, to_long_format
from . import impute, outliers

RARE = "Rare"
RARE_SHARE = 0.01


@dataclass(frozen=True)
class Feature:
    """A feature and how it spreads over the fitted table; for numbers, before standardising."""

    feature: str
    source: str
    kind: str
    mean: float | None
    deviation: float | None


def _flag_spread(share: float) -> tuple[float, float]:
    return share, (share * (1 - share)) ** 0.5


@dataclass
class FeatureTable:
    """Fitted levels and statistics; ``features`` are the columns that ``transform`` makes, in order."""

    #: Sorted levels of each text column, rare ones grouped.
    levels: dict[str, list[str]]
    medians: dict[str, float | None]
    fences: dict[str, outliers.Fence]
    features: list[Feature]

    @staticmethod
    def fit(df: DataFrame, exclude: Sequence[str] = (), rare_share: float = RARE_SHARE) -> FeatureTable:
        """Fit on all columns but ``exclude``.

        Levels on less than ``rare_share`` of all rows become one, so at most 1 / rare_share + 1 levels of a column are
        kept, however many it has.  A column that then has two levels gives one 0/1 feature, in which NULL stays NULL;
        any other one gives a flag for each level but the first.
        """
        text, numbers = text_columns(df, exclude), numeric_columns(df, exclude)
        total = df.count()
        shares: dict[str, dict[str, float]] = {c: {} for c in text}
        if text and total:
            counts = to_long_format(df, text, "string").where("value IS NOT NULL").groupBy("column", "value").agg(F.count("*").alias("n"))
            level = F.when(F.col("n") >= rare_share * total, F.col("value")).otherwise(RARE)
            found = counts.groupBy("column", level.alias("level")).agg(F.sum("n").alias("n")).collect()
            for r in sorted(found, key=lambda r: r["level"]):
                shares[r["column"]][r["level"]] = r["n"] / total
        medians = impute.fit_medians(df, numbers)
        filled = impute.apply_fill(df.select(*[col(c) for c in numbers]), medians)
        fences = outliers.fit_fences(filled, numbers, 0.05, 0.95)
        spread = outliers.cap_outliers(filled, fences).agg(F.count("*"), *[
            F.struct(F.avg(col(c)).alias("mean"), F.stddev_pop(col(c)).alias("deviation")).alias(c) for c in numbers]).first()

        features = []
        for c in df.columns:
            if c in shares and len(shares[c]) == 2:
                features.append(Feature(c, c, "binary", *_flag_spread([*shares[c].values()][1] / sum(shares[c].values()))))
            elif c in shares:
                features += [Feature(f"{c}_{v}", c, "flag", *_flag_spread(share)) for v, share in [*shares[c].items()][1:]]
            elif c in medians:
                features.append(Feature(c, c, "numeric", *spread[c]))
        return FeatureTable({c: list(found) for c, found in shares.items()}, medians, fences, features)

    def _value(self, f: Feature) -> Column:
        """A feature over filled and capped rows.  Levels that are new count as rare ones, or set no flag without these."""
        if f.kind == "numeric":
            return (col(f.source) - F.lit(f.mean)) / F.lit(f.deviation or 1.0)
        levels = self.levels[f.source]
        level = F.when(col(f.source).isin(levels), col(f.source))
        if RARE in levels:
            level = level.when(col(f.source).isNotNull(), RARE)
        if f.kind == "binary":
            return (level == levels[1]).cast("int")
        return level.eqNullSafe(f.feature[len(f.source) + 1:]).cast("int")

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """The feature columns of every row, behind the columns to ``keep``.

        Names that differ only in case get a numbered ending, as Spark takes them for one.
        """
        rows = outliers.cap_outliers(impute.apply_fill(df, self.medians), self.fences)
        out, taken = [col(c) for c in keep], {c.lower() for c in keep}
        for f in self.features:
            name, k = f.feature, 2
            while name.lower() in taken:
                name, k = f"{f.feature}_{k}", k + 1
            taken.add(name.lower())
            out.append(self._value(f).alias(name))
        return rows.select(*out)

    def to_json(self) -> str:
        """Everything fitted, as text that ``from_json`` reads in another session."""
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> FeatureTable:
        saved = json.loads(text)
        return FeatureTable(saved["levels"], saved["medians"], {c: outliers.Fence(**f) for c, f in saved["fences"].items()},
                            [Feature(**f) for f in saved["features"]])
