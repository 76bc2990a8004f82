"""Diabetes screening jobs over ``screenings``.

Zeros stand for "not measured" in several measures, so the recipe turns them
into gaps, fills with medians, caps at wide fences, derives bands and crosses,
encodes and standardises, then trains a random forest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import expressions as X
from ..functions.columns import as_double, col
from ..operators import encode, impute, missing, model, outliers, profile, scale
from ..report import report
from ..session import table_path
from ..sources import versioned
from ..sources.tables import read_table

ID = "screening_id"
TARGET = "Outcome"
MEASURES = ["Pregnancies", "Glucose", "BloodPressure", "SkinThickness", "Insulin", "BMI",
            "DiabetesPedigreeFunction", "Age"]

# Declared level orders of the banded columns (low to high).
BMI_LEVELS = ["Underweight", "Healthy", "Overweight", "Obese"]
GLUCOSE_LEVELS = ["Normal", "Prediabetes", "Diabetes"]


def _load(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "screenings")


def rows_with_nulls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Screening rows with at least one truly missing cell (zeros are values)."""
    return missing.rows_with_nulls(_load(spark, sf_dir))


def standard_scale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The eight measures standardised by mean and population deviation."""
    df = _load(spark, sf_dir)
    fitted = scale.fit_standard(df, MEASURES)
    return df.select(ID, *[fitted.expr(c).alias(c) for c in MEASURES])


def numeric_by_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean of every measure per outcome class."""
    return profile.numeric_by_target(_load(spark, sf_dir), TARGET, MEASURES)


class MeasureCleaner:
    """Fitted first stage: zeros to gaps, median fill, 5%/95% fences."""

    def __init__(self, zero_is_missing: list[str], medians: dict, fences: dict):
        self.zero_is_missing, self.medians, self.fences = zero_is_missing, medians, fences

    @staticmethod
    def fit(df: DataFrame) -> "MeasureCleaner":
        values = df.select(*[as_double(c).alias(c) for c in MEASURES])
        mins = values.agg(*[F.min(c).alias(c) for c in MEASURES]).first()
        zero = [c for c in MEASURES if c != "Pregnancies" and mins[c] == 0]
        blanked = values.withColumns({c: F.nullif(F.col(c), F.lit(0.0)) for c in zero})
        medians = impute.fit_medians(blanked, MEASURES)
        filled = impute.apply_fill(blanked, medians)
        fences = outliers.fit_fences(filled, MEASURES, 0.05, 0.95)
        return MeasureCleaner(zero, medians, fences)

    def transform(self, df: DataFrame) -> DataFrame:
        out = df.withColumns({c: as_double(c) for c in MEASURES})
        out = out.withColumns({c: F.nullif(F.col(c), F.lit(0.0)) for c in self.zero_is_missing})
        out = impute.apply_fill(out, self.medians)
        return outliers.cap_outliers(out, self.fences)


def diabetes_clean_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Zeros to gaps, median fill and 5%/95% capping of the eight measures."""
    df = _load(spark, sf_dir)
    cleaned = MeasureCleaner.fit(df).transform(df)
    return cleaned.select(ID, *MEASURES, TARGET)


def _age_band(age) -> object:
    return X.range_labels(age, [(21, 50, "mature", True, False), (50, None, "senior", True, False)])


def derived_features() -> dict:
    """Bands, crossed segments, insulin score and products over cleaned measures."""
    age, bmi, glucose = F.col("Age"), F.col("BMI"), F.col("Glucose")
    band = _age_band(age)
    bmi_band = X.range_labels(bmi, [(None, 18.5, "underweight", False, False), (18.5, 25, "healthy", True, False),
                                    (25, 30, "overweight", True, False), (30, None, "obese", True, False)])
    glucose_band = X.range_labels(glucose, [(None, 70, "low", False, False), (70, 100, "normal", True, False),
                                            (100, 125, "hidden", True, True), (125, None, "high", False, False)])
    return {
        "NEW_AGE_CAT": band,
        "NEW_BMI": X.fixed_bins(bmi, [0, 18.5, 24.9, 29.9, 100], BMI_LEVELS),
        "NEW_GLUCOSE": X.fixed_bins(glucose, [0, 140, 200, 300], GLUCOSE_LEVELS),
        "NEW_AGE_BMI_NOM": X.cross_segments(bmi_band, band),
        "NEW_AGE_GLUCOSE_NOM": X.cross_segments(glucose_band, band),
        "NEW_INSULIN_SCORE": X.in_range_label("Insulin", 16, 166, "Normal", "Abnormal"),
        "NEW_GLUCOSE*INSULIN": X.product_feature(glucose, F.col("Insulin")),
        "NEW_GLUCOSE*PREGNANCIES": X.product_feature(glucose, F.col("Pregnancies")),
    }


class DiabetesPreparation:
    """Whole fitted recipe; every statistic comes from the rows it is fitted on."""

    def __init__(self, cleaner, binary, one_hot, scaler, numeric):
        self.cleaner, self.binary, self.one_hot, self.scaler, self.numeric = cleaner, binary, one_hot, scaler, numeric

    @staticmethod
    def _derive(df: DataFrame, cleaner: MeasureCleaner) -> DataFrame:
        derived = cleaner.transform(df).withColumns(derived_features())
        return derived.toDF(*[c.upper() for c in derived.columns])

    @staticmethod
    def fit(df: DataFrame) -> "DiabetesPreparation":
        cleaner = MeasureCleaner.fit(df)
        derived = DiabetesPreparation._derive(df, cleaner)
        exclude = [ID.upper(), TARGET.upper()]
        roles = profile.column_roles(derived, 10, 20, exclude=exclude)
        text = {f.name for f in derived.schema.fields if isinstance(f.dataType, T.StringType)}
        cats = [c for c in roles["categorical"] if c in text]
        levels = encode.fit_levels(derived, cats)
        declared = {"NEW_BMI": BMI_LEVELS, "NEW_GLUCOSE": GLUCOSE_LEVELS}
        binary = {c: levels[c] for c in cats if len(levels[c]) == 2}
        one_hot = {c: declared.get(c, levels[c]) for c in cats if c not in binary}
        numeric = [c for c in roles["numeric"] + roles["categorical"] if c not in text]
        scaler = scale.fit_standard(derived, numeric)
        return DiabetesPreparation(cleaner, binary, one_hot, scaler, numeric)

    def transform(self, df: DataFrame) -> DataFrame:
        derived = self._derive(df, self.cleaner)
        coded = derived.withColumns({c: encode.label_code(c, lv) for c, lv in self.binary.items()})
        encoded = encode.one_hot_encode(coded, list(self.one_hot), drop_first=True, levels=self.one_hot)
        return encoded.withColumns({c: self.scaler.expr(c) for c in self.numeric})


def diabetes_feature_prep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole diabetes preparation over every screening row."""
    df = _load(spark, sf_dir)
    return DiabetesPreparation.fit(df).transform(df)


def _train_forest(spark: SparkSession, sf_dir: str):
    df = _load(spark, sf_dir).withColumn("_test", model.held_out(ID, 17, 0.30))
    train_raw, test_raw = df.where(~F.col("_test")), df.where(F.col("_test"))
    prep = DiabetesPreparation.fit(train_raw)
    train, test = prep.transform(train_raw), prep.transform(test_raw)
    features = [c for c in train.columns if c not in (ID.upper(), TARGET.upper(), "_TEST")]
    train = train.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features})
    test = test.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features})
    fitted = model.train_forest(train, features, TARGET.upper(), seed=46, num_trees=100)
    return fitted, features, test


def diabetes_forest_eval(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hash split, preparation fitted on training rows, random forest, held-out metrics.

    Writes held-out predictions per screening and saves the fitted model.
    """
    fitted, features, test = _train_forest(spark, sf_dir)
    pred = fitted.transform(model.assemble(test, features)).select(
        col(ID.upper()).alias(ID), col(TARGET.upper()).alias(TARGET), "prediction")
    root = table_path(spark, "diabetes_forest", sf_dir, "screenings")
    pred_path = versioned.write_version(pred, root + "/predictions")
    model_path = versioned.save_model(spark, fitted, root + "/models")
    versioned.write_version(spark.createDataFrame(list(enumerate(features)), "position int, feature string"),
                            root + "/features")
    report("diabetes_forest_eval", predictions=pred_path, model=model_path, features=len(features))
    return model.classification_metrics(spark.read.parquet(pred_path), TARGET, "prediction")


def feature_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prepared features ranked by the trained forest's impurity importance."""
    from pyspark.ml.classification import RandomForestClassificationModel
    root = table_path(spark, "diabetes_forest", sf_dir, "screenings")
    names = versioned.read_current(spark, root + "/features")
    model_path = versioned.current_model_path(spark, root + "/models")
    if names is None or model_path is None:
        diabetes_forest_eval(spark, sf_dir)
        names = versioned.read_current(spark, root + "/features")
        model_path = versioned.current_model_path(spark, root + "/models")
    fitted = RandomForestClassificationModel.load(model_path)
    features = [r["feature"] for r in sorted(names.collect(), key=lambda r: r["position"])]
    return model.importance_table(spark, fitted, features)


BMI_EDGES = [0, 18.5, 24.9, 29.9, 100]
GLUCOSE_EDGES = [0, 140, 200, 300]


def fixed_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw BMI and glucose in labelled right-closed bins; values outside every bin (0 included) give NULL."""
    df = _load(spark, sf_dir).select(ID, "BMI", "Glucose")
    return df.select(ID, "BMI", X.fixed_bins("BMI", BMI_EDGES, BMI_LEVELS).alias("bmi_bin"),
                     "Glucose", X.fixed_bins("Glucose", GLUCOSE_EDGES, GLUCOSE_LEVELS).alias("glucose_bin"))


# --- reference SQL (DuckDB, tables as views under their own names) ----------------

COLUMNS = [ID, *MEASURES, TARGET]

ROWS_WITH_NULLS_SQL = "SELECT * FROM screenings WHERE " + " OR ".join(f"{c} IS NULL" for c in COLUMNS)

STANDARD_SCALE_SQL = "SELECT screening_id, " + ", ".join(
    f"({c} - (SELECT avg({c}) FROM screenings)) / (SELECT CASE WHEN stddev_pop({c}) = 0 THEN 1 "
    f"ELSE stddev_pop({c}) END FROM screenings) AS {c}" for c in MEASURES) + " FROM screenings"

NUMERIC_BY_TARGET_SQL = " UNION ALL ".join(
    f"SELECT Outcome, '{c}' AS \"column\", avg({c}) AS mean FROM screenings GROUP BY Outcome" for c in MEASURES)

_BLANKED = ", ".join(
    (f"CAST({c} AS DOUBLE) AS {c}" if c == "Pregnancies" else
     f"CASE WHEN (SELECT min({c}) FROM screenings) = 0 AND {c} = 0 THEN NULL ELSE CAST({c} AS DOUBLE) END AS {c}")
    for c in MEASURES)
_FILLED = ", ".join(f"coalesce({c}, (SELECT quantile_cont({c}, 0.5) FROM blanked)) AS {c}" for c in MEASURES)
_FENCES = ", ".join(f"quantile_cont({c}, 0.05) AS {c}_q1, quantile_cont({c}, 0.95) AS {c}_q3" for c in MEASURES)


def _capped(c: str) -> str:
    low = f"({c}_q1 - 1.5 * ({c}_q3 - {c}_q1))"
    up = f"({c}_q3 + 1.5 * ({c}_q3 - {c}_q1))"
    return f"CASE WHEN {c} < {low} THEN {low} WHEN {c} > {up} THEN {up} ELSE {c} END AS {c}"


DIABETES_CLEAN_MEASURES_SQL = f"""
WITH blanked AS (SELECT screening_id, {_BLANKED}, Outcome FROM screenings),
filled AS (SELECT screening_id, {_FILLED}, Outcome FROM blanked),
fences AS (SELECT {_FENCES} FROM filled)
SELECT screening_id, {", ".join(_capped(c) for c in MEASURES)}, Outcome FROM filled, fences
"""


def _bins_sql(c: str, edges: list, labels: list) -> str:
    return "CASE " + " ".join(f"WHEN {c} > {edges[i]} AND {c} <= {edges[i + 1]} THEN '{labels[i]}'"
                              for i in range(len(labels))) + " END"


FIXED_BINS_SQL = (f"SELECT screening_id, BMI, {_bins_sql('BMI', BMI_EDGES, BMI_LEVELS)} AS bmi_bin, Glucose, "
                  f"{_bins_sql('Glucose', GLUCOSE_EDGES, GLUCOSE_LEVELS)} AS glucose_bin FROM screenings")
