"""Telecom churn jobs over ``subscribers`` and ``charge_corrections``.

Ingest validates and de-duplicates the raw export into a clean, versioned
subscriber table; corrections are merged field by field; the preparation
recipe (clean charges, derived features, encoding) feeds a boosted-tree model.
"""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import expressions as X
from ..functions.columns import as_double, col
from ..operators import encode, impute, missing, model, outliers, profile
from ..report import report
from ..session import table_path
from ..sources import versioned
from ..sources.tables import read_csv, read_table

ID = "customerID"
YES_NO = ["Partner", "Dependents", "PhoneService", "PaperlessBilling", "Churn"]
SERVICES = ["PhoneService", "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection",
            "TechSupport", "StreamingTV", "StreamingMovies"]
AMOUNTS = ["tenure", "MonthlyCharges", "TotalCharges"]

SUBSCRIBER_SCHEMA = T.StructType([
    T.StructField("customerID", T.StringType()), T.StructField("gender", T.StringType()),
    T.StructField("SeniorCitizen", T.LongType()), T.StructField("Partner", T.StringType()),
    T.StructField("Dependents", T.StringType()), T.StructField("tenure", T.LongType()),
    T.StructField("PhoneService", T.StringType()), T.StructField("MultipleLines", T.StringType()),
    T.StructField("InternetService", T.StringType()), T.StructField("OnlineSecurity", T.StringType()),
    T.StructField("OnlineBackup", T.StringType()), T.StructField("DeviceProtection", T.StringType()),
    T.StructField("TechSupport", T.StringType()), T.StructField("StreamingTV", T.StringType()),
    T.StructField("StreamingMovies", T.StringType()), T.StructField("Contract", T.StringType()),
    T.StructField("PaperlessBilling", T.StringType()), T.StructField("PaymentMethod", T.StringType()),
    T.StructField("MonthlyCharges", T.DoubleType()), T.StructField("TotalCharges", T.StringType()),
    T.StructField("Churn", T.StringType()), T.StructField("exported_at", T.TimestampNTZType()),
])

CORRECTION_SCHEMA = T.StructType([
    T.StructField("correction_id", T.LongType()), T.StructField("customerID", T.StringType()),
    T.StructField("corrected_at", T.TimestampNTZType()), T.StructField("MonthlyCharges", T.DoubleType()),
    T.StructField("TotalCharges", T.StringType()), T.StructField("Contract", T.StringType()),
    T.StructField("reason", T.StringType()),
])

COLUMNS = [f.name for f in SUBSCRIBER_SCHEMA.fields]

# Canonical spelling of the contract types, keyed by their case-folded form.
CONTRACTS = {"month-to-month": "Month-to-month", "one year": "One year", "two year": "Two year"}


def _raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "subscribers")


# --- ingest ------------------------------------------------------------------------

def _canonical_yes_no(c: str):
    t = F.lower(F.trim(col(c)))
    return F.when(t == "yes", "Yes").when(t == "no", "No")


def repair_export(df: DataFrame) -> DataFrame:
    """Trim text, fold yes/no and gender spellings, make TotalCharges numeric, add ``reason``."""
    text = [f.name for f in SUBSCRIBER_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
    fixed = {c: F.trim(col(c)) for c in text if c != "TotalCharges"}
    for c in YES_NO:
        fixed[c] = _canonical_yes_no(c)
    g = F.lower(F.trim(col("gender")))
    fixed["gender"] = F.when(g == "male", "Male").when(g == "female", "Female")
    fixed["TotalCharges"] = X.plain_number("TotalCharges")
    out = df.withColumns(fixed)
    reasons = F.concat_ws(";",
        F.when(col("tenure").isNull() | (col("tenure") < 0) | (col("tenure") > 72), F.lit("tenure")),
        F.when(col("MonthlyCharges").isNull() | (col("MonthlyCharges") < 0), F.lit("MonthlyCharges")),
        F.when(F.col("gender").isNull(), F.lit("gender")),
        *[F.when(F.col(c).isNull(), F.lit(c)) for c in YES_NO])
    return out.withColumn("reason", F.when(reasons != "", reasons))


def latest_per_customer(valid: DataFrame) -> DataFrame:
    """Each customer's row with the latest export (ties: larger tenure, then larger charges).

    A ``max`` over a struct ordered by the tie-break keys aggregates map-side,
    so a customer exported thousands of times costs no more than one row per
    task in the shuffle.
    """
    cols = [f.name for f in SUBSCRIBER_SCHEMA.fields]
    order = ["exported_at", "tenure", "MonthlyCharges"]
    rest = [c for c in cols if c not in order and c != ID]
    best = valid.groupBy(ID).agg(F.max(F.struct(*[col(c) for c in order + rest])).alias("_best"))
    return best.select(ID, *[F.col(f"_best.{c}").alias(c) for c in cols if c != ID]).select(*cols)


def subscriber_export_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate and repair the raw export; keep each customer's latest valid row.

    Writes the clean table as the next version of the subscriber table and the
    invalid rows, exactly as delivered and with their reasons, to a quarantine table.
    """
    raw = spark.read.schema(SUBSCRIBER_SCHEMA).parquet(f"{sf_dir.rstrip('/')}/subscribers.parquet")
    repaired = repair_export(raw.withColumn("delivered", F.struct("*")))
    valid = repaired.where(F.col("reason").isNull()).drop("reason", "delivered")
    clean = latest_per_customer(valid)
    root = table_path(spark, "subscribers_clean", sf_dir, "subscribers")
    path = versioned.write_version(clean, root)
    quarantine = repaired.where(F.col("reason").isNotNull()).select("delivered.*", "reason")
    q_path = versioned.write_version(quarantine, table_path(spark, "subscribers_quarantine", sf_dir))
    # Row counts of Parquet data come from file footers, without another pass over the columns.
    stats = {"read": raw.count(), "invalid": spark.read.parquet(q_path).count()}
    written = spark.read.parquet(path)
    kept = written.count()
    report("subscriber_export_ingest", read=stats["read"], invalid=stats["invalid"],
           collapsed=stats["read"] - stats["invalid"] - kept, written=kept, table=path)
    return written


def clean_subscribers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current clean subscriber table, ingesting the export first if it is new or has changed."""
    current = versioned.read_current(spark, table_path(spark, "subscribers_clean", sf_dir, "subscribers"))
    if current is None:
        current = subscriber_export_ingest(spark, sf_dir)
    return current


def read_export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The raw subscriber export from CSV files, typed by the declared export schema.

    Header row, quoted fields, timestamps with microseconds; text cells whose
    trimmed value is a missing-value token (empty, ``N/A``, ``NULL``, ...)
    become NULL, other text is kept exactly.
    """
    return read_csv(spark, folder, SUBSCRIBER_SCHEMA,
                    options={"timestampNTZFormat": CSV_TIMESTAMP_FORMAT})


# Timestamp layout of the CSV export (microsecond precision, no zone).
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


# --- corrections ---------------------------------------------------------------------

def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Per customer: the winning usable value of each field and the number of corrections."""
    dedup = corrections.distinct()
    order = F.struct(F.col("corrected_at"), F.col("correction_id"))
    contract = F.lower(F.trim(F.col("Contract")))
    contract_value = F.create_map(*[x for k, v in CONTRACTS.items() for x in (F.lit(k), F.lit(v))])[contract]
    total = X.plain_number("TotalCharges")
    monthly_ok = F.col("MonthlyCharges").isNotNull() & (F.col("MonthlyCharges") >= 0)
    return dedup.groupBy(ID).agg(
        F.max_by(F.col("MonthlyCharges"), F.when(monthly_ok, order)).alias("_mc"),
        F.max_by(total, F.when(total.isNotNull(), order)).alias("_tc"),
        F.max_by(contract_value, F.when(contract_value.isNotNull(), order)).alias("_ct"),
        F.count_distinct("correction_id").alias("corrections"),
    )


def charge_correction_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge each field's latest usable correction into the clean subscriber table.

    Writes the merged table as the next version of the corrected subscribers.  The merge always starts from the
    ingested table, so the same corrections yield the same result, and a withdrawn one brings the old value back.
    """
    base = clean_subscribers(spark, sf_dir)
    corrections = spark.read.schema(CORRECTION_SCHEMA).parquet(f"{sf_dir.rstrip('/')}/charge_corrections.parquet")
    winners = latest_corrections(corrections)
    orphans = corrections.select(ID, "correction_id").join(base.select(ID), ID, "left_anti").agg(
        F.count_distinct("correction_id").alias("corrections"), F.count_distinct(ID).alias("customers")).first()
    merged = base.join(winners, ID, "left").withColumns({
        "MonthlyCharges": F.coalesce(F.col("_mc"), F.col("MonthlyCharges")),
        "TotalCharges": F.coalesce(F.col("_tc"), F.col("TotalCharges")),
        "Contract": F.coalesce(F.col("_ct"), F.col("Contract")),
        "corrections": F.coalesce(F.col("corrections"), F.lit(0)).cast("bigint"),
    }).select(*[f.name for f in SUBSCRIBER_SCHEMA.fields], "corrections")
    path = versioned.write_version(merged, table_path(spark, "subscribers_corrected", sf_dir))
    report("charge_correction_upsert", unknown_customer_corrections=orphans["corrections"],
           unknown_customers=orphans["customers"], table=path)
    return spark.read.parquet(path)


# --- reports -----------------------------------------------------------------------------

def missing_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Columns of the raw export with NULLs, most missing first."""
    return missing.missing_table(_raw(spark, sf_dir))


def distinct_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact distinct non-NULL values per column of the raw export."""
    return profile.distinct_counts(_raw(spark, sf_dir)).drop("_pos")


def encoding_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw export columns to label-encode (2 text values) or one-hot (3..10 values)."""
    return profile.encoding_candidates(_raw(spark, sf_dir), exclude=["Churn", ID])


def _categorical(df: DataFrame, exclude: list[str]) -> list[str]:
    roles = profile.column_roles(df, 10, 20, exclude=exclude)
    return roles["categorical"]


def category_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and percent of all rows per level of every categorical column."""
    df = _raw(spark, sf_dir)
    return profile.category_summary(df, _categorical(df, []))


def target_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Churn rate, count and percent per level of every categorical column."""
    df = _raw(spark, sf_dir)
    return profile.target_by_category(df, X.equals_flag("Churn", "Yes"), _categorical(df, ["Churn"]))


def binary_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two-valued text columns of the clean table coded 0/1 in sorted level order."""
    df = clean_subscribers(spark, sf_dir)
    cols = ["gender", "Partner", "Dependents", "PhoneService", "PaperlessBilling", "Churn"]
    levels = encode.fit_levels(df, cols)
    return df.select(ID, *[encode.label_code(c, levels[c]).alias(c) for c in cols])


def segment_repair_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per contract: missing and outlying monthly charges, and the mean once repaired."""
    df = _raw(spark, sf_dir).select("Contract", "MonthlyCharges")
    filled = impute.fill_group_mean(df.withColumn("_missing", F.col("MonthlyCharges").isNull()),
                                    "Contract", ["MonthlyCharges"])
    fence = outliers.fit_fences(filled, ["MonthlyCharges"])["MonthlyCharges"]
    flag = outliers.outlier_flag("MonthlyCharges", fence)
    capped = outliers.cap_outliers(filled.withColumn("_outlier", flag), {"MonthlyCharges": fence})
    return capped.groupBy("Contract").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(F.when(F.col("_missing"), 1)).cast("bigint").alias("missing"),
        F.count(F.when(F.col("_outlier"), 1)).cast("bigint").alias("outliers"),
        F.avg("MonthlyCharges").alias("repaired_mean"))


# --- preparation recipe -------------------------------------------------------------------

class ChurnCleaner:
    """Fitted first stage: numeric totals, label code, median fill, 5%/95% fences."""

    def __init__(self, median_total: float | None, fences: dict):
        self.median_total = median_total
        self.fences = fences

    @staticmethod
    def fit(df: DataFrame) -> "ChurnCleaner":
        numeric = df.select(as_double("tenure").alias("tenure"), as_double("MonthlyCharges").alias("MonthlyCharges"),
                            X.plain_number("TotalCharges").alias("TotalCharges"))
        median = impute.fit_medians(numeric, ["TotalCharges"])["TotalCharges"]
        filled = numeric.withColumn("TotalCharges", F.coalesce("TotalCharges", F.lit(median)))
        fences = outliers.fit_fences(filled, AMOUNTS, 0.05, 0.95)
        return ChurnCleaner(median, fences)

    def transform(self, df: DataFrame) -> DataFrame:
        out = df.withColumns({
            "tenure": as_double("tenure"),
            "MonthlyCharges": as_double("MonthlyCharges"),
            "TotalCharges": F.coalesce(X.plain_number("TotalCharges"), F.lit(self.median_total).cast("double")),
            "Churn": X.equals_flag("Churn", "Yes"),
        })
        return outliers.cap_outliers(out, self.fences)


def derived_features() -> dict:
    """Churn features over cleaned amounts and raw text (exact text tests)."""
    tenure = F.col("tenure")
    engaged = X.membership_flag("Contract", ["One year", "Two year"])
    services = X.row_match_count(SERVICES, "Yes")
    avg_charges = X.ratio_feature("TotalCharges", tenure, 1)
    return {
        "NEW_TENURE_YEAR": X.range_labels(tenure, [
            (0, 12, "0-1 Year", True, True), (12, 24, "1-2 Year", False, True),
            (24, 36, "2-3 Year", False, True), (36, 48, "3-4 Year", False, True),
            (48, 60, "4-5 Year", False, True), (60, 72, "5-6 Year", False, True)]),
        "NEW_Engaged": engaged,
        "NEW_noProt": X.rule_flag([("OnlineBackup", "Yes", False), ("DeviceProtection", "Yes", False),
                                   ("TechSupport", "Yes", False)], "any"),
        "NEW_Young_Not_Engaged": ((engaged == 0) & F.coalesce(F.col("SeniorCitizen") == 0, F.lit(False))).cast("int"),
        "NEW_TotalServices": services,
        "NEW_FLAG_ANY_STREAMING": X.rule_flag([("StreamingTV", "Yes", True), ("StreamingMovies", "Yes", True)], "any"),
        "NEW_FLAG_AutoPayment": X.membership_flag("PaymentMethod",
                                                  ["Bank transfer (automatic)", "Credit card (automatic)"]),
        "NEW_AVG_Charges": avg_charges,
        "NEW_Increase": F.try_divide(avg_charges, F.col("MonthlyCharges")),
        "NEW_AVG_Service_Fee": X.ratio_feature("MonthlyCharges", services, 1),
    }


def churn_clean_charges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Numeric totals, coded label, median-filled totals and capped amounts per export row."""
    df = _raw(spark, sf_dir)
    cleaner = ChurnCleaner.fit(df)
    return cleaner.transform(df).select(ID, *AMOUNTS, "Churn")


def churn_derived_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tenure years, engagement, protection, streaming, services and charge ratios per row."""
    df = _raw(spark, sf_dir)
    cleaned = ChurnCleaner.fit(df).transform(df)
    feats = derived_features()
    return cleaned.select(ID, *[e.alias(n) for n, e in feats.items()])


class ChurnPreparation:
    """Whole fitted recipe: clean, derive, label-encode binaries, one-hot the rest."""

    def __init__(self, cleaner: ChurnCleaner, binary: dict, one_hot: dict):
        self.cleaner, self.binary, self.one_hot = cleaner, binary, one_hot

    @staticmethod
    def _derive(df: DataFrame, cleaner: ChurnCleaner) -> DataFrame:
        # Spelling variants of one level (case, edge spaces) are one level here.
        text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)
                and f.name not in (ID, "TotalCharges", "Churn")]
        folded = df.withColumns({c: F.trim(col(c)) for c in text}).withColumns(
            {c: _canonical_yes_no(c) for c in YES_NO if c != "Churn"})
        g = F.lower(F.col("gender"))
        folded = folded.withColumn("gender", F.when(g == "male", "Male").when(g == "female", "Female"))
        cleaned = cleaner.transform(folded).drop("exported_at")
        return cleaned.withColumns(derived_features())

    @staticmethod
    def fit(df: DataFrame) -> "ChurnPreparation":
        cleaner = ChurnCleaner.fit(df)
        derived = ChurnPreparation._derive(df, cleaner)
        roles = profile.column_roles(derived, 10, 20, exclude=[ID, "Churn"])
        counts = {r["column"]: r["n_distinct"] for r in profile.distinct_counts(derived, roles["categorical"]).collect()}
        text = {f.name for f in derived.schema.fields if f.dataType.simpleString() == "string"}
        binary_cols = [c for c in roles["categorical"] if c in text and counts[c] == 2]
        ohe_cols = [c for c in roles["categorical"] if c not in binary_cols and counts[c] > 2 and c != "NEW_TotalServices"]
        levels = encode.fit_levels(derived, binary_cols + ohe_cols)
        return ChurnPreparation(cleaner, {c: levels[c] for c in binary_cols}, {c: levels[c] for c in ohe_cols})

    def to_json(self) -> str:
        """Everything fitted, as text that ``from_json`` reads in another session."""
        return json.dumps({"median_total": self.cleaner.median_total, "binary": self.binary, "one_hot": self.one_hot,
                           "fences": {c: asdict(fence) for c, fence in self.cleaner.fences.items()}})

    @staticmethod
    def from_json(text: str) -> "ChurnPreparation":
        saved = json.loads(text)
        fences = {c: outliers.Fence(**fence) for c, fence in saved["fences"].items()}
        return ChurnPreparation(ChurnCleaner(saved["median_total"], fences), saved["binary"], saved["one_hot"])

    def unseen_levels(self, df: DataFrame) -> dict[str, int]:
        """Rows per encoded column whose level was not there when the preparation was fitted."""
        fitted = self.binary | self.one_hot
        if not fitted:
            return {}
        unseen = self._derive(df, self.cleaner).agg(*[F.count_if(~col(c).isin(levels)).alias(c) for c, levels in fitted.items()])
        return {c: n for c, n in unseen.first().asDict().items() if n}

    def transform(self, df: DataFrame) -> DataFrame:
        derived = self._derive(df, self.cleaner)
        coded = derived.withColumns({c: encode.label_code(c, lv) for c, lv in self.binary.items()})
        return encode.one_hot_encode(coded, list(self.one_hot), drop_first=True, levels=self.one_hot)


def churn_feature_prep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole churn preparation over every export row (no scaling)."""
    df = _raw(spark, sf_dir)
    return ChurnPreparation.fit(df).transform(df)


def _numeric_features(df: DataFrame, exclude: list[str]) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def churn_boosted_eval(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hash split, preparation fitted on training rows, boosted trees, held-out metrics.

    Writes the held-out predictions and saves the fitted model next to them.
    """
    df = _raw(spark, sf_dir).withColumn("_test", model.held_out(ID, 17, 0.30))
    train_raw, test_raw = df.where(~F.col("_test")), df.where(F.col("_test"))
    prep = ChurnPreparation.fit(train_raw)
    train, test = prep.transform(train_raw), prep.transform(test_raw)
    features = _numeric_features(train, [ID, "Churn", "_test"])
    fill = impute.fit_medians(train, features)
    train = impute.apply_fill(train, fill)
    test = impute.apply_fill(test, fill)
    fitted = model.train_boosted(train, features, "Churn", seed=12345)
    pred = fitted.transform(model.assemble(test, features)).select(ID, "Churn", "prediction")
    root = table_path(spark, "churn_boosted", sf_dir)
    pred_path = versioned.write_version(pred, root + "/predictions")
    model_path = versioned.save_model(spark, fitted, root + "/models")
    report("churn_boosted_eval", predictions=pred_path, model=model_path, features=len(features))
    return model.classification_metrics(spark.read.parquet(pred_path), "Churn", "prediction")


# --- reference SQL (DuckDB, tables as views under their own names) ----------------

_TEXT = [f.name for f in SUBSCRIBER_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
_PLAIN = "regexp_full_match(trim({c}), '[0-9]+(\\.[0-9]*)?')"


def _repaired_col(c: str) -> str:
    if c in YES_NO:
        return f"CASE lower(trim({c})) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END AS {c}"
    if c == "gender":
        return "CASE lower(trim(gender)) WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' END AS gender"
    if c == "TotalCharges":
        return (f"CASE WHEN {_PLAIN.format(c='TotalCharges')} THEN CAST(trim(TotalCharges) AS DOUBLE) END "
                "AS TotalCharges")
    if c in _TEXT:
        return f"trim({c}) AS {c}"
    return c


_REST = [c for c in COLUMNS if c not in ("customerID", "exported_at", "tenure", "MonthlyCharges")]
CLEAN_CTE = f"""
WITH repaired AS (SELECT {", ".join(_repaired_col(c) for c in COLUMNS)} FROM subscribers),
valid AS (SELECT * FROM repaired
          WHERE tenure BETWEEN 0 AND 72 AND MonthlyCharges >= 0 AND gender IS NOT NULL
            AND {" AND ".join(f"{c} IS NOT NULL" for c in YES_NO)}),
clean AS (SELECT {", ".join(COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY customerID ORDER BY exported_at DESC NULLS LAST, tenure DESC NULLS LAST,
      MonthlyCharges DESC NULLS LAST, {", ".join(f"{c} DESC NULLS LAST" for c in _REST)}) AS rn
  FROM valid) WHERE rn = 1)
"""

SUBSCRIBER_EXPORT_INGEST_SQL = CLEAN_CTE + "SELECT * FROM clean"


def _winner(value: str, usable: str, name: str) -> str:
    return (f"{name} AS (SELECT customerID, v AS {name} FROM (SELECT customerID, {value} AS v, row_number() OVER "
            f"(PARTITION BY customerID ORDER BY corrected_at DESC, correction_id DESC) AS rn FROM corr "
            f"WHERE {usable}) WHERE rn = 1)")


CHARGE_CORRECTION_UPSERT_SQL = CLEAN_CTE + ", corr AS (SELECT DISTINCT * FROM charge_corrections), " + ", ".join([
    _winner("MonthlyCharges", "MonthlyCharges IS NOT NULL AND MonthlyCharges >= 0", "mc"),
    _winner("CAST(trim(TotalCharges) AS DOUBLE)", _PLAIN.format(c="TotalCharges"), "tc"),
    _winner("CASE lower(trim(Contract)) WHEN 'month-to-month' THEN 'Month-to-month' WHEN 'one year' THEN 'One year' "
            "WHEN 'two year' THEN 'Two year' END",
            "lower(trim(Contract)) IN ('month-to-month', 'one year', 'two year')", "ct"),
    "cnt AS (SELECT customerID, count(DISTINCT correction_id) AS n FROM corr GROUP BY customerID)",
]) + " SELECT " + ", ".join(
    {"MonthlyCharges": "coalesce(mc.mc, clean.MonthlyCharges) AS MonthlyCharges",
     "TotalCharges": "coalesce(tc.tc, clean.TotalCharges) AS TotalCharges",
     "Contract": "coalesce(ct.ct, clean.Contract) AS Contract"}.get(c, f"clean.{c}") for c in COLUMNS
) + """, coalesce(cnt.n, 0) AS corrections
FROM clean LEFT JOIN mc USING (customerID) LEFT JOIN tc USING (customerID) LEFT JOIN ct USING (customerID)
LEFT JOIN cnt USING (customerID)
"""

BINARY_ENCODE_SQL = CLEAN_CTE + "SELECT customerID, " + ", ".join(
    f"CAST(list_position((SELECT list_sort(list(DISTINCT {c})) FROM clean), {c}) - 1 AS INTEGER) AS {c}"
    for c in ["gender", "Partner", "Dependents", "PhoneService", "PaperlessBilling", "Churn"]) + " FROM clean"

MISSING_TABLE_SQL = """SELECT "column", n_miss, round_even(100.0 * n_miss / rows, 2) AS ratio,
  CAST(row_number() OVER (ORDER BY n_miss DESC, pos) AS INTEGER) AS rank FROM (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {i} AS pos, count(*) - count({c}) AS n_miss, count(*) AS rows FROM subscribers"
    for i, c in enumerate(COLUMNS)) + ") WHERE n_miss > 0"

DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(DISTINCT {c}) AS n_distinct FROM subscribers" for c in COLUMNS)

ENCODING_CANDIDATES_SQL = "SELECT \"column\", n_distinct, candidate FROM (SELECT *, CASE " \
    "WHEN n_distinct = 2 AND is_text THEN 'binary' WHEN n_distinct BETWEEN 3 AND 10 THEN 'one_hot' END " \
    "AS candidate FROM (" + " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", count(DISTINCT {c}) AS n_distinct, {str(c in _TEXT).lower()} AS is_text "
        f"FROM subscribers" for c in COLUMNS if c not in ("Churn", "customerID")) + ")) WHERE candidate IS NOT NULL"

_NUMERIC = [f.name for f in SUBSCRIBER_SCHEMA.fields if isinstance(f.dataType, (T.LongType, T.DoubleType))]


def _level_rows(c: str, with_target: bool) -> str:
    check = "<= 20" if c in _TEXT else "< 10"
    target = ", avg(CASE WHEN Churn = 'Yes' THEN 1.0 ELSE 0.0 END) AS target_mean" if with_target else ""
    share = "ratio" if with_target else "percent"
    return (f"SELECT * FROM (SELECT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value{target}, count(*) AS count, "
            f"100.0 * count(*) / (SELECT count(*) FROM subscribers) AS {share}, "
            f"(SELECT count(DISTINCT {c}) FROM subscribers) AS nd FROM subscribers WHERE {c} IS NOT NULL "
            f"GROUP BY {c}) WHERE nd {check}")


CATEGORY_SUMMARY_SQL = "SELECT \"column\", value, count, percent FROM (" + " UNION ALL ".join(
    _level_rows(c, False) for c in COLUMNS if c in _TEXT or c in _NUMERIC) + ")"

TARGET_BY_CATEGORY_SQL = "SELECT \"column\", value, target_mean, count, ratio FROM (" + " UNION ALL ".join(
    _level_rows(c, True) for c in COLUMNS if (c in _TEXT or c in _NUMERIC) and c != "Churn") + ")"

SEGMENT_REPAIR_SUMMARY_SQL = """
WITH f AS (
  SELECT Contract, MonthlyCharges IS NULL AS missing,
         CASE WHEN Contract IS NULL THEN MonthlyCharges
              ELSE coalesce(MonthlyCharges, avg(MonthlyCharges) OVER (PARTITION BY Contract)) END AS mc
  FROM subscribers),
q AS (SELECT q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS up
      FROM (SELECT quantile_cont(mc, 0.25) AS q1, quantile_cont(mc, 0.75) AS q3 FROM f))
SELECT Contract, count(*) AS rows, count(CASE WHEN missing THEN 1 END) AS missing,
       count(CASE WHEN mc < low OR mc > up THEN 1 END) AS outliers,
       avg(CASE WHEN mc < low THEN low WHEN mc > up THEN up ELSE mc END) AS repaired_mean
FROM f, q GROUP BY Contract
"""

CLEAN_CHARGES_CTE = f"""
WITH base AS (
  SELECT *, CASE WHEN {_PLAIN.format(c='TotalCharges')} THEN CAST(trim(TotalCharges) AS DOUBLE) END AS tc0
  FROM subscribers),
filled AS (SELECT * EXCLUDE (tc0), CAST(tenure AS DOUBLE) AS t0, MonthlyCharges AS m0,
                  coalesce(tc0, (SELECT quantile_cont(tc0, 0.5) FROM base)) AS c0 FROM base),
fe AS (SELECT quantile_cont(t0, 0.05) AS tq1, quantile_cont(t0, 0.95) AS tq3,
              quantile_cont(m0, 0.05) AS mq1, quantile_cont(m0, 0.95) AS mq3,
              quantile_cont(c0, 0.05) AS cq1, quantile_cont(c0, 0.95) AS cq3 FROM filled),
cleaned AS (
  SELECT filled.*,
    CASE WHEN t0 < tq1 - 1.5 * (tq3 - tq1) THEN tq1 - 1.5 * (tq3 - tq1)
         WHEN t0 > tq3 + 1.5 * (tq3 - tq1) THEN tq3 + 1.5 * (tq3 - tq1) ELSE t0 END AS tenure_c,
    CASE WHEN m0 < mq1 - 1.5 * (mq3 - mq1) THEN mq1 - 1.5 * (mq3 - mq1)
         WHEN m0 > mq3 + 1.5 * (mq3 - mq1) THEN mq3 + 1.5 * (mq3 - mq1) ELSE m0 END AS monthly_c,
    CASE WHEN c0 < cq1 - 1.5 * (cq3 - cq1) THEN cq1 - 1.5 * (cq3 - cq1)
         WHEN c0 > cq3 + 1.5 * (cq3 - cq1) THEN cq3 + 1.5 * (cq3 - cq1) ELSE c0 END AS total_c,
    CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS churn_c
  FROM filled, fe)
"""

CHURN_CLEAN_CHARGES_SQL = CLEAN_CHARGES_CTE + """
SELECT customerID, tenure_c AS tenure, monthly_c AS MonthlyCharges, total_c AS TotalCharges, churn_c AS Churn
FROM cleaned
"""

_SERVICES_SUM = " + ".join(f"CASE WHEN {c} = 'Yes' THEN 1 ELSE 0 END" for c in SERVICES)
CHURN_DERIVED_FEATURES_SQL = CLEAN_CHARGES_CTE + f"""
SELECT customerID,
  CASE WHEN tenure_c >= 0 AND tenure_c <= 12 THEN '0-1 Year' WHEN tenure_c > 12 AND tenure_c <= 24 THEN '1-2 Year'
       WHEN tenure_c > 24 AND tenure_c <= 36 THEN '2-3 Year' WHEN tenure_c > 36 AND tenure_c <= 48 THEN '3-4 Year'
       WHEN tenure_c > 48 AND tenure_c <= 60 THEN '4-5 Year' WHEN tenure_c > 60 AND tenure_c <= 72 THEN '5-6 Year'
  END AS NEW_TENURE_YEAR,
  CASE WHEN Contract IN ('One year', 'Two year') THEN 1 ELSE 0 END AS NEW_Engaged,
  CASE WHEN OnlineBackup IS DISTINCT FROM 'Yes' OR DeviceProtection IS DISTINCT FROM 'Yes'
            OR TechSupport IS DISTINCT FROM 'Yes' THEN 1 ELSE 0 END AS NEW_noProt,
  CASE WHEN Contract IN ('One year', 'Two year') THEN 0 WHEN SeniorCitizen = 0 THEN 1 ELSE 0 END
    AS NEW_Young_Not_Engaged,
  CAST({_SERVICES_SUM} AS INTEGER) AS NEW_TotalServices,
  CASE WHEN StreamingTV = 'Yes' OR StreamingMovies = 'Yes' THEN 1 ELSE 0 END AS NEW_FLAG_ANY_STREAMING,
  CASE WHEN PaymentMethod IN ('Bank transfer (automatic)', 'Credit card (automatic)') THEN 1 ELSE 0 END
    AS NEW_FLAG_AutoPayment,
  CASE WHEN tenure_c + 1 = 0 THEN NULL ELSE total_c / (tenure_c + 1) END AS NEW_AVG_Charges,
  CASE WHEN tenure_c + 1 = 0 OR monthly_c = 0 THEN NULL ELSE (total_c / (tenure_c + 1)) / monthly_c END
    AS NEW_Increase,
  monthly_c / ({_SERVICES_SUM} + 1) AS NEW_AVG_Service_Fee
FROM cleaned
"""
