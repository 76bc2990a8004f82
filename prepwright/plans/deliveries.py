"""Jobs over repeated full deliveries of the subscriber export, which arrive as lines of CSV text.

A delivery is compared with the one before it: which customers changed, how far the columns have drifted, and what a
churn model that learned from the earlier delivery says about the customers of the latest.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import impute, model
from ..operators.drift import drift_report
from ..report import report
from ..session import scratch_path, table_path
from ..sources import versioned
from ..sources.csv_lines import number, parse_lines
from ..sources.tables import read_table
from .churn import COLUMNS, ID, SUBSCRIBER_SCHEMA, ChurnPreparation

NUMBERS = ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges"]
COMPARED = [c for c in COLUMNS if c not in (ID, "exported_at")]


def parsed_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return parse_lines(read_table(spark, sf_dir, "export_lines"), COLUMNS)


def _two_latest(lines: DataFrame) -> tuple[object, object]:
    """Dates of the latest delivery and of the one before it; None where there is none."""
    latest = lines.agg(F.max("delivery")).first()[0]
    return latest, lines.where(F.col("delivery") < F.lit(latest)).agg(F.max("delivery")).first()[0]


def delivered_customers(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """One row per customer of the two latest deliveries: customerID, and its record in each as ``before`` and ``now``.

    Of several lines of a customer the last one counts.  Both deliveries meet in one aggregation, which combines
    before its shuffle.  The table is written once and read by every later step.
    """
    latest, earlier = _two_latest(lines)
    lines = lines.where((F.col("kind") == "record") & F.col("delivery").isin([d for d in (latest, earlier) if d is not None]))
    entry = F.struct("line_id", "record")
    last = lambda delivery: F.max(F.when(F.col("delivery") == F.lit(delivery), entry))["record"]
    both = lines.groupBy(F.col(f"record.{ID}").alias(ID)).agg(last(earlier).alias("before"), last(latest).alias("now"))
    path = scratch_path(spark, "deliveries")
    both.write.parquet(path)
    return spark.read.schema(both.schema).parquet(path)


def _comparable(record: str, c: str) -> Column:
    value = F.col(f"{record}.{c}")
    return number(value) if c in NUMBERS else F.lower(value)


def _typed(record: str) -> dict[str, Column]:
    out = {}
    for f in SUBSCRIBER_SCHEMA.fields:
        value = F.col(f"{record}.{f.name}")
        if f.name == "exported_at":
            value = F.expr(f"try_cast({record}.{f.name} AS timestamp_ntz)")
        elif f.name in NUMBERS:
            value = number(value).cast("double" if f.name == "TotalCharges" else f.dataType)
        out[f.name] = value
    return out


def typed(customers: DataFrame, record: str) -> DataFrame:
    """One delivery's records as a subscriber table; amounts are plain numbers, what can't be read is NULL."""
    return customers.where(F.col(record).isNotNull()).select(*[value.alias(c) for c, value in _typed(record).items()])


def export_change_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the latest delivery changed for each customer: new, gone, changed (and in which columns) or same.

    Writes the latest delivery as a typed subscriber table, rejected lines with their text and reason to a quarantine
    table, and the numbers of read, header and rejected lines of every file.
    """
    lines = parsed_lines(spark, sf_dir)
    files = lines.groupBy("delivery", "file_name").agg(
        F.count("*").alias("read"), F.count_if(F.col("kind") == "header").alias("headers"),
        F.count_if(F.col("kind") == "rejected").alias("rejected"))
    files_path = versioned.write_version(files, table_path(spark, "export_files", sf_dir))
    rejected = lines.where("kind = 'rejected'").select("line_id", "delivery", "file_name", "line_no", "line", "reason")
    rejected_path = versioned.write_version(rejected, table_path(spark, "export_rejected", sf_dir))
    customers = delivered_customers(spark, lines)
    latest_path = versioned.write_version(typed(customers, "now"), table_path(spark, "subscribers_delivered", sf_dir))
    counts = spark.read.parquet(files_path).agg(*[F.sum(c).alias(c) for c in ("read", "headers", "rejected")]).first()
    report("export_change_report", **counts.asDict(), files=files_path, quarantine=rejected_path, table=latest_path)

    both = F.col("before").isNotNull() & F.col("now").isNotNull()
    differing = F.concat_ws(",", *[F.when(~_comparable("before", c).eqNullSafe(_comparable("now", c)), F.lit(c)) for c in COMPARED])
    changed = customers.withColumn("changed_columns", F.when(both, differing).otherwise(F.lit("")))
    change = (F.when(F.col("before").isNull(), "new").when(F.col("now").isNull(), "gone")
              .when(F.col("changed_columns") != "", "changed").otherwise("same"))
    return changed.select(ID, change.alias("change"), "changed_columns")


def export_drift_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far each column of the latest delivery has moved from the one before: missing shares and stability index."""
    customers = delivered_customers(spark, parsed_lines(spark, sf_dir))
    before, now = (customers.where(F.col(r).isNotNull()).select(*[_comparable(r, c).alias(c) for c in COMPARED])
                   for r in ("before", "now"))
    return drift_report(before, now, NUMBERS, [c for c in COMPARED if c not in NUMBERS])


# --- churn: train on one delivery, score the next ----------------------------------

def churn_rows(customers: DataFrame, record: str) -> DataFrame:
    """One delivery's records as the churn preparation takes them: totals as text, the label spelt Yes or No."""
    churned = F.coalesce(F.lower(f"{record}.Churn") == "yes", F.lit(False))
    columns = _typed(record) | {"TotalCharges": F.replace(F.col(f"{record}.TotalCharges"), F.lit(","), F.lit("")),
                                "Churn": F.when(churned, "Yes").otherwise("No")}
    return customers.where(F.col(record).isNotNull()).select(*[value.alias(c) for c, value in columns.items()])


def train_churn_model(spark: SparkSession, subscribers: DataFrame, root: str) -> str:
    """Fit the churn preparation and boosted trees on a delivery and save both under ``root``."""
    preparation = ChurnPreparation.fit(subscribers)
    prepared = preparation.transform(subscribers)
    features = [c for c, kind in prepared.dtypes if kind in ("int", "bigint", "double") and c not in (ID, "Churn")]
    medians = [0.0 if m is None else m for m in impute.fit_medians(prepared, features).values()]
    filled = impute.apply_fill(prepared, dict(zip(features, medians)))
    fitted = model.train_boosted(filled, features, "Churn", seed=12345)
    path = versioned.save_model(spark, fitted, f"{root}/models")
    # The state names its model, so that both are always replaced together.
    state = spark.createDataFrame([(preparation.to_json(), features, medians, path)],
                                  "preparation string, features array<string>, medians array<double>, model string")
    versioned.write_version(state.coalesce(1), f"{root}/preparations")
    return path


def score_churn(spark: SparkSession, subscribers: DataFrame, root: str) -> DataFrame:
    """Churn probability of each customer by the model last saved under ``root``; nothing is fitted.

    Reports how many customers have a level that the model has not learned, per column.
    """
    saved = versioned.read_current(spark, f"{root}/preparations")
    if saved is None:
        raise FileNotFoundError(f"no churn model has been saved under {root}")
    saved = saved.first()
    preparation = ChurnPreparation.from_json(saved["preparation"])
    report("churn_delivery_scoring", model=saved["model"], unseen_levels=preparation.unseen_levels(subscribers))
    rows = impute.apply_fill(preparation.transform(subscribers), dict(zip(saved["features"], saved["medians"])))
    scored = GBTClassificationModel.load(saved["model"]).transform(model.assemble(rows, saved["features"]))
    probability = vector_to_array("probability")[1]
    return scored.select(ID, F.col("Churn").cast("int").alias("churn"), probability.alias("churn_probability"),
                         (probability > 0.5).cast("int").alias("churn_predicted"))


def churn_delivery_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the delivery before the latest, save preparation and model, and score every customer of the latest."""
    customers = delivered_customers(spark, parsed_lines(spark, sf_dir))
    root = table_path(spark, "churn_deliveries", sf_dir)
    train_churn_model(spark, churn_rows(customers, "before"), root)
    return score_churn(spark, churn_rows(customers, "now"), root)


# --- reference SQL (DuckDB, tables as views under their own names) ----------------

_FIELD_SQL = '("(?:[^"]|"")*"|[^",]*)'
_NUMBER_SQL = "[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?"


def _value_sql(c: str) -> str:
    field = f"f[{COLUMNS.index(c) + 1}]"
    if c in NUMBERS:
        return f"CASE WHEN regexp_full_match(replace({field}, ',', ''), '{_NUMBER_SQL}') THEN CAST(replace({field}, ',', '') AS DOUBLE) END AS \"{c}\""
    return f'lower({field}) AS "{c}"'


DELIVERIES_CTE = f"""
WITH split AS (
  SELECT *, list_transform(regexp_extract_all(',' || line, ',{_FIELD_SQL}', 1), lambda x: trim(
    CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END)) AS fields FROM export_lines),
marked AS (SELECT * EXCLUDE (fields), list_transform(fields, lambda x:
    CASE WHEN x NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN') THEN x END) AS f FROM split),
accepted AS (SELECT *, f[1] AS customerID FROM marked
  WHERE regexp_full_match(line, '{_FIELD_SQL}(,{_FIELD_SQL})*') AND len(f) = {len(COLUMNS)} AND f[1] <> 'customerID'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY delivery, customerID ORDER BY line_id DESC) AS rn,
  dense_rank() OVER (ORDER BY delivery DESC) AS age FROM accepted),
latest AS (SELECT customerID, {", ".join(_value_sql(c) for c in COMPARED)} FROM ranked WHERE rn = 1 AND age = 1),
earlier AS (SELECT customerID, {", ".join(_value_sql(c) for c in COMPARED)} FROM ranked WHERE rn = 1 AND age = 2)
"""

EXPORT_CHANGE_REPORT_SQL = DELIVERIES_CTE + """, compared AS (
  SELECT coalesce(n.customerID, b.customerID) AS customerID, n.customerID IS NULL AS gone, b.customerID IS NULL AS new,
    concat_ws(',', """ + ", ".join(f"CASE WHEN n.\"{c}\" IS DISTINCT FROM b.\"{c}\" THEN '{c}' END" for c in COMPARED) + """) AS columns
  FROM latest n FULL JOIN earlier b ON n.customerID = b.customerID)
SELECT customerID, CASE WHEN new THEN 'new' WHEN gone THEN 'gone' WHEN columns <> '' THEN 'changed' ELSE 'same' END AS change,
  CASE WHEN new OR gone THEN '' ELSE columns END AS changed_columns FROM compared
"""


def _drift_sql(c: str) -> str:
    group = f'CAST("{c}" AS VARCHAR)'
    if c in NUMBERS:
        edges = f'(SELECT list_distinct(quantile_cont("{c}", {[k / 10 for k in range(1, 10)]})) FROM earlier)'
        group = f'CAST(len(list_filter({edges}, lambda e: e < "{c}")) AS VARCHAR)'
    side = lambda table, n: f"SELECT CASE WHEN \"{c}\" IS NULL THEN NULL ELSE {group} END AS g, \"{c}\" IS NULL AS missing, {n} AS now FROM {table}"
    return f"""SELECT '{c}' AS "column", sum(CASE WHEN missing THEN p ELSE 0 END) AS missing_before,
      sum(CASE WHEN missing THEN q ELSE 0 END) AS missing_now,
      sum((greatest(q, CASE WHEN q = 0 THEN 0.0001 ELSE 0 END) - greatest(p, CASE WHEN p = 0 THEN 0.0001 ELSE 0 END))
          * ln(CASE WHEN q = 0 THEN 0.0001 ELSE q END / CASE WHEN p = 0 THEN 0.0001 ELSE p END)) AS psi
    FROM (SELECT missing, g, count(*) FILTER (now = 0) / (SELECT count(*) FROM earlier) AS p,
                 count(*) FILTER (now = 1) / (SELECT count(*) FROM latest) AS q
          FROM ({side('earlier', 0)} UNION ALL {side('latest', 1)}) GROUP BY ALL)"""


EXPORT_DRIFT_REPORT_SQL = DELIVERIES_CTE + " UNION ALL ".join(_drift_sql(c) for c in COMPARED)
