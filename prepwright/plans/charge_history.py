"""What was known about each customer's charges and contract at any time, from exports and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..operators.impute import fill_ordered
from ..operators.ordered import with_neighbour
from ..report import report
from ..session import table_path
from ..sources import versioned
from .churn import CONTRACTS, CORRECTION_SCHEMA, ID, SUBSCRIBER_SCHEMA, repair_export

FIELDS = ["MonthlyCharges", "TotalCharges", "Contract"]


def charge_events(exports: DataFrame, corrections: DataFrame) -> DataFrame:
    """Every setting of a field: customerID, moment, place in the order of all events, and one struct per field.

    A valid export row sets all fields, to NULL too; a correction sets only its usable ones and leaves the others (a
    NULL struct).  Corrections before a customer's first valid export row, or of unknown customers, are left out.
    """
    def event(moment: str, order: list, settings: dict) -> list:
        place = F.struct(F.col(ID), F.col(moment).alias("moment"), *[o.alias(f"o{i}") for i, o in enumerate(order)])
        return [F.col(ID), F.col(moment).alias("moment"), place.alias("place"), *[s.alias(c) for c, s in settings.items()]]

    none = F.lit(None)
    valid = repair_export(exports).where(F.col("reason").isNull()).withColumn("Contract", F.lower("Contract"))
    sets = valid.select(*event("exported_at", [F.lit(0), F.col("tenure"), *map(F.col, FIELDS), none.cast("long")],
                               {c: F.struct(F.col(c).alias("v")) for c in FIELDS}))
    contract = F.lower(F.trim("Contract"))
    usable = {"MonthlyCharges": F.when(F.col("MonthlyCharges") >= 0, F.col("MonthlyCharges")),
              "TotalCharges": X.plain_number("TotalCharges"), "Contract": F.when(contract.isin(list(CONTRACTS)), contract)}
    later = [F.lit(1), none.cast("long"), none.cast("double"), none.cast("double"), none.cast("string"), F.col("correction_id")]
    first = valid.groupBy(ID).agg(F.min("exported_at").alias("since"))
    changes = corrections.join(first, ID).where(F.col("corrected_at") >= F.col("since")).select(
        *event("corrected_at", later, {c: F.when(u.isNotNull(), F.struct(u.alias("v"))) for c, u in usable.items()}))
    return sets.unionByName(changes)


def charge_periods(events: DataFrame, rows_per_range: int = 1_000_000) -> DataFrame:
    """One row per customer and longest period without a change: valid_from, valid_to (NULL: still valid) and the fields.

    A customer's first event sets every field, so values carried forward in the order of all events never come from
    another customer.  Of several events at one moment only the last state counts.
    """
    known = fill_ordered(events, "place", FIELDS, rows_per_range=rows_per_range)
    state = F.struct(*[F.col(f"{c}.v").alias(c) for c in FIELDS])
    moments = known.groupBy(ID, "moment").agg(F.max_by(state, "place").alias("state")).select(
        F.struct(ID, "moment").alias("place"), F.struct(ID, "state").alias("now"))
    changed = with_neighbour(moments, "place", "now", "before", rows_per_range=rows_per_range).where(
        ~F.col("now").eqNullSafe(F.col("before"))).drop("before")
    periods = with_neighbour(changed, "place", "place", "next", following=True, rows_per_range=rows_per_range)
    return periods.select(f"place.{ID}", F.col("place.moment").alias("valid_from"),
                          F.when(F.col(f"next.{ID}") == F.col(f"place.{ID}"), F.col("next.moment")).alias("valid_to"), "now.state.*")


def customer_charge_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the history of charges and contracts, to train models on the values of a past day."""
    folder = sf_dir.rstrip("/")
    exports = spark.read.schema(SUBSCRIBER_SCHEMA).parquet(f"{folder}/subscribers.parquet")
    corrections = spark.read.schema(CORRECTION_SCHEMA).parquet(f"{folder}/charge_corrections.parquet")
    path = versioned.write_version(charge_periods(charge_events(exports, corrections)), table_path(spark, "charge_history", sf_dir))
    report("customer_charge_history", table=path)
    return spark.read.parquet(path)


CUSTOMER_CHARGE_HISTORY_SQL = r"""
WITH valid AS (
  SELECT trim(customerID) AS customerID, exported_at AS moment, tenure, MonthlyCharges,
         CASE WHEN regexp_full_match(trim(TotalCharges), '\d+(\.\d*)?') THEN CAST(trim(TotalCharges) AS DOUBLE) END AS TotalCharges,
         lower(trim(Contract)) AS Contract
  FROM subscribers
  WHERE tenure BETWEEN 0 AND 72 AND MonthlyCharges >= 0 AND lower(trim(gender)) IN ('male', 'female')
    AND lower(trim(Partner)) IN ('yes', 'no') AND lower(trim(Dependents)) IN ('yes', 'no') AND lower(trim(PhoneService)) IN ('yes', 'no')
    AND lower(trim(PaperlessBilling)) IN ('yes', 'no') AND lower(trim(Churn)) IN ('yes', 'no')),
events AS (
  SELECT customerID, moment, row_number() OVER (PARTITION BY customerID, moment ORDER BY tenure NULLS FIRST, MonthlyCharges NULLS FIRST,
           TotalCharges NULLS FIRST, Contract NULLS FIRST) AS place, {'v': MonthlyCharges} AS mc, {'v': TotalCharges} AS tc, {'v': Contract} AS ct
  FROM valid
  UNION ALL
  SELECT c.customerID, corrected_at, 1000000000 + correction_id, CASE WHEN MonthlyCharges >= 0 THEN {'v': MonthlyCharges} END,
         CASE WHEN regexp_full_match(trim(TotalCharges), '\d+(\.\d*)?') THEN {'v': CAST(trim(TotalCharges) AS DOUBLE)} END,
         CASE WHEN lower(trim(Contract)) IN ('month-to-month', 'one year', 'two year') THEN {'v': lower(trim(Contract))} END
  FROM charge_corrections c JOIN (SELECT customerID, min(moment) AS since FROM valid GROUP BY 1) f ON c.customerID = f.customerID AND corrected_at >= since),
states AS (
  SELECT customerID, moment, place, last_value(mc IGNORE NULLS) OVER w AS mc, last_value(tc IGNORE NULLS) OVER w AS tc, last_value(ct IGNORE NULLS) OVER w AS ct
  FROM events WINDOW w AS (PARTITION BY customerID ORDER BY moment, place ROWS UNBOUNDED PRECEDING)),
moments AS (
  SELECT customerID, moment, mc.v AS mc, tc.v AS tc, ct.v AS ct FROM states
  QUALIFY row_number() OVER (PARTITION BY customerID, moment ORDER BY place DESC) = 1),
changes AS (
  SELECT * FROM moments WINDOW w AS (PARTITION BY customerID ORDER BY moment)
  QUALIFY lag(moment) OVER w IS NULL OR mc IS DISTINCT FROM lag(mc) OVER w OR tc IS DISTINCT FROM lag(tc) OVER w OR ct IS DISTINCT FROM lag(ct) OVER w)
SELECT customerID, moment AS valid_from, lead(moment) OVER (PARTITION BY customerID ORDER BY moment) AS valid_to,
       mc AS MonthlyCharges, tc AS TotalCharges, ct AS Contract FROM changes
"""
