"""Deliveries of CSV lines: parsing, comparing two of them, drift, and a saved churn model that scores the next one."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from prepwright.operators.drift import drift_report
from prepwright.plans import deliveries
from prepwright.plans.churn import COLUMNS
from prepwright.report import last
from prepwright.sources.csv_lines import parse_lines

from .compare import duck


def test_lines_keep_their_rows(spark):
    # Made-up lines, some of them broken.
    lines = ["id,a,b", '1,"x, ""y""",2', ' 2 ,N/A," "', '3,"open,1', "4,5", "5,6,7,8", ",1,2", None, '6,a"b,c', '"id",a,b', "7,,", '""",1,2',
             '8,"' + "z" * 50_000 + '",1']
    rows = spark.createDataFrame(list(enumerate(lines)), "n int, line string")
    got = {r["n"]: (r["kind"], r["reason"], tuple(r["record"]) if r["record"] else None)
           for r in parse_lines(rows, ["id", "a", "b"]).collect()}
    assert got == {
        0: ("header", None, None), 1: ("record", None, ("1", 'x, "y"', "2")), 2: ("record", None, ("2", None, None)),
        3: ("rejected", "broken quoting", None), 4: ("rejected", "2 fields instead of 3", None),
        5: ("rejected", "4 fields instead of 3", None), 6: ("rejected", "no id", None), 7: ("rejected", "no text", None),
        8: ("rejected", "broken quoting", None), 9: ("header", None, None), 10: ("record", None, ("7", None, None)),
        11: ("rejected", "broken quoting", None), 12: ("record", None, ("8", "z" * 50_000, "1"))}


def _delivery(spark, folder, days):
    """A made-up export: per day the lines (customer, changed fields)."""
    usual = dict(zip(COLUMNS, ["", "Male", "0", "Yes", "No", "5", "Yes", "No", "DSL", "No", "No", "No", "No", "No", "No", "One year",
                               "Yes", "Mailed check", "50.5", "1,250.5", "No", "2026-07-14 10:00:00"]))
    rows = []
    for day, records in days.items():
        for customer, fields in records:
            line = ",".join(f'"{v}"' if "," in v else v for v in (usual | {"customerID": customer} | fields).values())
            rows.append((len(rows), dt.date(2026, 7, day), f"{day}.csv", len(rows) + 1, line))
    spark.createDataFrame(rows, "line_id long, delivery date, file_name string, line_no long, line string").write.parquet(f"{folder}/export_lines.parquet")
    return str(folder)


def test_changes_between_two_deliveries(spark, tmp_path):
    folder = _delivery(spark, tmp_path, {
        1: [("old", {})],  # an earlier delivery than the two that are compared
        14: [("same", {}), ("gone", {}), ("moved", {}), ("twice", {"tenure": "9"}), ("twice", {"tenure": "5"}), ("blank", {"gender": "NA"})],
        28: [("same", {"TotalCharges": "1250.50", "Contract": " ONE YEAR", "exported_at": "x"}), ("new", {}), ("new", {"Churn": "yes"}),
             ("moved", {"tenure": "6", "MonthlyCharges": "unknown"}), ("twice", {}), ("blank", {"gender": ""}), ("", {})]})
    got = {r["customerID"]: (r["change"], r["changed_columns"]) for r in deliveries.export_change_report(spark, folder).collect()}
    assert got == {"same": ("same", ""), "gone": ("gone", ""), "new": ("new", ""), "moved": ("changed", "tenure,MonthlyCharges"),
                   "twice": ("same", ""), "blank": ("same", "")}
    facts = last("export_change_report")
    assert (facts["read"], facts["headers"], facts["rejected"]) == (14, 0, 1)
    assert [r["reason"] for r in spark.read.parquet(facts["quarantine"]).collect()] == ["no customerID"]
    table = {r["customerID"]: r for r in spark.read.parquet(facts["table"]).collect()}
    assert set(table) == {"same", "new", "moved", "twice", "blank"}
    assert (table["same"]["TotalCharges"], table["moved"]["MonthlyCharges"], table["new"]["Churn"]) == (1250.5, None, "yes")
    assert table["new"]["exported_at"] == dt.datetime(2026, 7, 14, 10)


def test_drift_by_hand(spark):
    before = spark.createDataFrame([(float(k), "a") for k in range(10)], "x double, t string")
    now = spark.createDataFrame([(float(k % 5), "b" if k else None) for k in range(10)], "x double, t string")
    same = {r["column"]: r for r in drift_report(before, before, ["x"], ["t"]).collect()}
    assert (same["x"]["psi"], same["t"]["psi"]) == (0, 0)
    got = {r["column"]: r for r in drift_report(before, now, ["x"], ["t"]).collect()}
    # Five of ten bins doubled, the other five emptied.
    assert got["x"]["psi"] == pytest.approx(5 * 0.1 * math.log(2) + 5 * (0.0001 - 0.1) * math.log(0.0001 / 0.1))
    assert got["t"]["psi"] == pytest.approx((0.0001 - 1) * math.log(0.0001) + (0.9 - 0.0001) * math.log(0.9 / 0.0001)
                                            + (0.1 - 0.0001) * math.log(0.1 / 0.0001))
    assert (got["t"]["missing_before"], got["t"]["missing_now"]) == (0, pytest.approx(0.1))


def test_saved_model_scores_later_deliveries(spark, sf001, monkeypatch):
    scored = deliveries.churn_delivery_scoring(spark, sf001)
    rows = scored.collect()
    want = duck(sf001).execute(deliveries.DELIVERIES_CTE + "SELECT customerID, CASE WHEN \"Churn\" = 'yes' THEN 1 ELSE 0 END FROM latest").fetchall()
    assert sorted((r["customerID"], r["churn"]) for r in rows) == sorted(want)
    assert all(0 <= r["churn_probability"] <= 1 and r["churn_predicted"] == (r["churn_probability"] > 0.5) for r in rows)
    mean = lambda label: sum(r["churn_probability"] for r in rows if r["churn"] == label) / sum(r["churn"] == label for r in rows)
    assert mean(1) > mean(0) + 0.1

    # Later rows are scored with what was saved: any attempt to fit fails.
    for place in (deliveries.ChurnPreparation, deliveries.model, deliveries.impute):
        for name in ("fit", "train_boosted", "fit_medians"):
            if hasattr(place, name):
                monkeypatch.setattr(place, name, None)
    customers = deliveries.delivered_customers(spark, deliveries.parsed_lines(spark, sf001))
    few = deliveries.churn_rows(customers, "now").limit(3).withColumn("Contract", F.lit("Three year"))
    root = last("churn_delivery_scoring")["model"].rsplit("/models/", 1)[0]
    assert deliveries.score_churn(spark, few, root).count() == 3
    assert last("churn_delivery_scoring")["unseen_levels"]["Contract"] == 3
