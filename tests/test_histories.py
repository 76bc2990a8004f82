"""Charge histories, clean answers and the sparse review matrix on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from prepwright.plans import charge_history, churn, review_matrix
from prepwright.plans.answers import fold
from prepwright.plans.churn import COLUMNS, CORRECTION_SCHEMA, SUBSCRIBER_SCHEMA


def _day(n: int) -> dt.datetime:
    return dt.datetime(2026, 1, n)


def _export(customer: str, day: int, monthly: float, total: str | None, tenure: int = 5, contract: str = "One year") -> tuple:
    row = dict.fromkeys(COLUMNS, "No") | {"customerID": customer, "gender": "Male", "SeniorCitizen": 0, "tenure": tenure, "Contract": contract,
                                          "MonthlyCharges": monthly, "TotalCharges": total, "exported_at": _day(day)}
    return tuple(row[c] for c in COLUMNS)


def test_charge_history(spark):
    exports = [_export("a", 2, 10.0, "50"), _export("a", 2, 10.0, "50"), _export("a", 9, 12.0, None), _export("b", 3, 7.0, "7"),
               _export("b", 4, -1.0, "8"), _export("c", 1, 1.0, "1", tenure=2), _export("c", 1, 9.0, "1", tenure=1)]
    corrections = [(1, "a", _day(1), 99.0, None, None, ""), (2, "a", _day(5), None, None, " TWO year ", ""), (3, "a", _day(6), -5.0, "1,0", "x", ""),
                   (4, "a", _day(9), 13.0, None, None, ""), (5, "zz", _day(9), 1.0, None, None, ""), (4, "a", _day(9), 13.0, None, None, "")]
    events = charge_history.charge_events(spark.createDataFrame(exports, SUBSCRIBER_SCHEMA), spark.createDataFrame(corrections, CORRECTION_SCHEMA))
    want = [("a", _day(2), _day(5), 10.0, 50.0, "one year"), ("a", _day(5), _day(9), 10.0, 50.0, "two year"),
            ("a", _day(9), None, 13.0, None, "one year"), ("b", _day(3), None, 7.0, 7.0, "one year"), ("c", _day(1), None, 1.0, 1.0, "one year")]
    for rows_per_range in (1_000_000, 2):  # one range, and ranges that cut through a customer
        got = charge_history.charge_periods(events, rows_per_range).collect()
        assert sorted(map(tuple, got), key=lambda r: r[:2]) == want
    assert charge_history.charge_periods(events.limit(0)).isEmpty()


def test_folded_spellings():
    assert {fold(x) for x in (" LİSE", "lise ", "Lıse", "LISE")} == {"lise"}
    assert fold("ÜNİVERSİTE") == fold("Universite") == "universite"
    assert fold("") == ""


def test_later_reviews_use_what_was_fitted(spark, tmp_path):
    schema = ("review_id long, course_id long, rating double, review_time string, progress double, questions_asked double, "
              "questions_answered double")
    first = [(1, 10, 4.0, "2024-01-01", 0.0, 1.0, None), (2, 20, 0.5, "2025-02-03 10:00:00", 50.0, None, None),
             (2, 20, 0.5, "2025-02-03 10:00:00", 50.0, None, None), (3, 20, None, "2020-02-03", 900.0, 1.0, None)]
    spark.createDataFrame(first, schema).write.parquet(str(tmp_path / "course_reviews.parquet"))
    got = {tuple(r) for r in review_matrix.review_training_matrix(spark, str(tmp_path)).collect()}
    assert got == {(1, "rating", 4.0), (2, "rating", 0.5), (2, "course_id_20", 1.0), (2, "year_2025", 1.0), (2, "month_2", 1.0), (2, "progress", 1.0)}
    later = spark.createDataFrame([(7, 20, 3.0, None, None, 5.0, 1.0), (8, 99, 3.0, "2030-02-01", 100.0, 5.0, 1.0)], schema)
    rows = {r["review_id"]: {tuple(f) for f in r["features"]} for r in review_matrix.prepare_later_reviews(spark, str(tmp_path), later).collect()}
    assert rows == {7: {("course_id_20", 1.0), ("progress", 0.5)}, 8: {("month_2", 1.0), ("progress", 2.0)}}


def test_withdrawn_correction_brings_the_old_value_back(spark, tmp_path):
    def charges(corrections: list) -> dict:
        spark.createDataFrame(corrections, CORRECTION_SCHEMA).write.mode("overwrite").parquet(str(tmp_path / "charge_corrections.parquet"))
        return {r["customerID"]: r["MonthlyCharges"] for r in churn.charge_correction_upsert(spark, str(tmp_path)).collect()}

    spark.createDataFrame([_export("a", 2, 10.0, "50"), _export("b", 2, 20.0, "50")], SUBSCRIBER_SCHEMA).write.parquet(str(tmp_path / "subscribers.parquet"))
    assert charges([(1, "a", _day(5), 11.0, None, None, "")]) == {"a": 11.0, "b": 20.0}
    assert charges([]) == {"a": 10.0, "b": 20.0}
