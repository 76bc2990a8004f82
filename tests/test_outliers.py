"""Outlier filters treat NaN like NULL: never an outlier, never dropped."""

from __future__ import annotations

from prepwright.operators import outliers


def test_outlier_filters_with_odd_values(spark):
    rows = [(i, float(i)) for i in range(1, 21)] + [(21, float("nan")), (22, None), (23, 1000.0), (24, -1000.0)]
    df = spark.createDataFrame(rows, "id long, v double")
    fence = outliers.fit_fences(df, ["v"])["v"]
    assert (fence.q1, fence.q3) == (5.25, 15.75)
    assert sorted(r["id"] for r in outliers.outlier_rows(df, "v", fence).collect()) == [23, 24]
    kept = sorted(r["id"] for r in outliers.remove_outliers(df, {"v": fence}).collect())
    assert kept == list(range(1, 23))
