"""Ordered fills across many ranges and exact quantiles match SQL."""

from __future__ import annotations

import pytest

from prepwright.operators import impute, quantiles
from prepwright.plans import survey

from .compare import assert_same_rows, duck


@pytest.mark.parametrize("direction,sql", [("forward", survey.FILL_FORWARD_SQL),
                                           ("backward", survey.FILL_BACKWARD_SQL)])
def test_ordered_fill_across_many_ranges(spark, sf001, direction, sql):
    df = spark.read.parquet(f"{sf001}/respondents.parquet").select("respondent_id", "departman")
    # About 30 ranges of 50 rows: department gaps run across range edges and whole ranges.
    out = impute.fill_ordered(df, "respondent_id", ["departman"], direction, rows_per_range=50)
    assert_same_rows(out.collect(), duck(sf001).execute(sql).fetchall())


@pytest.mark.parametrize("direction", ["forward", "backward"])
def test_ordered_fill_keeps_its_value_from_row_to_row(spark, direction):
    """A frame that ends at the last row would be read again for every row, so a long range would take quadratic time."""
    df = spark.range(300_000).selectExpr("id", "CASE WHEN id % 1000 = 500 THEN id END AS v")
    out = impute.fill_ordered(df, "id", ["v"], direction)
    assert "unboundedfollowing" not in out._jdf.queryExecution().toString().lower()
    step = "floor((id - 500) / 1000)" if direction == "forward" else "ceil((id - 500) / 1000)"
    assert out.where(f"NOT v <=> CASE WHEN {step} BETWEEN 0 AND 299 THEN {step} * 1000 + 500 END").isEmpty()


PROBS = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]


@pytest.mark.parametrize("accuracy,slack", [(100_000, 3.0), (1000, 3.0), (1000, 1e-3)])
def test_exact_quantiles(spark, sf001, accuracy, slack):
    df = spark.read.parquet(f"{sf001}/course_reviews.parquet")
    cols = ["rating", "progress", "questions_asked"]
    got = quantiles.column_quantiles(df, cols, PROBS, accuracy, slack)
    con = duck(sf001)
    for c in cols:
        want = con.execute(f"SELECT {', '.join(f'quantile_cont({c}, {q})' for q in PROBS)} "
                           f"FROM course_reviews").fetchone()
        assert got[c] == pytest.approx(list(want), rel=1e-12), c


def test_exact_quantiles_of_few_values(spark):
    df = spark.createDataFrame([(4.0, None, 7), (1.0, None, None), (float("nan"), None, None)], "a double, b double, c int")
    assert quantiles.column_quantiles(df, ["a", "b", "c"], [0.0, 0.25, 0.75, 1.0]) == {
        "a": [1.0, 1.75, 3.25, 4.0], "b": [None] * 4, "c": [7.0] * 4}


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_grouped_quantiles_with_a_hot_group(spark, sf001, limit):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    try:
        df = spark.read.parquet(f"{sf001}/course_reviews.parquet").dropDuplicates(["review_id"])
        out = quantiles.grouped_quantiles(df, ["course_id"], "progress", [0.5, 0.9])
        rows = [(r["course_id"], r["q"], r["value"]) for r in out.collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    want = [row for q in (0.5, 0.9) for row in duck(sf001).execute(
        f"SELECT course_id, {q}::DOUBLE, quantile_cont(progress, {q}) FROM (SELECT DISTINCT ON (review_id) * FROM course_reviews) "
        "WHERE progress IS NOT NULL AND course_id IS NOT NULL GROUP BY course_id").fetchall()]
    assert_same_rows(rows, want)
