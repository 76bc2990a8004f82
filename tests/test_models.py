"""Model evaluations: exact held-out counts, metrics from the written predictions, better than the majority."""

from __future__ import annotations

import duckdb
import pytest

from prepwright.plans import churn, diabetes
from prepwright.report import last

CASES = [
    (diabetes.diabetes_forest_eval, "screenings", "screening_id", "Outcome = 1", "Outcome"),
    (churn.churn_boosted_eval, "subscribers", "customerID", "Churn = 'Yes'", "Churn"),
]


@pytest.mark.parametrize("job,table,key,positive,label", CASES, ids=["diabetes", "churn"])
def test_evaluation(spark, sf001, job, table, key, positive, label):
    got = job(spark, sf001).first()
    held = f"CAST(('0x' || substr(md5('17:' || CAST({key} AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.30"
    n, pos = duckdb.connect().execute(
        f"SELECT count(*), count(*) FILTER (WHERE {positive}) FROM read_parquet('{sf001}/{table}.parquet') "
        f"WHERE {held}").fetchone()
    assert (got["n_test"], got["n_test_positive"]) == (n, pos)

    pred = spark.read.parquet(last(job.__name__)["predictions"]).toPandas()
    y = (pred[label] == 1) if pred[label].dtype != object else (pred[label] == "Yes")
    p = pred["prediction"] == 1
    tp, fp = int((y & p).sum()), int((~y & p).sum())
    tn, fn = int((~y & ~p).sum()), int((y & ~p).sum())
    assert len(pred) == n
    assert got["accuracy"] == pytest.approx((tp + tn) / n)
    assert got["recall"] == pytest.approx(tp / (tp + fn))
    assert got["precision"] == pytest.approx(tp / (tp + fp))
    assert got["auc"] == pytest.approx((tp / (tp + fn) + tn / (tn + fp)) / 2)
    assert got["accuracy"] > max(pos, n - pos) / n
