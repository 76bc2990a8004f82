"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from prepwright.plans import answers, applications, charge_history, churn, deliveries, diabetes, diamonds, lof, neighbors, passengers, review_matrix, reviews, survey
from prepwright.streaming import reviews as review_streams

from .compare import assert_same_rows, duck

MODULES = [survey, review_matrix, answers, charge_history, applications, diamonds, lof, passengers, neighbors, churn, deliveries, diabetes, reviews, review_streams]

CASES = []
for module in MODULES:
    for attr in dir(module):
        if attr.endswith("_SQL") and not attr.startswith("_"):
            name = attr[: -len("_SQL")].lower()
            if hasattr(module, name):
                CASES.append(pytest.param(module, name, attr, id=name))


@pytest.mark.parametrize("module,name,attr", CASES)
def test_query_matches_reference_sql(spark, sf001, module, name, attr):
    result = getattr(module, name)(spark, sf001)
    ref = duck(sf001).execute(getattr(module, attr))
    ref_cols = [d[0] for d in ref.description]
    ref_rows = ref.fetchall()
    assert [c.lower() for c in result.columns] == [c.lower() for c in ref_cols]
    assert_same_rows(result.collect(), ref_rows, result.columns)
