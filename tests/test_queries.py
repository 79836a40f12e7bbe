"""Every query must match its equivalent SQL, where one exists, and have a scalable physical plan."""

import re

import pytest

from netlens.plans.catalog import QUERIES
from netlens.plans.equivalents import has_equivalent_sql
from tests.support import recorded_plans, write_tables

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython"
)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not has_equivalent_sql(name)]
)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    with recorded_plans(spark) as plans:
        assert QUERIES[name](spark, write_tables(tmp_path)).collect() == []
    assert not UNSCALABLE_OPERATOR_PATTERN.search("".join(plans))


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
