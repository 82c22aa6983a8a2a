"""Tests comparing each catalog query with its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from loanlens.queries.catalog import all_queries
from tests.support import (
    assert_same_rows,
    delivery_plans,
    large_data_plans,
    physical_plan,
    run_sql,
    written_plans,
)

QUERIES = all_queries()
SLOW_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)
CASES = {
    "small tables": ("sample_extract", nullcontext),
    "small deliveries": ("awkward_extract", delivery_plans),
    "large tables": ("awkward_extract", large_data_plans),
    "no rows": ("empty_extract", nullcontext),
}


@pytest.fixture(scope="module", params=CASES)
def runs(request, spark):
    """Return the extract path, a (plan, rows) future per query, and the captured write plans."""
    fixture_name, plan_settings = CASES[request.param]
    extract_dir = request.getfixturevalue(fixture_name)

    def run_query(query):
        result_df = query.run(spark, extract_dir)
        return physical_plan(result_df), result_df.toArrow()

    with plan_settings(spark), written_plans() as write_plans, ThreadPoolExecutor(
        6
    ) as pool:
        return (
            extract_dir,
            {name: pool.submit(run_query, query) for name, query in QUERIES.items()},
            write_plans,
        )


def find_slow_operators(*plans):
    return [
        operator
        for operator in SLOW_OPERATORS
        if any(operator in plan for plan in plans)
    ]


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_and_avoids_slow_operators(runs, name):
    extract_dir, futures, _ = runs
    plan, rows = futures[name].result()
    assert not find_slow_operators(plan)
    if QUERIES[name].sql:
        assert_same_rows(rows, run_sql(extract_dir, QUERIES[name].sql))


def test_write_plans_avoid_slow_operators(runs):
    *_, write_plans = runs
    assert write_plans and not find_slow_operators(*write_plans)
