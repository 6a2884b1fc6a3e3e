"""Check that every query with a reference SQL definition returns the same rows as that SQL."""

import inspect

import pytest

from aidlens.cli import QUERIES
from aidlens.session import temporary_settings
from tests.support import assert_matches_sql, physical_plan, run_queries

SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := vars(inspect.getmodule(query)).get(f"{name.upper()}_SQL"))
}


@pytest.fixture(
    scope="module",
    params=[("small_dir", "10m"), ("odd_dir", "-1"), ("empty_dir", "10m")],
    ids=["sample tables", "odd rows with the joins of large tables", "empty tables"],
)
def run(spark, request):
    fixture_name, broadcast_threshold = request.param
    data_dir = request.getfixturevalue(fixture_name)
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
    ):
        return data_dir, run_queries(spark, {QUERIES[name]: data_dir for name in SQL})


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(run, name):
    data_dir, futures = run
    query_df, rows = futures[name].result()
    assert_matches_sql(rows, SQL[name], data_dir)
    plan = physical_plan(query_df)
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]
