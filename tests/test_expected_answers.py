"""Test each snapshot query against the reference SQL defined in the same module."""

import inspect

import pytest

from forecourt.queries import (
    dashboards,
    health,
    insights,
    loading,
    market,
    publishing,
    serving,
)
from tests import odd_snapshot
from tests.support import assert_matches_sql

QUERY_CASES = [
    pytest.param(
        getattr(module, query := name.removesuffix("_SQL").lower()), sql, id=query
    )
    for module in (loading, publishing, market, dashboards, serving, health, insights)
    for name, sql in vars(module).items()
    if name.endswith("_SQL")
    and f"\n{name} = " in inspect.getsource(module)
    and name[0] != "_"
]


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def folder(request, data_dir, tmp_path_factory):
    if request.param == "sample":
        return f"{data_dir}/sf0.001"
    write_snapshot = (
        odd_snapshot.write_edge_case_snapshot
        if request.param == "odd"
        else odd_snapshot.write_empty_snapshot
    )
    return write_snapshot(tmp_path_factory.mktemp(request.param))


@pytest.mark.parametrize(("query", "sql"), QUERY_CASES)
def test_query_matches_reference_sql(spark, folder, query, sql):
    assert_matches_sql(query(spark, folder), sql, folder)
