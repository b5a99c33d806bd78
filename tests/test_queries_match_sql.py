"""Compare each built-in query with its DuckDB reference SQL, where one exists."""

import importlib
import importlib.util

import pytest

from tests.comparing import assert_same_rows, run_duckdb_query
from tests.odd_tables import write_edge_case_tables
from tickloom.plans.catalog import all_queries


def get_reference_sql(query):
    module_name = f"{query.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), query.__name__.upper(), None
    )


QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def odd_data(spark, medium_data, tmp_path_factory):
    return write_edge_case_tables(medium_data, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module")
def results(spark, odd_data, run_side_by_side):
    return run_side_by_side(
        lambda name: QUERIES_WITH_SQL[name](spark, odd_data).toArrow()
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, odd_data, name):
    expected = run_duckdb_query(get_reference_sql(QUERIES_WITH_SQL[name]), odd_data)
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)
