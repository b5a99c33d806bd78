"""Compare the built-in queries with their DuckDB SQL equivalents."""

import duckdb
import pytest

from tests.llm.corpus import sort_rows
from tickloom.llm import queries, queries_sql

SQL_BY_QUERY = {
    queries.license_report: queries_sql.LICENSE_BASE,
    queries.quality_report: queries_sql.QUALITY_BASE,
    queries.exact_duplicate_groups: queries_sql.EXACT_DUPLICATE_GROUPS,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.top_collocations: queries_sql.TOP_COLLOCATIONS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_duckdb_sql(spark, medium_data, query):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS SELECT * FROM '{medium_data}/documents.parquet'"
        )
        expected = connection.sql(SQL_BY_QUERY[query])
        assert sort_rows(
            query(spark, medium_data).select(expected.columns).collect()
        ) == sort_rows(expected.fetchall())
