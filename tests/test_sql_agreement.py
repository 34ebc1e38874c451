"""Check that every query with a reference SQL definition returns the same result as that SQL."""

import pytest

from tenantferry.catalog import discover_queries
from tests.compare import assert_matches_sql, sql_of


@pytest.mark.parametrize("query", list(filter(sql_of, discover_queries().values())))
@pytest.mark.parametrize("data", ["small", "tangled", "empty"])
def test_query_matches_reference_sql(spark, data_dirs, data, query):
    assert_matches_sql(query(spark, data_dirs[data]), sql_of(query), data_dirs[data])
