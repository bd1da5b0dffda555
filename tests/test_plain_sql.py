"""Check that each named query with a plain SQL equivalent returns the same rows as that SQL."""

from importlib.resources import files

import pytest

from tallyhouse.named_queries import get_named_queries
from tallyhouse.plain_sql import get_equivalent_sql
from tests.support import assert_same_rows, run_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in get_named_queries().items()
    if get_equivalent_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(spark, odd_data, name):
    query = QUERIES_WITH_SQL[name]
    assert_same_rows(
        query(spark, odd_data), run_sql(odd_data, get_equivalent_sql(query))
    )
