"""Check that each query with a SQL definition returns exactly the same rows as that definition."""

import pytest

from curbflow.definitions import load_sql_definitions
from curbflow.registry import discover_queries
from tests.comparison import assert_same_rows, run_sql

QUERIES = discover_queries()
DEFINITIONS = load_sql_definitions()


@pytest.mark.parametrize("name", [name for name in QUERIES if name in DEFINITIONS])
def test_query_matches_sql_definition(spark, data_dir, name):
    expected = run_sql(DEFINITIONS[name], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, data_dir), expected)
