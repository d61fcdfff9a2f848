"""Check that every query expressible in SQL returns exactly the same rows as its reference statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stockgap import specs
from stockgap.registry import QUERIES
from tests.compare import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if specs.has_statement(name)]
)
def test_query_matches_reference_sql(spark, sample_dir, messy_dir, empty_dir, name):
    def assert_matches_sql(data_dir):
        expected = run_sql(specs.load_statement(name), data_dir)
        assert expected.num_rows > 0 or data_dir == empty_dir
        assert_same_rows(QUERIES[name](spark, data_dir), expected)

    # Small queries are latency-bound, so check the three datasets concurrently.
    with ThreadPoolExecutor() as pool:
        list(pool.map(assert_matches_sql, [sample_dir, messy_dir, empty_dir]))


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not specs.has_statement(name)]
)
def test_query_without_reference_sql_handles_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
