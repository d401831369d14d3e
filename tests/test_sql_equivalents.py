"""Tests that every exact query returns the same rows as its SQL equivalent."""

import pytest

from tests.support import get_all_queries, assert_same_rows, run_sql
from visitcast.queries.equivalents import load_equivalent_sql, list_sql_queries

QUERIES = get_all_queries()


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_same_rows(
        QUERIES[name](spark, sample_dir), run_sql(sample_dir, load_equivalent_sql(name))
    )


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_sql_on_edge_case_tables_with_many_partitions(
    spark, awkward_dir, many_tasks, name
):
    expected = run_sql(awkward_dir, load_equivalent_sql(name))
    assert expected
    assert_same_rows(QUERIES[name](spark, awkward_dir), expected)
