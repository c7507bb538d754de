"""Test that every query with DuckDB reference SQL returns exactly the same rows as that SQL."""

import pytest

from pagekin.llm import queries
from tests.support import assert_same_rows, run_sql, get_reference_sql

QUERIES_WITH_SQL = [
    queries.near_duplicate_groups,
    queries.quantized_neighbors,
    queries.repeated_passage_removal,
    queries.exact_neighbors,
    queries.filter_interactions,
    queries.vector_codes,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_sample_data(spark, sample_dir, query):
    assert_same_rows(
        query(spark, sample_dir), run_sql(sample_dir, get_reference_sql(query))
    )
