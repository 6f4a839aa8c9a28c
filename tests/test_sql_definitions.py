"""Tests that named queries match the results of their SQL definitions in DuckDB."""

import pytest

from feedgauge.plans.catalog import get_named_queries, load_sql_definitions
from tests.comparing import assert_matches_sql

QUERIES = get_named_queries()
DEFINITIONS = load_sql_definitions()


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_on_sample_tables(spark, sample_folder, name):
    assert (
        assert_matches_sql(
            QUERIES[name](spark, sample_folder), DEFINITIONS[name], sample_folder
        )
        > 0
    )


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(DEFINITIONS)))
def test_query_without_sql_definition_handles_empty_tables(spark, empty_folder, name):
    fixed_grid_row_counts = {
        "metric_forecast": 5 * 672,
        "incident_classifier": 2 * 1344,
    }
    assert QUERIES[name](
        spark, empty_folder
    ).toArrow().num_rows == fixed_grid_row_counts.get(name, 0)
