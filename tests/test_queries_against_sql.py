"""Test that every query with reference SQL matches the DuckDB result."""

import pytest

from tallyline.queries.catalog import QUERIES, get_query_description, get_query_sql
from tallyline.session import in_parallel
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize("name", [name for name in QUERIES if get_query_sql(name)])
def test_query_matches_sql_on_sample_edge_case_and_empty_tables(
    spark, name, sample_dir, awkward_dir, empty_dir
):
    def compare(data_dir):
        try:
            assert_matches_sql(
                QUERIES[name](spark, data_dir), get_query_sql(name), data_dir
            )
        except AssertionError as exc:
            raise AssertionError(f"on {data_dir}") from exc

    in_parallel(spark, compare, [sample_dir, awkward_dir, empty_dir])


def test_every_query_has_a_description():
    assert all(get_query_description(name).endswith(".") for name in QUERIES)
