"""Test that every query with a reference SQL statement returns the same rows as that statement."""

import pytest

from tengen.plans.catalog import QUERIES, get_reference_sql
from tests.compare import assert_rows_equal, run_sql


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    expected = run_sql(get_reference_sql(name), data_dir)
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, expected)
