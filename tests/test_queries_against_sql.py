"""Test that every query with a SQL equivalent returns the same rows as DuckDB."""

import pytest

from chatterscope.plans.catalog import QUERIES
from chatterscope.plans.sql import list_sql_queries
from tests.odd_tables import SYNTHETIC
from tests.support import assert_rows_equal

DATASETS = [SYNTHETIC, "sf0.001"]


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(spark, data_dir, tables, name):
    assert_rows_equal(QUERIES[name](spark, data_dir), tables.expected(name))
