"""Helpers for building test inputs and comparing results."""

import math
import os
from datetime import datetime, timedelta, timezone

import duckdb
import pytest
from pyspark.sql import DataFrame

from chatterscope.plans.sql import build_statement
from chatterscope.sources import schemas

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def require_dataset_dir(name):
    """Return a dataset directory under ``TEST_DATA_DIR``, or skip the test if the variable is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def at(seconds):
    """Convert epoch seconds to a UTC datetime."""
    return EPOCH + timedelta(seconds=seconds)


def normalize_timestamps(value):
    """Recursively convert timestamps to epoch seconds."""
    if isinstance(value, datetime):
        return (
            (value if value.tzinfo else value.replace(tzinfo=timezone.utc)) - EPOCH
        ).total_seconds()
    if isinstance(value, dict):
        return {name: normalize_timestamps(field) for name, field in value.items()}
    if isinstance(value, list):
        return [normalize_timestamps(entry) for entry in value]
    return value


def records(rows):
    """Collect a DataFrame as a list of dicts, or convert any other iterable to a list."""
    return (
        normalize_timestamps(rows.toArrow().to_pylist())
        if isinstance(rows, DataFrame)
        else list(rows)
    )


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(record.values()) for record in records(selected_df)]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _close(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-15, abs_tol=tolerance)
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and all(
            _close(left[name], right[name], tolerance) for name in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _close(a, b, tolerance) for a, b in zip(left, right)
        )
    return left == right


def assert_rows_equal(actual, expected, tolerance=1e-8):
    """Assert that columns and rows match, ignoring row order and comparing floats within a tolerance."""

    def sort_key(record):
        return [
            (
                (2, value)
                if isinstance(value, str)
                else (1, value) if isinstance(value, (int, float)) else (0, 0)
            )
            for value in record.values()
        ]

    actual, expected = (
        sorted(records(rows), key=sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


class SqlTables:
    """DuckDB views over the input tables in a dataset directory."""

    def __init__(self, data_dir):
        self._folder = data_dir
        self._database = duckdb.connect()
        self._database.execute("SET TimeZone = 'UTC'")
        for name in schemas.TABLES:
            path = f"{data_dir}/{name}.parquet"
            if os.path.exists(path):
                self._database.read_parquet(
                    f"{path}/*.parquet" if os.path.isdir(path) else path
                ).create_view(name)

    def with_table(self, name, sql):
        """Return a new instance with the named table replaced by the result of ``sql``."""
        new_tables = SqlTables(self._folder)
        new_tables._database.from_arrow(
            self._database.sql(sql).to_arrow_table()
        ).create_view(name)
        return new_tables

    def run(self, sql):
        return normalize_timestamps(
            self._database.sql(sql).to_arrow_table().to_pylist()
        )

    def expected(self, query):
        return self.run(build_statement(query))


def make_message(
    post_id, received, text, message_id=None, published=None, account="someone"
):
    """Build a ``messages`` row for one delivery of a synthetic post. Times are given in epoch seconds."""
    payload = text.encode() if isinstance(text, str) else text
    message_id = post_id if message_id is None else message_id
    return (
        post_id,
        message_id,
        at(received if published is None else published),
        at(received),
        account,
        payload,
    )


def table(spark, name, rows):
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(rows, schemas.TABLES[name])
