"""Test each sketch's error bound on inputs far larger than its capacity. All posts are synthetic."""

import pytest

from chatterscope.functions.windows import SlidingWindows
from chatterscope.operators import cluster_quality, deliveries, terms
from chatterscope.streaming.counts import WindowReach
from chatterscope.streaming.replay import replay
from tests.support import collect_sorted_tuples

ROWS = 100_000


@pytest.fixture
def numbers(spark):
    """A DataFrame whose ``value`` column is a permutation of ``range(ROWS)``."""
    return spark.range(0, ROWS, numPartitions=2).selectExpr(
        "id", f"id * 7919 % {ROWS} AS value"
    )


def test_heavy_hitters(numbers):
    term_expr = "CASE WHEN value < 510 THEN 'heavy' WHEN value < 900 THEN 'light' ELSE string(value) END"
    result_df = terms.find_heavy_hitters(
        numbers.selectExpr(f"array({term_expr}) AS terms")
    )
    assert collect_sorted_tuples(result_df) == [
        ("heavy", pytest.approx(510, abs=0.001 * ROWS), ROWS)
    ]


def test_distance_and_lag_quantiles(numbers):
    tolerance = 0.002 * ROWS + 1
    assignments_df = numbers.selectExpr("0L AS cluster_id", "value AS sq_dist")
    (distances,) = collect_sorted_tuples(
        cluster_quality.distance_quantiles(assignments_df)
    )
    assert distances[2:] == pytest.approx((50_000, 90_000, 99_000), abs=tolerance)
    messages_df = numbers.selectExpr(
        "timestamp_millis(-value) AS published_at", "timestamp_millis(0) AS received_at"
    )
    (lags,) = collect_sorted_tuples(
        deliveries.estimate_lag_quantiles(messages_df), "p50_ms", "p95_ms", "p99_ms"
    )
    assert lags == pytest.approx((50_000, 95_000, 99_000), abs=tolerance)


def test_distinct_accounts_and_hashtags(spark, folder, numbers):
    time_exprs = [
        f"timestamp_seconds(id % 40) AS {name}"
        for name in ("published_at", "received_at")
    ]
    content_exprs = (
        "string(value) AS account",
        "binary(concat('#t', id % 49999)) AS payload",
    )
    job = WindowReach(spark, folder, SlidingWindows(40, 20))
    replay(
        numbers.selectExpr(
            "id AS post_id", "id AS message_id", *time_exprs, *content_exprs
        ),
        job,
    )
    assert collect_sorted_tuples(job.table.read([40])) == [
        (40, ROWS, pytest.approx(ROWS, rel=0.05), pytest.approx(49_999, rel=0.05))
    ]
