"""Deduplication, late-data metrics and message archiving for at-least-once delivery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    min_by,
    percentile_approx,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from chatterscope.functions.windows import (
    MINUTE,
    SlidingWindows,
    floor_time,
    millis_between,
)

# Allowed lateness: how long a publish-time window accepts posts after it ends.
GRACE_SECONDS = 10

# Accuracy for percentile_approx. The rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 2_000


def get_first_deliveries(
    posts: DataFrame, *aggregates: Column, among: Column | None = None
) -> DataFrame:
    """Deduplicate by ``message_id``, keeping the earliest post and breaking ties by lowest ``post_id``.

    If ``among`` is given, only rows matching it can be kept. ``aggregates`` always cover all of a message's posts.
    """
    agg_cols = posts.select(*aggregates).columns
    value_cols = [
        name for name in posts.columns if name not in ("message_id", *agg_cols)
    ]
    arrival_order = struct("received_at", "post_id")
    first_delivery = min_by(
        struct(*value_cols),
        arrival_order if among is None else when(among, arrival_order),
    )
    deduplicated = posts.groupBy("message_id").agg(
        first_delivery.alias("_first"), *aggregates
    )
    return deduplicated.select("message_id", "_first.*", *agg_cols)


def _count_missed_windows(windows: SlidingWindows, grace_seconds: int) -> Column:
    first_expected_end = windows.span("published_at")["first_end"]
    first_open_end = windows.open_span("published_at", "received_at", grace_seconds)[
        "first_end"
    ]
    return (
        least(first_open_end - first_expected_end, lit(windows.length)) / windows.slide
    ).cast("int")


def missed_windows(
    posts: DataFrame, windows: SlidingWindows, grace_seconds: int = GRACE_SECONDS
) -> DataFrame:
    """Return the posts that arrived too late for at least one of their publish-time windows."""
    missed_windows = _count_missed_windows(windows, grace_seconds)
    return posts.where(missed_windows > 0).select(
        "post_id",
        "message_id",
        millis_between("published_at", "received_at").alias("lag_ms"),
        missed_windows.alias("missed_windows"),
        timestamp_seconds(windows.span("published_at")["first_end"]).alias(
            "first_missed_end"
        ),
    )


def compute_loss_by_grace_period(
    posts: DataFrame, windows: SlidingWindows, grace_periods: Sequence[int]
) -> DataFrame:
    """For each grace period, compute how many posts miss any or all windows, and the fraction of windows missed."""

    def build_loss_metrics(grace_seconds: int) -> Column:
        missed_windows = _count_missed_windows(windows, grace_seconds)
        return struct(
            lit(grace_seconds).alias("grace_seconds"),
            count("*").alias("posts"),
            count_if(missed_windows > 0).alias("late_posts"),
            count_if(missed_windows == windows.per_post).alias("lost_posts"),
            (avg(missed_windows) / windows.per_post).alias("missed_share"),
        )

    return posts.agg(
        array(*map(build_loss_metrics, grace_periods)).alias("losses")
    ).select(inline("losses"))


def estimate_lag_quantiles(
    messages: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles and the exact maximum of delivery lag for each arrival minute."""
    lag = millis_between("published_at", "received_at")
    quantiles = percentile_approx(
        lag, [percent / 100 for percent in percentiles], QUANTILE_ACCURACY
    )
    return messages.groupBy(
        floor_time("received_at", MINUTE).alias("minute_start")
    ).agg(
        count("*").alias("deliveries"),
        *(
            quantiles[i].alias(f"p{percent}_ms")
            for i, percent in enumerate(percentiles)
        ),
        F.max(lag).alias("max_ms"),
    )


def count_by_publish_minute(
    posts: DataFrame, grace_seconds: int = GRACE_SECONDS
) -> DataFrame:
    """Count total, ``matching`` and late posts for each publish minute."""
    minute = floor_time("published_at", MINUTE)
    is_late = (
        unix_seconds("received_at") >= unix_seconds(minute) + MINUTE + grace_seconds
    )
    return posts.groupBy(minute.alias("minute_start")).agg(
        count("*").alias("message_count"),
        count_if("matching").alias("matching_count"),
        count_if(is_late).alias("late_count"),
    )


def compute_time_boundaries(
    df: DataFrame, time_col: str, num_periods: int
) -> list[int]:
    """Return the boundaries, in epoch microseconds, of ``num_periods`` consecutive periods with similar row counts."""
    if num_periods < 1:
        raise ValueError("there must be at least one slice")
    if num_periods == 1:
        return []
    fractions = [i / num_periods for i in range(1, num_periods)]
    accuracy = max(QUANTILE_ACCURACY, 10 * num_periods)
    return df.select(
        percentile_approx(unix_micros(time_col), fractions, accuracy)
    ).first()[0] or [0] * len(fractions)


def get_period_index(
    time_col: str, boundaries: Sequence[int], offset: int = 0
) -> Column:
    """Build a binary search expression that counts the boundaries at or before a timestamp."""
    if not boundaries:
        return lit(offset)
    mid = len(boundaries) // 2
    left_branch = when(
        unix_micros(time_col) < boundaries[mid],
        get_period_index(time_col, boundaries[:mid], offset),
    )
    return left_branch.otherwise(
        get_period_index(time_col, boundaries[mid + 1 :], offset + mid + 1)
    )


def split_by_time(df: DataFrame, time_col: str, num_periods: int) -> list[DataFrame]:
    """Split a DataFrame into ``num_periods`` consecutive periods of similar size. Equal timestamps stay together."""
    past_boundary = [
        col(time_col) >= timestamp_micros(lit(boundary))
        for boundary in compute_time_boundaries(df, time_col, num_periods)
    ]
    return [
        df.where(started & ~ended)
        for started, ended in zip(
            [lit(True), *past_boundary], [*past_boundary, lit(False)]
        )
    ]
