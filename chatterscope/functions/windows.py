"""Sliding-window arithmetic in epoch seconds, independent of the session time zone.

A row's windows are consecutive, so they are represented as a *span* from ``first_end`` to ``last_end``.
Jobs pre-aggregate by span, then explode the much smaller result into one row per window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    make_dt_interval,
    pmod,
    replace,
    sequence,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

SPAN_COLUMNS = ("first_end", "last_end")
MINUTE = 60
HOUR = 3_600
DAY = 86_400


def floor_seconds(timestamp: Column | str, step: int) -> Column:
    """Convert a timestamp to epoch seconds, rounded down to a multiple of ``step``."""
    seconds = unix_seconds(timestamp)
    return seconds - pmod(seconds, lit(step))


def floor_time(timestamp: Column | str, step: int) -> Column:
    """Round a timestamp down to a multiple of ``step`` seconds since the epoch."""
    return timestamp_seconds(floor_seconds(timestamp, step))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole milliseconds from ``start`` to ``end``, rounded towards negative infinity."""
    micros = unix_micros(end) - unix_micros(start)
    return call_function("div", micros - pmod(micros, lit(1_000)), lit(1_000))


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC with second precision, e.g. ``2025-03-04T00:01:20Z``."""
    since_epoch = make_dt_interval(secs=unix_seconds(timestamp))
    utc_string = (expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).cast(
        "string"
    )
    return concat(replace(utc_string, lit(" "), lit("T")), lit("Z"))


def clip_spans(df: DataFrame, min_end: int, max_end: int) -> DataFrame:
    """Clip each span to window ends in ``[min_end, max_end]``, dropping rows that do not overlap the range."""
    overlapping_df = df.where(
        (col("last_end") >= min_end) & (col("first_end") <= max_end)
    )
    return overlapping_df.withColumns(
        {
            "first_end": greatest("first_end", lit(min_end)),
            "last_end": least("last_end", lit(max_end)),
        }
    )


@dataclass(frozen=True)
class SlidingWindows:
    """Windows of ``length`` seconds that end at every multiple of ``slide``. The end is exclusive."""

    length: int = 60
    slide: int = 20

    def __post_init__(self) -> None:
        if self.length <= 0 or self.slide <= 0:
            raise ValueError("window length and slide must be positive")
        if self.length % self.slide:
            raise ValueError(
                f"window length {self.length} is not a multiple of the slide {self.slide}"
            )

    @property
    def per_post(self) -> int:
        """The number of windows that contain any given timestamp."""
        return self.length // self.slide

    def span(self, timestamp: Column | str) -> dict[str, Column]:
        """Return the span of the windows that contain a timestamp, as a mapping for ``withColumns``."""
        start = floor_seconds(timestamp, self.slide)
        return {"first_end": start + self.slide, "last_end": start + self.length}

    def open_span(
        self, timestamp: Column | str, arrival_time: Column | str, grace_seconds: int
    ) -> dict[str, Column]:
        """Return the ``span``, excluding windows that ended at least ``grace_seconds`` before ``arrival_time``.

        If no window remains, ``first_end`` is greater than ``last_end``.
        """
        span = self.span(timestamp)
        first_open_end = self.span(
            timestamp_seconds(unix_seconds(arrival_time) - grace_seconds)
        )["first_end"]
        return {**span, "first_end": greatest(span["first_end"], first_open_end)}

    def expand(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per window in its span, adding ``window_end`` as a timestamp."""
        window_ends = explode(sequence("first_end", "last_end", lit(self.slide)))
        return df.withColumn("window_end", window_ends).withColumn(
            "window_end", timestamp_seconds("window_end")
        )
