"""Queries over stored snapshots, which have wall-clock timestamps and may include duplicate writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_position,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    inline,
    lit,
    max_by,
    nullif,
    posexplode,
    size,
    struct,
    unix_seconds,
    when,
)

from chatterscope.functions.windows import (
    HOUR,
    SlidingWindows,
    floor_seconds,
    floor_time,
)
from chatterscope.operators.ranking import get_top_n, with_previous_value

SLIDE = SlidingWindows().slide
RUN_WINDOW_KEYS = ["run_id", "window_end"]
NO_HASHTAGS_MESSAGE = "No trending hashtags to show yet."


def _latest_by_write_time(*columns: str) -> Column:
    return max_by(struct(*columns), struct("stored_at", "snapshot_id"))


def get_latest_snapshots(snapshots: DataFrame, limit: int = 1) -> DataFrame:
    """Return the latest snapshots across all runs, ranked by ``recency``."""
    return get_top_n(
        snapshots, [desc("stored_at"), desc("snapshot_id")], limit, "recency"
    )


def get_latest_per_run(snapshots: DataFrame, entries_col: str) -> DataFrame:
    """Return the ``stored_at`` and entries of each run's latest snapshot."""
    latest = snapshots.groupBy("run_id").agg(
        _latest_by_write_time("stored_at", entries_col).alias("latest")
    )
    return latest.select("run_id", "latest.*")


def explode_entries(snapshots: DataFrame, entries_col: str) -> DataFrame:
    """Explode an array column into one row per entry, with its fields and its one-based position as ``place``."""
    other_cols = [name for name in snapshots.columns if name != entries_col]
    exploded = snapshots.select(
        *other_cols, posexplode(entries_col).alias("position", "entry")
    )
    return exploded.select(*other_cols, (col("position") + 1).alias("place"), "entry.*")


def format_hashtag_page(snapshot: DataFrame) -> DataFrame:
    """Return a snapshot's ranked hashtags, with the display text for the result page as ``item``."""
    item = concat("name", lit(" ("), col("occurrences").cast("string"), lit(")"))
    return explode_entries(snapshot, "hashtags").withColumn("item", item)


def with_window_end(snapshots: DataFrame, slide: int = SLIDE) -> DataFrame:
    """Add ``window_end`` by flooring ``stored_at`` to the slide interval."""
    return snapshots.withColumn("window_end", floor_time("stored_at", slide))


def deduplicate_snapshots(
    snapshots: DataFrame, entries_col: str, *aggregates: Column
) -> DataFrame:
    """Keep the latest snapshot per run and ``window_end``, computing any ``aggregates`` over all of its writes."""
    latest = _latest_by_write_time("snapshot_id", "stored_at", entries_col)
    deduplicated = snapshots.groupBy(RUN_WINDOW_KEYS).agg(
        latest.alias("kept"), *aggregates
    )
    return deduplicated.select(
        *RUN_WINDOW_KEYS, "kept.*", *snapshots.select(*aggregates).columns
    )


def find_gaps(snapshots: DataFrame, slide: int = SLIDE) -> DataFrame:
    """Find gaps of one or more windows for which a run stored no snapshot."""
    window_ends = (
        with_window_end(snapshots, slide)
        .select("run_id", col("window_end").alias("first_after"))
        .distinct()
    )
    missed_windows = (
        (unix_seconds("first_after") - unix_seconds("last_before")) / slide
    ).cast("bigint") - 1
    return (
        with_previous_value(
            window_ends, ["run_id"], "first_after", "first_after", "last_before"
        )
        .select(
            "run_id",
            "last_before",
            "first_after",
            missed_windows.alias("missed_windows"),
        )
        .where(col("missed_windows") > 0)
    )


def compute_lifetimes(deduplicated: DataFrame) -> DataFrame:
    """Compute the window count, window range and distinct cluster count for each run and representative tweet.

    Two distinct counts would shuffle each tweet up to six times. Instead, only a tweet's first row in each window is
    counted, which needs no shuffle after ``deduplicate_snapshots``, and a run's few cluster ids are collected in a set.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*RUN_WINDOW_KEYS, "tweet").orderBy("cluster_id")
    )
    # collect_set alone does not deduplicate NaN values.
    cluster_ids = array_distinct(collect_set("cluster_id"))
    return (
        deduplicated.select(*RUN_WINDOW_KEYS, inline("clusters"))
        .where(col("tweet").isNotNull())
        .withColumn("counted_window", when(row_number == 1, col("window_end")))
        .groupBy("run_id", "tweet")
        .agg(
            count("counted_window").alias("snapshot_count"),
            F.min("window_end").alias("first_window_end"),
            F.max("window_end").alias("last_window_end"),
            size(cluster_ids).cast("bigint").alias("cluster_count"),
        )
    )


def compute_rank_changes(deduplicated: DataFrame) -> DataFrame:
    """Compute each hashtag's rank change since the run's previous snapshot."""

    def get_rank(names_col: str) -> Column:
        return nullif(array_position(names_col, col("name")), lit(0)).cast("int")

    rank = col("place")
    previous_rank = col("previous_place")
    movement = (
        when(previous_rank.isNull(), "new")
        .when(rank.isNull(), "gone")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .otherwise("same")
    )
    rankings = deduplicated.select(
        *RUN_WINDOW_KEYS, coalesce("hashtags.name", array()).alias("names")
    )
    all_names = array_compact(array_union("names", coalesce("previous_names", array())))
    return (
        with_previous_value(
            rankings, ["run_id"], "window_end", "names", "previous_names"
        )
        .withColumn("name", explode(all_names))
        .withColumns(
            {"place": get_rank("names"), "previous_place": get_rank("previous_names")}
        )
        .drop("names", "previous_names")
        .withColumn("movement", movement)
    )


def _merge_adjacent_streaks(
    streaks: DataFrame, time_bucket: Column, slide: int
) -> DataFrame:
    """Merge adjacent streaks of the same run and name within each time bucket (gaps and islands)."""
    keys = ["run_id", "name", "block"]
    running_count = F.sum("snapshot_count").over(
        Window.partitionBy(keys).orderBy("first_window_end")
    )
    island_key = unix_seconds("last_window_end") - running_count * slide
    return (
        streaks.withColumn("block", time_bucket)
        .withColumn("time_absent", island_key)
        .groupBy(*keys, "time_absent")
        .agg(
            F.min("first_window_end").alias("first_window_end"),
            F.max("last_window_end").alias("last_window_end"),
            F.sum("snapshot_count").alias("snapshot_count"),
            F.max("peak_occurrences").alias("peak_occurrences"),
        )
        .drop("block", "time_absent")
    )


def find_streaks(deduplicated: DataFrame, slide: int = SLIDE) -> DataFrame:
    """Find each hashtag's streaks of consecutive windows in a run, merging within each hour and then across hours."""
    peak = array_max(
        F.filter("hashtags", lambda entry: entry["name"] == col("name"))["occurrences"]
    )
    single_windows = deduplicated.withColumn(
        "name", explode(array_compact(array_distinct("hashtags.name")))
    ).select(
        "run_id",
        "name",
        col("window_end").alias("first_window_end"),
        col("window_end").alias("last_window_end"),
        lit(1).alias("snapshot_count"),
        peak.alias("peak_occurrences"),
    )
    hourly_streaks = _merge_adjacent_streaks(
        single_windows, floor_seconds("first_window_end", HOUR), slide
    )
    return _merge_adjacent_streaks(hourly_streaks, lit(0), slide)
