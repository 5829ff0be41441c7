"""Queries over the result store, which holds cluster and hashtag snapshots from multiple runs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chatterscope.jobs.merges import RekeyedSnapshots
from chatterscope.operators import snapshots
from chatterscope.sources.dataset import Dataset
from chatterscope.workspace import checkpoint, new_staging_path

log = logging.getLogger(__name__)

_TABLES = {"clusters": "cluster_snapshots", "hashtags": "hashtag_snapshots"}


def _read_snapshots(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return Dataset(spark, data_dir).table(_TABLES[kind])


def _read_deduplicated_snapshots(
    spark: SparkSession, data_dir: str, kind: str
) -> DataFrame:
    return snapshots.deduplicate_snapshots(
        snapshots.with_window_end(_read_snapshots(spark, data_dir, kind)), kind
    )


def latest_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot's ranked hashtags for the results page. Log a warning if there are none."""
    page = checkpoint(
        snapshots.format_hashtag_page(
            snapshots.get_latest_snapshots(_read_snapshots(spark, data_dir, "hashtags"))
        )
    )
    if page.isEmpty():
        log.warning(snapshots.NO_HASHTAGS_MESSAGE)
    return page.select("place", "stored_at", "name", "occurrences", "item")


def recent_hashtag_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recent hashtag snapshots with their contents."""
    recent = snapshots.get_latest_snapshots(
        _read_snapshots(spark, data_dir, "hashtags"), 5
    )
    return recent.select("recency", "snapshot_id", "run_id", "stored_at", "hashtags")


def latest_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered representatives from each run's latest cluster snapshot."""
    latest = snapshots.get_latest_per_run(
        _read_snapshots(spark, data_dir, "clusters"), "clusters"
    )
    entries = snapshots.explode_entries(latest, "clusters")
    return entries.select(
        "run_id", "place", "stored_at", col("cluster_id").cast("bigint"), "tweet"
    )


def snapshot_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge cluster snapshots into a table keyed by run and window, then retry the merge."""
    rekeyed = RekeyedSnapshots(spark, new_staging_path(spark, "rekeyed"))
    for _ in range(2):
        rekeyed.merge(_read_snapshots(spark, data_dir, "clusters"))
    return rekeyed.table.read().drop("stored_at")


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps where a run stalled and stored no snapshots, to identify windows that need a backfill."""
    cluster_gaps, hashtag_gaps = (
        snapshots.find_gaps(_read_snapshots(spark, data_dir, kind)).select(
            lit(kind).alias("kind"), "*"
        )
        for kind in _TABLES
    )
    return cluster_gaps.unionByName(hashtag_gaps)


def representative_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each post remained a cluster's representative."""
    return snapshots.compute_lifetimes(
        _read_deduplicated_snapshots(spark, data_dir, "clusters")
    )


def hashtag_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hashtags that entered, left or moved within the ranking between a run's consecutive snapshots."""
    return snapshots.compute_rank_changes(
        _read_deduplicated_snapshots(spark, data_dir, "hashtags")
    )


def hashtag_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hashtag's streaks of consecutive appearances in the trending list, with the peak of each streak."""
    return snapshots.find_streaks(
        _read_deduplicated_snapshots(spark, data_dir, "hashtags")
    )
