"""Diagnostic queries for the clusters that the trending job tracks over the stored feed."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from chatterscope.jobs.trends import TrendStore, track_messages
from chatterscope.models import UpdateRule
from chatterscope.operators import topics
from chatterscope.operators.ranking import rank_in_groups
from chatterscope.operators.stretches import union_chunks
from chatterscope.operators.tracking import TrainedChunk
from chatterscope.plans.trending import build_default_settings
from chatterscope.sources.dataset import Dataset
from chatterscope.sources.model_files import explode_centers
from chatterscope.workspace import new_staging_path

# Decay rules to compare with the default decay factor of 0.5 per point.
ALTERNATIVE_DECAY_RULES = (
    UpdateRule(0.999, "points"),
    UpdateRule(0.5, "batches"),
    UpdateRule(1.0, "batches"),
)


def _train_chunks(data: Dataset, *extra_rules: UpdateRule) -> Iterator[TrainedChunk]:
    return track_messages(
        data.table("messages"), build_default_settings(data), *extra_rules
    )


def _compute_assignments(data: Dataset) -> DataFrame:
    columns = ["window_end", "post_id", "cluster_id", "sq_dist"]
    return union_chunks(
        _train_chunks(data), lambda chunk: chunk.members().select(columns)
    )


def model_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every saved version of the online k-means model, with one row per window, cluster and bucket."""
    model_table = TrendStore(spark, new_staging_path(spark, "history")).models
    for chunk in _train_chunks(Dataset(spark, data_dir)):
        model_table.replace(chunk.versions(), chunk.fits)
    return explode_centers(model_table.read(), "window_end")


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each security post's cluster assignment per window, ranked within the cluster by distance."""
    assignments = _compute_assignments(Dataset(spark, data_dir))
    return rank_in_groups(
        assignments, topics.WINDOW_CLUSTER_KEYS, ["sq_dist", "post_id"], "member_rank"
    )


def cluster_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cluster's size, cohesion and drift between windows, and when it was reseeded."""
    return union_chunks(_train_chunks(Dataset(spark, data_dir)), topics.cluster_health)


def cluster_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five terms for each cluster in each window."""
    data = Dataset(spark, data_dir)
    stopwords = data.stopwords()
    return union_chunks(
        _train_chunks(data), lambda chunk: topics.get_top_terms(chunk, stopwords)
    )


def cluster_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure topic stability by counting the posts that keep or change their cluster between overlapping windows."""
    return topics.count_transitions(_compute_assignments(Dataset(spark, data_dir)))


def novel_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five new posts per window that fit the known topics worst, as possible emerging threats."""
    return union_chunks(_train_chunks(Dataset(spark, data_dir)), topics.least_familiar)


def decay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four decay rules by their k-means cost on each window, before and after training on it."""
    return union_chunks(
        _train_chunks(Dataset(spark, data_dir), *ALTERNATIVE_DECAY_RULES),
        topics.fit_costs,
    )
