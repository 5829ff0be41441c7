"""Queries that run each mode of the trending-cluster job over the stored feed."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, transform

from chatterscope.functions.text import DEFAULT_BUCKETS
from chatterscope.jobs.history import REPORTS, SnapshotHistory
from chatterscope.jobs.trends import TrendSettings, TrendStore, backfill
from chatterscope.models import MLLIB_RULE
from chatterscope.operators.deliveries import GRACE_SECONDS
from chatterscope.operators.kmeans import flag_representatives, init_random_model
from chatterscope.operators.topics import WINDOW_CLUSTER_KEYS, format_report
from chatterscope.plans.corpus_topics import pretrain_and_save_topics
from chatterscope.sources.dataset import Dataset
from chatterscope.sources.model_files import load_topics
from chatterscope.streaming.adaptive_topics import AdaptiveTopics
from chatterscope.streaming.hashtags import TrendingHashtags
from chatterscope.streaming.replay import Replay, replay
from chatterscope.streaming.trending_clusters import TrendingClusters
from chatterscope.workspace import new_staging_path, temporary_folder

_INJECTED_FAILURE_MESSAGE = "stopped on purpose, to exercise recovery"


def build_default_settings(data: Dataset) -> TrendSettings:
    """Build settings for 60-second windows with a 20-second slide, using the dataset's lexicon and initial centroids."""
    return TrendSettings(data.lexicon(), data.start_model())


def _stream(
    data: Dataset, settings: TrendSettings, keep_members: bool = False
) -> TrendStore:
    output_dir = new_staging_path(data.spark, "trending")
    store = TrendStore(data.spark, output_dir, keep_members=keep_members)
    replay(
        data.table("messages"),
        TrendingClusters(data.spark, output_dir, settings, store=store),
    )
    return store


def _backfill(data: Dataset, settings: TrendSettings) -> TrendStore:
    store = TrendStore(data.spark, new_staging_path(data.spark, "backfill"))
    backfill(data.table("messages"), store, settings)
    return store


def trending_clusters_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and store, per window, the representative post for each cluster of security posts."""
    data = Dataset(spark, data_dir)
    return _stream(data, build_default_settings(data)).representatives()


def trending_clusters_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trending clusters by publish time, deduplicating messages and excluding late data from closed windows."""
    data = Dataset(spark, data_dir)
    return _stream(
        data, replace(build_default_settings(data), publish_grace=GRACE_SECONDS)
    ).representatives()


def trending_clusters_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trending clusters from five seeded random centroids and return every post's assignment per window."""
    data = Dataset(spark, data_dir)
    initial_model = init_random_model(
        spark, clusters=5, dimensions=DEFAULT_BUCKETS, weight=0.0, seed=0
    )
    store = _stream(
        data,
        TrendSettings(data.lexicon(), initial_model, rule=MLLIB_RULE),
        keep_members=True,
    )
    return flag_representatives(
        store.members.read(), store.representatives(), ["window_end", "post_id"]
    )


def trending_clusters_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trending clusters initialized from topics pre-trained on the corpus, with the corpus IDF held fixed."""
    data = Dataset(spark, data_dir)
    lexicon = data.lexicon()
    topics = load_topics(spark, pretrain_and_save_topics(data, lexicon))
    return _stream(
        data, TrendSettings(lexicon, topics.clusters, idf=topics.idf)
    ).representatives()


def adaptive_clusters_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, active, merged and retired topics per minute, each with its size and representative post."""
    data = Dataset(spark, data_dir)
    job = AdaptiveTopics(spark, new_staging_path(spark, "adaptive"), data.lexicon())
    replay(data.table("messages"), job)
    return job.topics()


def trending_clusters_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster weights and representatives after recovering from an injected mid-stream failure.

    The job fails after writing a micro-batch's windows but before checkpointing its progress. A new job then
    resumes from the persisted state alone, and therefore reprocesses those windows.
    """
    data = Dataset(spark, data_dir)
    settings = build_default_settings(data)
    output_dir = new_staging_path(spark, "restart")

    def inject_failure(window_end, representatives) -> None:
        raise RuntimeError(_INJECTED_FAILURE_MESSAGE)

    with temporary_folder(spark, "replay") as temp_dir:
        feed = Replay(data.table("messages"), temp_dir, slices=3)
        feed.play_next(TrendingClusters(spark, output_dir, settings))
        try:
            feed.play_next(
                TrendingClusters(spark, output_dir, settings, handler=inject_failure)
            )
        except StreamingQueryException as exc:
            if _INJECTED_FAILURE_MESSAGE not in str(exc):
                raise
        feed.play_rest(TrendingClusters(spark, output_dir, settings))

    store = TrendStore(spark, output_dir)
    clusters = store.models.read().join(
        store.representatives(), WINDOW_CLUSTER_KEYS, "left"
    )
    return clusters.select(*WINDOW_CLUSTER_KEYS, "weight", "post_id", "text")


def trending_clusters_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the snapshots and models in one batch run and return one row per window, with nested representatives."""
    data = Dataset(spark, data_dir)
    snapshots = _backfill(data, build_default_settings(data)).snapshots.read()
    return snapshots.withColumn(
        "clusters", transform("clusters", lambda c: c.dropFields("post_id", "sq_dist"))
    )


def window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a human-readable report per window, and also write the reports to text files in chronological order."""
    data = Dataset(spark, data_dir)
    settings = build_default_settings(data)
    snapshots = _backfill(data, settings).snapshots.read()
    reports = snapshots.select(
        "window_end", format_report(settings.windows.length).alias("report")
    )
    reports.orderBy("window_end").select("report").write.text(
        new_staging_path(spark, "reports")
    )
    return reports


def run_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both trending jobs, then report the latest snapshots, gaps, streaks and lifetimes from their stores."""
    data = Dataset(spark, data_dir)
    output_dirs = {kind: new_staging_path(spark, kind) for kind in REPORTS}
    replay(
        data.table("messages"),
        TrendingClusters(spark, output_dirs["clusters"], build_default_settings(data)),
    )
    replay(data.table("messages"), TrendingHashtags(spark, output_dirs["hashtags"]))
    reports = [
        SnapshotHistory(spark, path, kind)
        .report(name)
        .select(lit(kind).alias("kind"), lit(name).alias("report"), "*")
        for kind, path in output_dirs.items()
        for name in REPORTS[kind]
    ]
    return reduce(DataFrame.unionByName, reports)
