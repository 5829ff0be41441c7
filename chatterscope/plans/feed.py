"""Queries that ingest, filter and aggregate the message feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from chatterscope.functions.matching import named_keywords, names_keyword
from chatterscope.functions.text import clean_post
from chatterscope.functions.windows import SlidingWindows
from chatterscope.jobs.merges import MessageArchive
from chatterscope.operators import deliveries
from chatterscope.sources.dataset import Dataset
from chatterscope.sources.lexicons import summarize_entries
from chatterscope.sources.messages import decode_posts
from chatterscope.streaming.alerts import WatchlistAlerts
from chatterscope.streaming.appenders import Ingest
from chatterscope.streaming.counts import (
    KeywordCounts,
    PostCounts,
    PublishMinuteCounts,
    WindowReach,
)
from chatterscope.streaming.replay import replay
from chatterscope.workspace import new_staging_path

GRACE_PERIODS = (0, 5, 10, 30, 60, 300)


def lexicon_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the keyword, stopword and watchlist entries, trimmed and deduplicated, with blanks removed."""
    data = Dataset(spark, data_dir)
    summaries = [
        summarize_entries(data.table(name), name)
        for name in ("keywords", "stopwords", "watchlist")
    ]
    return reduce(DataFrame.unionByName, summaries)


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a table of posts, decoding each payload as UTF-8 and tolerating invalid bytes."""
    job = Ingest(spark, new_staging_path(spark, "ingest"))
    job.catch_up(Dataset(spark, data_dir).message_stream())
    return job.posts().select("post_id", "received_at", "account", "text", "valid_utf8")


def message_archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a deduplicated message archive in three batches, retrying one."""
    archive = MessageArchive(spark, new_staging_path(spark, "archive"))
    first, second, third = deliveries.split_by_time(
        Dataset(spark, data_dir).table("messages"), "received_at", 3
    )
    for batch in (first, first, second, third):
        archive.merge(batch)
    return archive.table.read()


def post_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's raw text alongside the output of the streaming job's text cleaner."""
    data = Dataset(spark, data_dir)
    clean_text = clean_post(col("text"), data.stopwords())
    return decode_posts(data.table("messages")).select(
        "post_id", "text", clean_text.alias("clean_text")
    )


def keyword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts with a whole-word keyword match, along with the matched keywords."""
    data = Dataset(spark, data_dir)
    text, keywords = col("text"), data.keywords()
    matching_posts = decode_posts(data.table("messages")).where(
        names_keyword(text, keywords)
    )
    matched_keywords = array_join(named_keywords(text, keywords), "|")
    return matching_posts.select(
        "post_id", "received_at", text, matched_keywords.alias("found")
    )


def window_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and count total posts and security posts per sliding window."""
    data = Dataset(spark, data_dir)
    job = PostCounts(spark, new_staging_path(spark, "post-counts"), data.keywords())
    replay(data.table("messages"), job)
    return job.table.read()


def keyword_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and count matching posts and accounts per keyword and sliding window."""
    data = Dataset(spark, data_dir)
    job = KeywordCounts(
        spark, new_staging_path(spark, "keyword-counts"), data.keywords()
    )
    replay(data.table("messages"), job)
    return job.table.read()


def approx_window_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and estimate distinct account and hashtag counts per sliding window."""
    job = WindowReach(spark, new_staging_path(spark, "reach"))
    replay(Dataset(spark, data_dir).table("messages"), job)
    return job.table.read()


def event_time_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and count distinct messages per minute of publish time, including all late arrivals."""
    data = Dataset(spark, data_dir)
    job = PublishMinuteCounts(
        spark, new_staging_path(spark, "minute-counts"), data.keywords()
    )
    replay(data.table("messages"), job)
    return job.table.read()


def watchlist_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each security message from a watchlist account."""
    data = Dataset(spark, data_dir)
    job = WatchlistAlerts(
        spark, new_staging_path(spark, "alerts"), data.keywords(), data.watchlist()
    )
    replay(data.table("messages"), job)
    return job.table.read().drop("batch_id")


def _get_first_security_deliveries(data: Dataset) -> DataFrame:
    posts = decode_posts(data.table("messages")).withColumn(
        "matching", names_keyword(col("text"), data.keywords())
    )
    return deliveries.get_first_deliveries(posts.drop("text", "account")).where(
        "matching"
    )


def late_post_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find security messages whose first delivery arrived too late for some or all of their publish-time windows."""
    return deliveries.missed_windows(
        _get_first_security_deliveries(Dataset(spark, data_dir)), SlidingWindows()
    )


def grace_period_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data loss from late security messages in publish-time windows for several grace periods."""
    posts = _get_first_security_deliveries(Dataset(spark, data_dir))
    return deliveries.compute_loss_by_grace_period(
        posts, SlidingWindows(), GRACE_PERIODS
    )


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery lag percentiles per minute, to help choose a window grace period."""
    return deliveries.estimate_lag_quantiles(Dataset(spark, data_dir).table("messages"))
