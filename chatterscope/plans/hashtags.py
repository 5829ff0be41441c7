"""Hashtag queries over the message feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chatterscope.functions.matching import names_keyword
from chatterscope.operators.hashtags import compute_co_occurrence
from chatterscope.operators.snapshots import explode_entries
from chatterscope.sources.dataset import Dataset
from chatterscope.sources.messages import decode_posts
from chatterscope.streaming.hashtags import HashtagTotals, TrendingHashtags
from chatterscope.streaming.replay import replay
from chatterscope.workspace import new_staging_path


def trending_hashtags_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and store each sliding window's ten most frequent hashtags."""
    job = TrendingHashtags(spark, new_staging_path(spark, "hashtags"))
    replay(Dataset(spark, data_dir).table("messages"), job)
    return explode_entries(job.table.read(), "hashtags")


def hashtag_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals per hashtag in a table that persists across restarts."""
    job = HashtagTotals(spark, new_staging_path(spark, "hashtag-totals"))
    job.catch_up(Dataset(spark, data_dir).message_stream())
    return job.table.read()


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hashtag pairs in security posts and measure their co-occurrence relative to chance."""
    data = Dataset(spark, data_dir)
    return compute_co_occurrence(
        decode_posts(data.table("messages")).where(
            names_keyword(col("text"), data.keywords())
        )
    )
