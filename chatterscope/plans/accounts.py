"""Queries for account activity, crawl coverage and influence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatterscope.operators import accounts
from chatterscope.operators.influence import count_mentions, page_rank
from chatterscope.sources.dataset import Dataset
from chatterscope.sources.statuses import parse_fetches


def account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each crawled account's posts, retweets, security posts and most frequent hashtag."""
    data = Dataset(spark, data_dir)
    return accounts.build_account_profiles(data.table("corpus_rows"), data.keywords())


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report watchlist coverage: inactive and unlisted accounts, malformed fetches and timelines over the limit."""
    data = Dataset(spark, data_dir)
    return accounts.compute_crawl_coverage(
        parse_fetches(data.table("statuses")), data.watchlist()
    )


def watchlist_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts outside the watchlist that watchlist accounts mention in security posts."""
    data = Dataset(spark, data_dir)
    return accounts.find_watchlist_candidates(
        data.table("corpus_rows"), data.watchlist(), data.keywords()
    )


def mention_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts using 20 iterations of PageRank on the mention graph."""
    return page_rank(count_mentions(Dataset(spark, data_dir).table("corpus_rows")))
