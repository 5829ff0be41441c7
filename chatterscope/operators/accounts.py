"""Account reports: posting profiles, crawl coverage and watchlist candidates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    lower,
    min_by,
    struct,
    when,
)

from chatterscope.functions.entities import parse_lowercase_names
from chatterscope.operators.corpus import (
    TIMELINE_LIMIT,
    filter_by_watchlist,
    is_labelled,
)
from chatterscope.sources.statuses import get_latest_statuses
from chatterscope.workspace import stage


def build_account_profiles(raw: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return the row, retweet and labelled-row counts and the most frequent hashtag for each lower-cased account."""
    # Each row is also counted under the null hashtag, so that one scan yields the totals and the hashtag counts.
    tags = array_append(
        coalesce(parse_lowercase_names(col("hash_tags")), array()),
        lit(None).cast("string"),
    )
    tag_counts = (
        raw.withColumns(
            {"account": lower("account"), "labelled": is_labelled(keywords)}
        )
        .withColumn("tag", explode(tags))
        .groupBy("account", "tag")
        .agg(
            count("*").alias("row_count"),
            count_if("retweet").alias("retweets"),
            count_if("labelled").alias("labelled_rows"),
        )
    )
    sort_key = when(col("tag").isNotNull(), struct(-col("row_count"), "tag"))
    return tag_counts.groupBy("account").agg(
        *(
            F.max(name).alias(name)
            for name in ("row_count", "retweets", "labelled_rows")
        ),
        (F.max("labelled_rows") / F.max("row_count")).alias("labelled_share"),
        min_by("tag", sort_key).alias("top_hashtag"),
    )


def compute_crawl_coverage(
    parsed: DataFrame, watchlist: DataFrame, per_account: int = TIMELINE_LIMIT
) -> DataFrame:
    """Count fetches, invalid fetches, statuses and statuses over the limit for each watchlisted or crawled account."""
    fetches = parsed.select(
        "status_id",
        lower("account").alias("account"),
        "created_at",
        "fetched_at",
        "usable",
    )
    fetches = stage(fetches, "fetches")
    fetch_counts = fetches.groupBy("account").agg(
        count("*").alias("fetches"), count_if(~col("usable")).alias("unusable_fetches")
    )
    timelines = (
        get_latest_statuses(fetches, ["account", "created_at"])
        .groupBy("account")
        .agg(count("*").alias("status_count"), F.max("created_at").alias("newest_at"))
    )
    watched_accounts = watchlist.select(
        col("watched").alias("account"), lit(True).alias("listed")
    )
    return (
        watched_accounts.join(
            fetch_counts.join(timelines, "account", "left"), "account", "full"
        )
        .fillna(
            {"listed": False, "fetches": 0, "unusable_fetches": 0, "status_count": 0}
        )
        .withColumn("over_limit", greatest(col("status_count") - per_account, lit(0)))
    )


def find_watchlist_candidates(
    raw: DataFrame, watchlist: DataFrame, keywords: Sequence[str]
) -> DataFrame:
    """Find accounts not on the watchlist that watchlisted accounts mention in labelled rows."""
    mentions = (
        raw.where(col("user_mentions") != "[]")
        .where(is_labelled(keywords))
        .select(
            lower("account").alias("account"),
            explode(parse_lowercase_names(col("user_mentions"))).alias("candidate"),
        )
        .groupBy("account", "candidate")
        .count()
    )
    return (
        filter_by_watchlist(mentions, watchlist)
        .groupBy("candidate")
        .agg(F.sum("count").alias("mention_rows"), count("*").alias("mentioned_by"))
        .join(watchlist, col("candidate") == col("watched"), "left_anti")
    )
