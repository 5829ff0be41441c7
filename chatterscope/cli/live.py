"""CLI commands for streaming jobs."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from chatterscope.cli import options
from chatterscope.cli.options import (
    KEYWORDS,
    STREAM_OPTIONS,
    WINDOW_OPTIONS,
    LEXICON_OPTIONS,
    optional,
    required,
)
from chatterscope.functions.windows import SlidingWindows
from chatterscope.jobs.trends import TrendStore
from chatterscope.sources.messages import stream_messages
from chatterscope.sources.model_files import IdfStore, load_topics
from chatterscope.streaming import appenders, counts, hashtags
from chatterscope.streaming.adaptive_topics import AdaptiveTopics
from chatterscope.streaming.alerts import WatchlistAlerts
from chatterscope.streaming.job import StreamJob
from chatterscope.streaming.trending_clusters import TrendingClusters

commands = options.CommandRegistry()

WAIT = optional(
    "--wait",
    "seconds by which messages may reach the job out of order (default: one slide)",
    type=int,
)


def _run(job: StreamJob, args: Namespace) -> None:
    source_options = dict(args.option or ())
    if args.files_per_batch:
        source_options["maxFilesPerTrigger"] = args.files_per_batch
    stream_df = stream_messages(
        job.spark, args.source, args.format, source_options, args.records
    )
    if args.drain:
        job.drain(stream_df)
    else:
        job.follow(
            stream_df, getattr(args, "slide", SlidingWindows.slide), args.minutes
        )


@commands(
    *STREAM_OPTIONS,
    *options.TREND_OPTIONS,
    WAIT,
    optional("--output", "folder for the results, if not the checkpoint folder"),
)
def trending_clusters(spark: SparkSession, args: Namespace) -> None:
    """Cluster the security posts in each sliding window and store each cluster's representative post."""
    store = TrendStore(
        spark,
        args.output or args.checkpoint,
        args.per_window,
        anonymous=args.records == "bare",
    )
    settings = options.build_trend_settings(spark, args)
    _run(
        TrendingClusters(
            spark, args.checkpoint, settings, store=store, wait_seconds=args.wait
        ),
        args,
    )


@commands(*STREAM_OPTIONS, *WINDOW_OPTIONS, *LEXICON_OPTIONS, WAIT)
def adaptive_topics(spark: SparkSession, args: Namespace) -> None:
    """Track topics as they are created, merged and retired."""
    _run(
        AdaptiveTopics(
            spark,
            args.checkpoint,
            options.lexicon(spark, args),
            args.windows,
            args.wait,
        ),
        args,
    )


@commands(*STREAM_OPTIONS, *WINDOW_OPTIONS, WAIT)
def trending_hashtags(spark: SparkSession, args: Namespace) -> None:
    """Store the ten most frequent hashtags in each sliding window."""
    _run(
        hashtags.TrendingHashtags(spark, args.checkpoint, args.windows, args.wait), args
    )


@commands(*STREAM_OPTIONS)
def hashtag_totals(spark: SparkSession, args: Namespace) -> None:
    """Keep running totals for every hashtag."""
    _run(hashtags.HashtagTotals(spark, args.checkpoint), args)


@commands(*STREAM_OPTIONS)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Decode every delivered message and append it to a table of posts."""
    _run(appenders.Ingest(spark, args.checkpoint), args)


@commands(*STREAM_OPTIONS, *LEXICON_OPTIONS, options.IDF, options.BUCKETS)
def weight_posts(spark: SparkSession, args: Namespace) -> None:
    """Append each security post's TF-IDF vector, computed with a saved IDF model."""
    idf = IdfStore(spark, args.idf).load()
    _run(
        appenders.FrozenFeatures(
            spark, args.checkpoint, options.lexicon(spark, args), idf, args.buckets
        ),
        args,
    )


@commands(
    *STREAM_OPTIONS,
    *LEXICON_OPTIONS,
    required("--topics", "folder of pre-trained topics"),
)
def score_topics(spark: SparkSession, args: Namespace) -> None:
    """Assign each security post to its nearest pre-trained topic."""
    topics = load_topics(spark, args.topics)
    _run(
        appenders.TopicScoring(
            spark, args.checkpoint, options.lexicon(spark, args), topics
        ),
        args,
    )


@commands(*STREAM_OPTIONS, KEYWORDS, options.WATCHLIST)
def alerts(spark: SparkSession, args: Namespace) -> None:
    """Raise an alert for each security message from a watchlist account."""
    keywords = options.lexicon(spark, args).keywords
    _run(
        WatchlistAlerts(
            spark, args.checkpoint, keywords, options.watchlist(spark, args)
        ),
        args,
    )


@commands(*STREAM_OPTIONS, *WINDOW_OPTIONS, KEYWORDS, WAIT)
def count_posts(spark: SparkSession, args: Namespace) -> None:
    """Count all posts and security posts per sliding window."""
    keywords = options.lexicon(spark, args).keywords
    _run(
        counts.PostCounts(spark, args.checkpoint, keywords, args.windows, args.wait),
        args,
    )


@commands(*STREAM_OPTIONS, *WINDOW_OPTIONS, KEYWORDS, WAIT)
def count_keywords(spark: SparkSession, args: Namespace) -> None:
    """Count the posts and accounts that mention each keyword, per sliding window."""
    keywords = options.lexicon(spark, args).keywords
    _run(
        counts.KeywordCounts(spark, args.checkpoint, keywords, args.windows, args.wait),
        args,
    )


@commands(*STREAM_OPTIONS, *WINDOW_OPTIONS, WAIT)
def count_reach(spark: SparkSession, args: Namespace) -> None:
    """Estimate the number of distinct accounts and hashtags per sliding window."""
    _run(counts.WindowReach(spark, args.checkpoint, args.windows, args.wait), args)


@commands(*STREAM_OPTIONS, KEYWORDS)
def count_published(spark: SparkSession, args: Namespace) -> None:
    """Count distinct messages per minute of publish time."""
    _run(
        counts.PublishMinuteCounts(
            spark, args.checkpoint, options.lexicon(spark, args).keywords
        ),
        args,
    )
