"""CLI commands for batch jobs."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.functions import concat_ws, desc, inline, lit, nullif

from chatterscope.cli import options
from chatterscope.cli.options import (
    KEYWORDS,
    OUTPUT,
    WATCHLIST,
    LEXICON_OPTIONS,
    optional,
    required,
)
from chatterscope.functions.windows import format_utc_timestamp
from chatterscope.jobs import corpus, merges, relevance, training, trends
from chatterscope.jobs.history import REPORTS, SnapshotHistory
from chatterscope.operators.corpus import TIMELINE_LIMIT
from chatterscope.operators.snapshots import (
    NO_HASHTAGS_MESSAGE,
    SLIDE,
    format_hashtag_page,
)
from chatterscope.operators.topics import REPORT_EMPTY
from chatterscope.plans.catalog import QUERIES
from chatterscope.sources.corpus_csv import read_corpus_texts
from chatterscope.sources.dataset import read_table
from chatterscope.sources.messages import decode_posts
from chatterscope.sources.model_files import IdfStore
from chatterscope.streaming.hashtags import hashtag_snapshots

commands = options.CommandRegistry()

MESSAGES_INPUT = required("--input", "Parquet table of messages")
CRAWLS_INPUT = required("--input", "Parquet table of crawled statuses")
CORPUS_INPUT = required("--input", "Parquet table of raw corpus rows")
TEXTS_INPUT = required(
    "--input", "the raw corpus: CSV files as collect writes them, or a Parquet table"
)
JOB_DIR_INPUT = required("--input", "folder that holds the job's results")
PER_ACCOUNT = optional(
    "--per-account",
    "newest statuses to keep per account",
    type=int,
    default=TIMELINE_LIMIT,
)
PASSES = optional(
    "--passes",
    "number of passes over the corpus",
    type=int,
    default=training.PRETRAINING_PASSES,
)
CSV_OPTIONS = (
    required("--input", "CSV file or folder, with headers"),
    optional(
        "--id-column", "name of an id column that precedes the five corpus columns"
    ),
)


@commands(MESSAGES_INPUT, OUTPUT, *options.TREND_OPTIONS)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the trending-cluster snapshots and models from stored messages."""
    store = trends.TrendStore(spark, args.output, args.per_window)
    trends.backfill(
        read_table(spark, "messages", args.input),
        store,
        options.build_trend_settings(spark, args),
    )


@commands(JOB_DIR_INPUT)
def latest_clusters(spark: SparkSession, args: Namespace) -> None:
    """Print the representative posts from the latest cluster snapshot."""
    rows = (
        trends.TrendStore(spark, args.input)
        .snapshots.read_last()
        .select(inline("clusters"))
        .collect()
    )
    print("\n".join(f"{row.cluster_id}, {row.text}" for row in rows) or REPORT_EMPTY)


@commands(JOB_DIR_INPUT)
def latest_hashtags(spark: SparkSession, args: Namespace) -> None:
    """Print the ranked hashtags from the latest hashtag snapshot."""
    rows = format_hashtag_page(
        hashtag_snapshots(spark, args.input).read_last()
    ).collect()
    print("\n".join(f"{row.place}. {row.item}" for row in rows) or NO_HASHTAGS_MESSAGE)


@commands(
    JOB_DIR_INPUT,
    required("--kind", "which job stored them", choices=REPORTS),
    optional(
        "--report",
        "what to report",
        choices=sorted(set().union(*REPORTS.values())),
        default="recent",
    ),
    optional("--count", "number of recent snapshots", type=int, default=5),
    optional(
        "--slide", "seconds between the job's window ends", type=int, default=SLIDE
    ),
    optional("--output", "folder for the report as Parquet, in place of printing it"),
)
def history(spark: SparkSession, args: Namespace) -> None:
    """Report on a streaming job's history: recent snapshots, gaps, hashtag streaks or representative lifetimes."""
    report_df = SnapshotHistory(spark, args.input, args.kind, args.slide).report(
        args.report, args.count
    )
    if args.output:
        report_df.write.parquet(args.output)
        return
    columns = (
        format_utc_timestamp("first_window_end"),
        format_utc_timestamp("last_window_end"),
        "window_count",
        nullif("item", lit("")),
    )
    lines_df = report_df.orderBy(desc("last_window_end"), "item").select(
        concat_ws("\t", *columns, "entries")
    )
    for (line,) in lines_df.toLocalIterator():
        print(line)


@commands(CRAWLS_INPUT, OUTPUT)
def flatten(spark: SparkSession, args: Namespace) -> None:
    """Flatten crawled status JSON into typed rows and quarantine invalid fetches."""
    corpus.flatten_statuses(read_table(spark, "statuses", args.input), args.output)


@commands(CRAWLS_INPUT, WATCHLIST, OUTPUT, PER_ACCOUNT)
def collect(spark: SparkSession, args: Namespace) -> None:
    """Build the raw corpus from the latest statuses of each watchlist account."""
    fetches_df = read_table(spark, "statuses", args.input)
    corpus.collect_corpus(
        fetches_df, options.watchlist(spark, args), args.output, args.per_account
    )


@commands(*CSV_OPTIONS, OUTPUT)
def clean(spark: SparkSession, args: Namespace) -> None:
    """Clean the raw corpus and write the processed corpus."""
    corpus.clean_corpus(spark, args.input, args.output, args.id_column)


@commands(*CSV_OPTIONS, KEYWORDS, OUTPUT)
def label(spark: SparkSession, args: Namespace) -> None:
    """Filter the processed corpus to rows that contain a keyword."""
    keywords = options.lexicon(spark, args).keywords
    corpus.label_corpus(spark, args.input, keywords, args.output, args.id_column)


@commands(CRAWLS_INPUT, WATCHLIST, KEYWORDS, OUTPUT, PER_ACCOUNT)
def prepare(spark: SparkSession, args: Namespace) -> None:
    """Collect, clean and label the corpus in one run."""
    fetches_df = read_table(spark, "statuses", args.input)
    keywords = options.lexicon(spark, args).keywords
    corpus.prepare_corpus(
        fetches_df,
        options.watchlist(spark, args),
        keywords,
        args.output,
        args.per_account,
    )


@commands(required("--input", "Parquet table of unparsed CSV records"), OUTPUT)
def load_exports(spark: SparkSession, args: Namespace) -> None:
    """Parse corpus exports into typed rows and quarantine malformed records."""
    corpus.load_exports(read_table(spark, "csv_records", args.input), args.output)


@commands(MESSAGES_INPUT, OUTPUT)
def merge_messages(spark: SparkSession, args: Namespace) -> None:
    """Merge delivered messages into a deduplicated archive."""
    merges.MessageArchive(spark, args.output).merge(
        read_table(spark, "messages", args.input)
    )


@commands(CRAWLS_INPUT, KEYWORDS, OUTPUT)
def merge_crawl(spark: SparkSession, args: Namespace) -> None:
    """Merge a crawl into a labelled table with one row per status."""
    labelled_corpus = merges.LabelledCorpus(
        spark, args.output, options.lexicon(spark, args).keywords
    )
    labelled_corpus.merge(read_table(spark, "statuses", args.input))


@commands(
    required("--input", "Parquet table of cluster snapshots with wall-clock times"),
    OUTPUT,
)
def merge_snapshots(spark: SparkSession, args: Namespace) -> None:
    """Merge cluster snapshots into a table keyed by run and window."""
    merges.RekeyedSnapshots(spark, args.output).merge(
        read_table(spark, "cluster_snapshots", args.input)
    )


@commands(TEXTS_INPUT, *LEXICON_OPTIONS, options.BUCKETS, OUTPUT)
def fit_idf(spark: SparkSession, args: Namespace) -> None:
    """Fit inverse document frequencies on the corpus and save them."""
    texts_df = read_corpus_texts(spark, args.input)
    training.save_idf(
        texts_df,
        options.lexicon(spark, args),
        IdfStore(spark, args.output),
        args.buckets,
    )


@commands(
    MESSAGES_INPUT,
    *LEXICON_OPTIONS,
    options.IDF,
    required("--load", "a name for these messages"),
)
def refresh_idf(spark: SparkSession, args: Namespace) -> None:
    """Update a saved IDF model with new messages, unless a load with that name was already applied."""
    posts_df = decode_posts(read_table(spark, "messages", args.input))
    training.refresh_idf(
        posts_df, options.lexicon(spark, args), IdfStore(spark, args.idf), args.load
    )


@commands(TEXTS_INPUT, *LEXICON_OPTIONS, *options.MODEL_OPTIONS, PASSES, OUTPUT)
def pretrain(spark: SparkSession, args: Namespace) -> None:
    """Train topics on the corpus and save them with their IDF model."""
    texts_df = read_corpus_texts(spark, args.input)
    initial_model = options.start_model(spark, args)
    training.pretrain(
        texts_df,
        options.lexicon(spark, args),
        initial_model,
        args.output,
        args.passes,
        options.build_update_rule(args),
    )


@commands(
    CORPUS_INPUT, required("--verdicts", "Parquet table of a reader's verdicts"), OUTPUT
)
def classify(spark: SparkSession, args: Namespace) -> None:
    """Train a security relevance classifier and score the corpus."""
    labels_df = read_table(spark, "relevance_labels", args.verdicts)
    relevance.classify_corpus(
        read_table(spark, "corpus_rows", args.input), labels_df, args.output
    )


@commands(
    (
        "name",
        {"help": "one of: %(choices)s", "choices": sorted(QUERIES), "metavar": "name"},
    ),
    required("--data", "folder of input tables"),
    optional(
        "--output",
        "folder for the whole result as Parquet, in place of showing its first rows",
    ),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query."""
    result_df = QUERIES[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=80)
