"""Term counts, TF-IDF and vocabulary reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chatterscope.functions.text import DEFAULT_BUCKETS
from chatterscope.functions.windows import SPAN_COLUMNS, SlidingWindows
from chatterscope.jobs.training import refresh_idf, save_idf
from chatterscope.operators import terms, tfidf
from chatterscope.operators.corpus import as_posts
from chatterscope.operators.deliveries import split_by_time
from chatterscope.operators.stretches import (
    union_chunks,
    iter_window_chunks,
    prepare_windowed_posts,
)
from chatterscope.sources.dataset import Dataset
from chatterscope.sources.lexicons import Lexicon
from chatterscope.sources.messages import decode_posts
from chatterscope.sources.model_files import IdfStore
from chatterscope.streaming.appenders import FrozenFeatures
from chatterscope.workspace import new_staging_path, temporary_folder, write_table

WINDOWS = SlidingWindows()
BUCKET_COUNTS = (200, 500, 2_048, 16_384, 262_144)


def _extract_feed_terms(data: Dataset) -> DataFrame:
    return tfidf.extract_security_terms(
        decode_posts(data.table("messages")), data.lexicon()
    )


def _build_feed_documents(data: Dataset) -> DataFrame:
    documents = tfidf.build_security_documents(
        decode_posts(data.table("messages")), data.lexicon()
    )
    return documents.withColumns(WINDOWS.span("received_at")).select(
        *SPAN_COLUMNS, "post_id", "buckets"
    )


def _build_corpus_idf_store(data: Dataset, lexicon: Lexicon) -> IdfStore:
    store = IdfStore(data.spark, new_staging_path(data.spark, "idf"))
    save_idf(as_posts(data.table("corpus_rows")), lexicon, store)
    return store


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw term counts over 500 hash buckets for each security post."""
    return tfidf.compute_term_frequencies(
        _build_feed_documents(Dataset(spark, data_dir))
    ).select("post_id", "bucket", "tf")


def window_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit inverse document frequencies independently on each sliding window's security posts."""
    return tfidf.compute_idf_per_window(
        _build_feed_documents(Dataset(spark, data_dir)), WINDOWS
    )


def window_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sparse TF-IDF vector of every security post in each of its windows."""
    data = Dataset(spark, data_dir)
    feed = decode_posts(data.table("messages"))
    posts = prepare_windowed_posts(
        feed, WINDOWS.span("received_at"), data.lexicon(), DEFAULT_BUCKETS
    )
    with temporary_folder(spark, "posts") as temp_dir:
        staged_posts = write_table(posts.drop("text"), temp_dir, "hour")
        return union_chunks(
            iter_window_chunks(staged_posts, WINDOWS),
            lambda chunk: chunk.weighted_terms(DEFAULT_BUCKETS),
        )


def corpus_idf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an IDF model once on the corpus, save it and read it back as a table."""
    data = Dataset(spark, data_dir)
    return _build_corpus_idf_store(data, data.lexicon()).table()


def frozen_tfidf_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight streaming posts with the saved corpus IDF, so that a post has the same vector in every window."""
    data = Dataset(spark, data_dir)
    lexicon = data.lexicon()
    job = FrozenFeatures(
        spark,
        new_staging_path(spark, "features"),
        lexicon,
        _build_corpus_idf_store(data, lexicon).load(),
    )
    job.catch_up(data.message_stream())
    return job.table()


def idf_refresh_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare corpus IDF weights before and after merging the feed in two incremental loads, one of which is retried."""
    data = Dataset(spark, data_dir)
    lexicon = data.lexicon()
    store = _build_corpus_idf_store(data, lexicon)
    old_idf = store.table().select("bucket", col("idf").alias("old_idf"))
    loads = split_by_time(data.table("messages"), "received_at", 2)
    for load_index in (0, 1, 0):
        refresh_idf(
            decode_posts(loads[load_index]), lexicon, store, f"feed-{load_index}"
        )
    return (
        store.table()
        .join(old_idf, "bucket")
        .select("bucket", "n", "df", "old_idf", col("idf").alias("new_idf"))
    )


def bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the terms in each hash bucket, to help interpret centroids and check that there are enough buckets."""
    return terms.compute_hash_collisions(_extract_feed_terms(Dataset(spark, data_dir)))


def bucket_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hash collisions among the security posts' terms for several bucket counts."""
    return terms.compute_collisions_by_size(
        _extract_feed_terms(Dataset(spark, data_dir)), BUCKET_COUNTS
    )


def term_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect terms whose share of the security posts has at least tripled since the previous minute."""
    return terms.detect_bursts(_extract_feed_terms(Dataset(spark, data_dir)), WINDOWS)


def keyword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score terms by their association with security posts, as candidates for the keyword list."""
    data = Dataset(spark, data_dir)
    return terms.compute_keyword_lift(
        decode_posts(data.table("messages")), data.lexicon()
    )


def approx_heavy_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters in bounded memory: terms with a frequency of at least 0.5% in the security posts."""
    return terms.find_heavy_hitters(_extract_feed_terms(Dataset(spark, data_dir)))
