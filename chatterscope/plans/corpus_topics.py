"""Queries that train topic models on stored data, then apply or evaluate them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from chatterscope.functions.text import DEFAULT_BUCKETS
from chatterscope.functions.vectors import DenseSpace, TermSpace
from chatterscope.functions.windows import SlidingWindows
from chatterscope.jobs.corpus import collect_corpus
from chatterscope.jobs.training import PRETRAINING_PASSES, fit_topics, pretrain
from chatterscope.operators import cluster_quality, kmeans
from chatterscope.operators.corpus import as_posts
from chatterscope.operators.tfidf import (
    with_dense_features,
    fit_idf,
    build_security_documents,
)
from chatterscope.operators.topics import compute_window_shares
from chatterscope.sources.corpus_csv import read_corpus_texts
from chatterscope.sources.dataset import Dataset
from chatterscope.sources.lexicons import Lexicon
from chatterscope.sources.model_files import (
    IdfStore,
    explode_centers,
    load_topics,
    read_topic_centers,
)
from chatterscope.streaming.appenders import TopicScoring, score_topics
from chatterscope.workspace import new_staging_path, stage

log = logging.getLogger(__name__)

CLUSTER_COUNTS = (2, 5, 10, 20)
EMBEDDING_LENGTH = 64


def _stage_documents(
    data: Dataset, buckets: int = DEFAULT_BUCKETS, *extra_columns: str
) -> DataFrame:
    documents = build_security_documents(
        as_posts(data.table("corpus_rows")), data.lexicon(), buckets
    )
    return stage(documents.select("row_id", "buckets", *extra_columns), "documents")


def pretrain_and_save_topics(data: Dataset, lexicon: Lexicon) -> str:
    """Pre-train a topic model on the dataset's corpus, save it and return its path."""
    model_path = new_staging_path(data.spark, "topics")
    pretrain(
        as_posts(data.table("corpus_rows")), lexicon, data.start_model(), model_path
    )
    return model_path


def corpus_dense_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize dense TF-IDF vectors for the security posts in the corpus."""
    documents = _stage_documents(Dataset(spark, data_dir))
    return stage(
        with_dense_features(documents, fit_idf(documents)).drop("buckets"),
        "dense-vectors",
    )


def corpus_topic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the corpus as a single window, using two clusters and 200 buckets."""
    data = Dataset(spark, data_dir)
    initial_model = data.start_model()
    initial_model = initial_model.cut(
        clusters=min(2, initial_model.size), dimensions=200
    )
    documents = _stage_documents(data, initial_model.dimensions, "text")
    topics = fit_topics(documents, initial_model, passes=1)
    members = kmeans.assign_clusters(
        documents, TermSpace(topics.idf.weights), topics.clusters
    )
    return kmeans.representatives(members, ["cluster_id"], "row_id", "text")


def cluster_pretrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train for ten passes over the corpus and read the saved model back as one row per cluster and bucket."""
    data = Dataset(spark, data_dir)
    return explode_centers(
        read_topic_centers(spark, pretrain_and_save_topics(data, data.lexicon()))
    )


def crawl_to_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect raw crawls to CSV, then train and save a model. Return one row per cluster and bucket, with its IDF."""
    data = Dataset(spark, data_dir)
    base_path = new_staging_path(spark, "crawl-to-model")
    collect_corpus(data.table("statuses"), data.watchlist(), f"{base_path}/raw")
    pretrain(
        read_corpus_texts(spark, f"{base_path}/raw/corpus"),
        data.lexicon(),
        data.start_model(),
        f"{base_path}/topics",
    )
    idf_weights = IdfStore(spark, f"{base_path}/topics/idf").table()
    model = explode_centers(read_topic_centers(spark, f"{base_path}/topics")).join(
        idf_weights, "bucket"
    )
    return model.select(
        "cluster_id", "bucket", "n", "df", "idf", "weight", "coordinate"
    )


def topic_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incoming security post to its nearest pre-trained topic."""
    data = Dataset(spark, data_dir)
    lexicon = data.lexicon()
    topics = load_topics(spark, pretrain_and_save_topics(data, lexicon))
    job = TopicScoring(spark, new_staging_path(spark, "scoring"), lexicon, topics)
    job.catch_up(data.message_stream())
    return job.table()


def _score_feed(data: Dataset) -> DataFrame:
    lexicon = data.lexicon()
    return score_topics(
        data.table("messages"),
        lexicon,
        load_topics(data.spark, pretrain_and_save_topics(data, lexicon)),
    )


def topic_window_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pre-trained topic's volume per sliding window. The model is fixed, so topics do not drift."""
    return compute_window_shares(
        _score_feed(Dataset(spark, data_dir)), SlidingWindows()
    )


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distance quantiles of the feed's security posts per pre-trained topic, to set outlier thresholds."""
    return cluster_quality.distance_quantiles(_score_feed(Dataset(spark, data_dir)))


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the separation of the pre-trained clusters using silhouette scores over the full corpus."""
    data = Dataset(spark, data_dir)
    initial_model = data.start_model()
    documents = _stage_documents(data, initial_model.dimensions)
    topics = fit_topics(documents, initial_model, PRETRAINING_PASSES)
    return cluster_quality.compute_silhouettes(
        documents, TermSpace(topics.idf.weights), topics.clusters
    )


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the corpus to convergence for several values of k, and log the total squared distance for each."""
    documents = _stage_documents(Dataset(spark, data_dir))
    space = TermSpace(fit_idf(documents).weights)
    members = stage(
        cluster_quality.sweep_cluster_counts(
            documents, "row_id", space, CLUSTER_COUNTS
        ),
        "sweep",
    )
    log.info(
        "total squared distance per k: %s",
        dict(sorted(members.groupBy("k").sum("sq_dist").collect())),
    )
    return members


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run decayed k-means on precomputed dense embeddings and flag each cluster's representative."""
    data = Dataset(spark, data_dir)
    initial_model = data.start_model()
    embeddings = data.table("embeddings").withColumnRenamed("embedding", "features")
    vectors = kmeans.filter_valid_features(embeddings, EMBEDDING_LENGTH)
    model = kmeans.train(
        vectors,
        DenseSpace(),
        initial_model.cut(initial_model.size, EMBEDDING_LENGTH),
        PRETRAINING_PASSES,
    )
    members = stage(
        kmeans.assign_clusters(vectors, DenseSpace(), model).drop("features"), "members"
    )
    representatives = stage(
        kmeans.representatives(members, ["cluster_id"], "vec_id"), "representatives"
    )
    return kmeans.flag_representatives(members, representatives, ["vec_id"])
