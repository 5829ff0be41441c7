"""Stateless streaming jobs that transform each row independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, is_valid_utf8, when

from chatterscope.functions.matching import names_keyword
from chatterscope.functions.text import DEFAULT_BUCKETS, clean_post, decode_utf8
from chatterscope.functions.vectors import TermSpace
from chatterscope.models import IdfModel, TopicModel
from chatterscope.operators.kmeans import assign_clusters
from chatterscope.operators.tfidf import apply_idf, build_security_documents
from chatterscope.sources.lexicons import Lexicon
from chatterscope.sources.messages import decode_posts
from chatterscope.streaming.job import AppendJob


class Ingest(AppendJob):
    """Decodes every delivery. Deliveries with a null payload are quarantined in a separate partition."""

    schema = (
        "post_id bigint, message_id bigint, published_at timestamp, received_at timestamp, account string, "
        "text string, valid_utf8 boolean, kind string"
    )
    partition_by = ("kind",)

    def transform(self, df: DataFrame) -> DataFrame:
        payload = col("payload")
        columns = {
            "text": decode_utf8(payload),
            "valid_utf8": is_valid_utf8(payload.cast("string")),
            "kind": when(payload.isNull(), "no_payload").otherwise("post"),
        }
        return df.withColumns(columns).drop("payload")

    def posts(self) -> DataFrame:
        return self.table().where(col("kind") == "post").drop("kind")

    def set_aside(self) -> DataFrame:
        return (
            self.table()
            .where(col("kind") == "no_payload")
            .drop("kind", "text", "valid_utf8")
        )


class CorpusReplay(AppendJob):
    """Applies the live job's keyword filter and text cleaning to corpus rows."""

    schema = "row_id bigint, text string, clean_text string"

    def __init__(self, spark: SparkSession, job_dir: str, lexicon: Lexicon):
        super().__init__(spark, job_dir)
        self._lexicon = lexicon

    def transform(self, df: DataFrame) -> DataFrame:
        text = col("tweet")
        return df.where(names_keyword(text, self._lexicon.keywords)).select(
            "row_id",
            text.alias("text"),
            clean_post(text, self._lexicon.stopwords).alias("clean_text"),
        )


class FrozenFeatures(AppendJob):
    """Computes TF-IDF for each security post using a saved IDF model, which must have the expected bucket count."""

    schema = "post_id bigint, bucket int, tfidf double"

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        lexicon: Lexicon,
        idf: IdfModel,
        buckets: int = DEFAULT_BUCKETS,
    ):
        idf.require_buckets(buckets)
        super().__init__(spark, job_dir)
        self._lexicon = lexicon
        self._idf = idf

    def transform(self, df: DataFrame) -> DataFrame:
        documents = build_security_documents(
            decode_posts(df), self._lexicon, self._idf.buckets
        )
        return apply_idf(documents, self._idf).select("post_id", "bucket", "tfidf")


def score_topics(
    messages: DataFrame, lexicon: Lexicon, topics: TopicModel
) -> DataFrame:
    """Return each security post's nearest topic and squared distance to it. Accepts batch or streaming input."""
    documents = build_security_documents(
        decode_posts(messages), lexicon, topics.idf.buckets
    )
    scored = assign_clusters(documents, TermSpace(topics.idf.weights), topics.clusters)
    return scored.select("post_id", "received_at", "cluster_id", "sq_dist")


class TopicScoring(AppendJob):
    """Assigns each security post to its nearest pre-trained topic."""

    schema = "post_id bigint, received_at timestamp, cluster_id bigint, sq_dist double"

    def __init__(
        self, spark: SparkSession, job_dir: str, lexicon: Lexicon, topics: TopicModel
    ):
        super().__init__(spark, job_dir)
        self._lexicon = lexicon
        self._topics = topics

    def transform(self, df: DataFrame) -> DataFrame:
        return score_topics(df, self._lexicon, self._topics)
