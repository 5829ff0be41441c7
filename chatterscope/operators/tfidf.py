"""Hashed TF-IDF for DataFrames with a ``buckets`` column containing each term's hash bucket."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    explode,
    flatten,
    from_json,
    get,
    lit,
    log,
    size,
    sort_array,
    transform,
)

from chatterscope.functions.matching import names_keyword
from chatterscope.functions.text import DEFAULT_BUCKETS, tokenize_post, term_buckets
from chatterscope.functions.windows import SPAN_COLUMNS, SlidingWindows
from chatterscope.models import IdfModel
from chatterscope.sources.lexicons import Lexicon

# Every document is also counted in this sentinel bucket, so a single aggregation yields both n and df.
_ALL_DOCUMENTS_SENTINEL = -1


def extract_security_terms(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Filter to rows whose raw ``text`` matches a keyword and tokenize them into ``terms``."""
    text = col("text")
    return posts.where(names_keyword(text, lexicon.keywords)).withColumn(
        "terms", tokenize_post(text, lexicon.stopwords)
    )


def build_security_documents(
    posts: DataFrame, lexicon: Lexicon, num_buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Filter to rows whose raw ``text`` matches a keyword and hash their terms into ``buckets``."""
    return (
        extract_security_terms(posts, lexicon)
        .withColumn("buckets", term_buckets(col("terms"), num_buckets))
        .drop("terms")
    )


def _term_count(bucket: Column) -> Column:
    return (size("buckets") - size(array_remove("buckets", bucket))).cast("bigint")


def _weight_literal(idf: IdfModel) -> Column:
    # Use a single JSON literal that Spark constant-folds, instead of one expression per bucket.
    return from_json(lit(json.dumps(idf.weights.tolist())), "array<double>")


def _count_documents(documents: DataFrame, *group_keys: str) -> DataFrame:
    distinct_buckets = array_append(array_distinct("buckets"), _ALL_DOCUMENTS_SENTINEL)
    return (
        documents.select(*group_keys, explode(distinct_buckets).alias("bucket"))
        .groupBy(*group_keys, "bucket")
        .agg(count("*").alias("df"))
    )


def compute_term_frequencies(documents: DataFrame) -> DataFrame:
    """Compute the term frequency ``tf`` for each document and non-empty bucket, without a shuffle."""
    exploded = documents.withColumn("bucket", explode(array_distinct("buckets")))
    return exploded.withColumn("tf", _term_count(col("bucket"))).drop("buckets")


def fit_idf(documents: DataFrame, num_buckets: int = DEFAULT_BUCKETS) -> IdfModel:
    """Fit an IDF model from the total document count and per-bucket document frequencies."""
    counts = dict(_count_documents(documents).collect())
    doc_freq = np.array(
        [counts.get(bucket, 0) for bucket in range(num_buckets)], np.int64
    )
    return IdfModel(counts.get(_ALL_DOCUMENTS_SENTINEL, 0), doc_freq)


def compute_idf_per_window(documents: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Compute ``n``, ``df`` and ``idf`` per window and non-empty bucket. The input must have the span columns."""
    counts = (
        windows.expand(_count_documents(documents, *SPAN_COLUMNS))
        .groupBy("window_end", "bucket")
        .sum("df")
    )
    doc_freq = col("sum(df)")
    num_docs = F.max(doc_freq).over(Window.partitionBy("window_end"))
    return (
        counts.select("window_end", "bucket", num_docs.alias("n"), doc_freq.alias("df"))
        .where(col("bucket") != _ALL_DOCUMENTS_SENTINEL)
        .withColumn("idf", log((col("n") + 1) / (col("df") + 1)))
    )


def apply_idf(documents: DataFrame, idf: IdfModel) -> DataFrame:
    """Compute ``tfidf`` per document and non-empty bucket using fixed weights. Supports streaming DataFrames."""
    return compute_term_frequencies(documents).withColumn(
        "tfidf", col("tf") * _weight_literal(idf)[col("bucket")]
    )


def with_dense_features(documents: DataFrame, idf: IdfModel) -> DataFrame:
    """Add the dense TF-IDF vector ``features``, along with its ``nonzeros`` and ``sq_norm``."""
    indices = col("_occupied")
    values = col("_values")
    weights = _weight_literal(idf)

    def zero_padding(bucket: Column, pos: Column) -> Column:
        return array_repeat(
            lit(0.0), bucket - coalesce(get(indices, pos - 1), lit(-1)) - 1
        )

    segments = transform(
        indices,
        lambda bucket, pos: concat(zero_padding(bucket, pos), array(values[pos])),
    )
    columns = {
        "features": concat(
            flatten(segments), zero_padding(lit(idf.buckets), size(indices))
        ),
        "nonzeros": size(array_remove(values, 0.0)),
        "sq_norm": aggregate(values, lit(0.0), lambda acc, value: acc + value * value),
    }
    return (
        documents.withColumn("_occupied", sort_array(array_distinct("buckets")))
        .withColumn(
            "_values",
            transform(indices, lambda bucket: _term_count(bucket) * weights[bucket]),
        )
        .withColumns(columns)
        .drop("_occupied", "_values")
    )
