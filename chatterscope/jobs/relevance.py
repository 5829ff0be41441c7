"""A classifier, trained on manual labels, that predicts whether a post is about security.

It uses naive Bayes on hashed word-presence features. Training is a single aggregation of integer counts, so it reads
the examples once and produces the same model regardless of partitioning.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    arrow_udf,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from chatterscope.functions.text import term_buckets
from chatterscope.functions.vectors import TermRows
from chatterscope.workspace import write_table

log = logging.getLogger(__name__)

WORD_BUCKETS = 2**16

# Rows whose id is a multiple of this are held out as the test set.
TEST_SPLIT_MODULUS = 5

# Every example is also counted in this extra bucket, so it holds the size of each class.
_TOTALS_BUCKET = WORD_BUCKETS


def _word_buckets(text: Column) -> Column:
    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{N}]+"), 0)
    return array_distinct(term_buckets(words, WORD_BUCKETS))


def _assign_split() -> Column:
    held_out = col("row_id") % TEST_SPLIT_MODULUS == 0
    return (
        when(col("relevant").isNull(), "unlabelled")
        .when(held_out, "test")
        .otherwise("train")
    )


def fit_classifier(examples: DataFrame) -> DataFrame:
    """Fit the model by counting ``relevant`` and ``irrelevant`` examples for each word bucket in ``tweet``."""
    buckets = array_append(_word_buckets(col("tweet")), _TOTALS_BUCKET)
    return (
        examples.select("relevant", explode(buckets).alias("bucket"))
        .groupBy("bucket")
        .agg(
            count_if("relevant").alias("relevant"),
            count_if(~col("relevant")).alias("irrelevant"),
        )
    )


def relevance(text: Column, model: DataFrame) -> Column:
    """Return the estimated probability that a text is relevant.

    A model trained on a single class always predicts that class, and a model with no training examples returns 0.5.
    """
    buckets, *class_counts = (column.to_numpy() for column in model.toArrow().columns)
    counts = np.zeros((2, WORD_BUCKETS + 1))
    counts[:, buckets] = class_counts
    (n_relevant, n_irrelevant), word_counts = (
        counts[:, _TOTALS_BUCKET],
        counts[:, :WORD_BUCKETS],
    )
    if not (n_relevant and n_irrelevant):
        return lit(0.5 if n_relevant == n_irrelevant else float(n_relevant > 0))

    seen = word_counts.any(axis=0)
    smoothed = word_counts[:, seen] + 1
    likelihoods = smoothed / smoothed.sum(axis=1, keepdims=True)
    log_likelihood_ratios = np.zeros(WORD_BUCKETS)
    log_likelihood_ratios[seen] = np.log(likelihoods[0] / likelihoods[1])

    def predict_proba(batch: pa.Array) -> pa.Array:
        rows = TermRows(batch, log_likelihood_ratios)
        # Words in a post are far from independent, so damp their summed log ratios by the square root of their count.
        damping = np.sqrt(np.maximum(batch.value_lengths().to_numpy(), 1))
        log_odds = (
            np.log(n_relevant / n_irrelevant)
            + np.bincount(rows.row, rows.value, rows.count) / damping
        )
        return pa.array((1 + np.tanh(log_odds / 2)) / 2)

    return arrow_udf(predict_proba, "double")(_word_buckets(text))


def classify_corpus(
    corpus: DataFrame, labels: DataFrame, output: str
) -> tuple[DataFrame, float | None]:
    """Train the classifier, saving the model to ``<output>/model`` and every row's score to ``<output>/scores``.

    Returns the scores, each with its ``split``, and the error rate on the test set.
    """
    examples = corpus.join(labels.where(_assign_split() == "train"), "row_id")
    model = write_table(fit_classifier(examples), f"{output}/model")
    scored = corpus.select(
        "row_id", relevance(col("tweet"), model).alias("score")
    ).join(labels, "row_id", "left")
    predicted = col("score") >= 0.5
    scores = write_table(
        scored.select(
            "row_id",
            _assign_split().alias("split"),
            "score",
            predicted.alias("predicted"),
            "relevant",
        ),
        f"{output}/scores",
    )
    misclassified = (col("predicted") != col("relevant")).cast("double")
    test_error = (
        scores.where(col("split") == "test").select(avg(misclassified)).first()[0]
    )
    log.info("error on the test rows: %s", test_error)
    return scores.drop("relevant"), test_error
