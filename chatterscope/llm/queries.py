"""Queries that run each corpus operator with production settings on a full table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, length, lower, lpad, sha2, size

from chatterscope.llm.language import identify_languages, train_languages
from chatterscope.llm.line_frequency import remove_frequent_lines
from chatterscope.llm.main_text import extract_main_text
from chatterscope.llm.mixing import mix_sources
from chatterscope.llm.packing import pack_pieces
from chatterscope.llm.simhash import find_near_duplicate_groups
from chatterscope.llm.substrings import remove_repeated_spans
from chatterscope.llm.text_statistics import with_text_statistics
from chatterscope.llm.tokens import tokenize_documents
from chatterscope.llm.toxicity import score_toxicity
from chatterscope.llm.toxicity_training import train_toxicity
from chatterscope.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    classify_urls,
    train_url_model,
)
from chatterscope.llm.words import split_words

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

# Crawl allow/block rules by host and path.
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns)


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` modulo ``n_folds`` equals ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def rotating_weights(rank: Column) -> Column:
    """Return weights that cycle through 1, 2, 3 by source rank."""
    return rank % 3 + 1


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum in place of its token ids.

    ``tokenizer_dir`` is the vocabulary directory and defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    vocabulary_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY
    )
    pieces = tokenize_documents(
        docs, vocabulary_path, SEQUENCE_TOKENS, END_OF_DOCUMENT, word_by_word=True
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")),
        SEQUENCE_TOKENS,
        carry=["ids_crc32"],
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics, marking documents as ``kept`` if they pass the checks and are not mostly boilerplate."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "source")
    return remove_frequent_lines(with_text_statistics(docs)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        (~col("base_failed") & ~col("depleted")).alias("kept"),
        size("removed_lines").cast("long").alias("n_removed_lines"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each piece."""
    return sequence_layout(read_table(spark, data_dir, "documents", "doc_id", "text"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. URLs that match a rule are used to train a tree model that classifies the rest."""
    pages = read_table(spark, data_dir, "pages", "page_id", "url")
    labelled = apply_rules(pages, URL_RULES).select(
        "url", (col("verdict") == BLOCK).alias("blocked")
    )
    classified = classify_urls(pages, URL_RULES, train_url_model(labelled))
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document for a corpus-sized mix of at most three epochs."""
    return mix_sources(
        read_table(spark, data_dir, "documents", "doc_id", "text", "source"),
        rotating_weights,
    ).report()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 35-word spans and return each document's removed word count and a hash of the remaining words."""
    deduplicated = remove_repeated_spans(
        read_table(spark, data_dir, "documents", "doc_id", "text")
    )
    digest = sha2(concat_ws(" ", split_words("clean_text")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and its share of the text, holding out 25% of documents in training."""
    docs = read_table(
        spark, data_dir, "documents", "doc_id", "text", "lang"
    ).withColumn("held_out", in_fold(4, 2))
    predictions = identify_languages(
        docs, train_languages(docs.where(~col("held_out")))
    )
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        size("languages").alias("n_languages"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(
        read_table(spark, data_dir, "pages", "page_id", "url", "html")
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, holding out 20% of labels in training."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    labels = read_table(spark, data_dir, "labels", "doc_id", "toxic").where(
        ~in_fold(5, 0)
    )
    return score_toxicity(docs, train_toxicity(docs, labels)).select(
        "doc_id",
        in_fold(5, 0).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("mentions").alias("n_mentions"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component (edges: Hamming distance <= 4)."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents", "doc_id", "text")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
