"""Transform raw documents into packed training sequences in five stages, each materialised as Parquet.

Every stage reads only the columns of ``documents`` and ignores any others. Input texts are never truncated, and empty
input produces empty output. Ids, languages and sources may be null.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from chatterscope.llm.language import identify_languages, train_languages
from chatterscope.llm.mixing import mix_sources
from chatterscope.llm.queries import read_table, rotating_weights, sequence_layout
from chatterscope.llm.simhash import drop_near_duplicates
from chatterscope.llm.substrings import remove_repeated_spans
from chatterscope.session import build_session
from chatterscope.workspace import stage

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Minimum fraction of a document that must be in its dominant language.
MIN_LANGUAGE_SHARE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return, unchanged, the rows whose text is at least half in one language learned from the labelled rows.

    Null texts and texts without letters are dropped. Duplicate rows are all kept or all dropped. If there are no
    labelled rows to train on, every text containing a letter is kept.
    """
    docs = docs.select(*COLUMNS)
    model = train_languages(docs)
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    return (
        identify_languages(docs, model)
        .where(col("score") >= MIN_LANGUAGE_SHARE)
        .select(*COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id per group. All texts without words form one group."""
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of each repeated 35-word span, and drop rows that lose all their words.

    Other rows, including those with null or empty text, are unchanged. Duplicate rows count as repeats of each other.
    """
    cleaned = remove_repeated_spans(docs.select(*COLUMNS))
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("clean_text"))
    filtered = cleaned.where(is_unchanged | (col("n_removed") < col("n_words")))
    return filtered.withColumns({"text": col("clean_text"), "n_chars": n_chars}).select(
        *COLUMNS
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight to the same corpus size. Rows appear up to three times, or never if without words."""
    return (
        mix_sources(docs.select(*COLUMNS), rotating_weights)
        .documents()
        .select(*COLUMNS)
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's chunks into sequences. Duplicate rows are each packed, and null text counts as empty."""
    return sequence_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Outputs remain in the cluster's shared directory."""
    docs = read_table(spark, sf_dir, "documents", *COLUMNS)
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus of documents."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the layout of the sequences")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data).write.parquet(
        arguments.output
    )
