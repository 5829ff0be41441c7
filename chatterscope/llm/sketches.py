"""FracMinHash (scaled MinHash) sketches, implemented with built-in Spark functions.

A sketch contains every shingle hash in the lowest ``fraction`` of the hash range, so it grows with its text and all
sketches sample the same shingles. As a result, the sketch of a collection is the union of its documents' sketches.
Unlike fixed-size sketches, these can also detect a short text contained in a much longer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_union,
    concat_ws,
    count,
    explode,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from chatterscope.llm.frames import (
    ROW_KEY,
    left_join_on_key,
    select_with_row_key,
    row_key,
    scratch,
)
from chatterscope.llm.words import evaluate_once, window_hashes, split_words
from chatterscope.workspace import stage

DEFAULT_SAMPLE_FRACTION = 1 / 8
SHINGLE_WORDS = 5


def downsample_sketch(hashes: Column, fraction: float) -> Column:
    """Keep the hashes in the lowest ``fraction`` of the hash range, producing a coarser sketch."""
    if not 0 < fraction <= 1:
        raise ValueError("the fraction must be above 0 and at most 1")
    max_hash = max(int(fraction * 2**64), 1) - 2**63 - 1
    return F.filter(hashes, lambda value: value <= max_hash)


def sketch(
    text: Column | str,
    fraction: float = DEFAULT_SAMPLE_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """Return the sampled shingle hashes of the full text, deduplicated and sorted in ascending order.

    A text shorter than one shingle is a single shingle. Null and blank texts have empty sketches; short texts may too.
    """

    def hash_shingles(tokens: Column) -> Column:
        is_short = size(tokens).between(1, shingle_words - 1)
        return when(is_short, array(xxhash64(tokens))).otherwise(
            window_hashes(tokens, shingle_words)
        )

    return sort_array(
        array_distinct(
            downsample_sketch(evaluate_once(split_words(text), hash_shingles), fraction)
        )
    )


def merge(left: Column, right: Column) -> Column:
    """Return the sorted union of two sketches."""
    return sort_array(array_union(left, right))


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of the query's shingles found in the reference. Return null if ``query`` is empty."""
    return try_divide(size(array_intersect(query, reference)), size(query))


def to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return lower(
        concat_ws("", transform(hashes, lambda value: lpad(F.hex(value), 16, "0")))
    )


def collection_sketch(
    docs: DataFrame,
    fraction: float = DEFAULT_SAMPLE_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return the merged sketch of all texts, with one row per ``hash`` because it grows with the collection."""
    return docs.select(
        explode(sketch("text", fraction, shingle_words)).alias("hash")
    ).distinct()


def with_containment(
    docs: DataFrame,
    collection: DataFrame,
    fraction: float = DEFAULT_SAMPLE_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add ``containment``: the estimated fraction of each document's shingles found anywhere in ``collection``.

    The value is null for a document with an empty sketch, and otherwise 0 if the collection is empty. Duplicate rows
    get the same value, and ids may be null.
    """
    with scratch(docs.sparkSession, "sketches") as materialize:
        collection_hashes = materialize(
            collection_sketch(collection, fraction, shingle_words).withColumn(
                "known", lit(True)
            )
        )
        doc_hashes = select_with_row_key(docs, "text").select(
            *ROW_KEY, explode(sketch("text", fraction, shingle_words)).alias("hash")
        )
        match_ratio = (count("known") / count("*")).alias("containment")
        scores = stage(
            doc_hashes.join(collection_hashes, "hash", "left")
            .groupBy(*ROW_KEY)
            .agg(match_ratio),
            "containment",
        )
    return left_join_on_key(docs, scores, row_key())
