"""Per-document quality metrics, computed with built-in Spark functions and no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from chatterscope.llm.frames import with_struct_fields
from chatterscope.llm.words import (
    WORD_PATTERN,
    evaluate_once,
    index_range,
    window_hashes,
    split_words,
)

# Characters that indicate leftover markup or decorative formatting.
SYMBOLS = "[#*$%&|<>]"


def _count_repeat_coverage(tokens: Column, width: int) -> Column:
    """Count the tokens covered by repeated windows, sorting the windows by text so that duplicates are adjacent."""
    windows = transform(
        index_range(size(tokens) - width + 1),
        lambda start: struct(
            concat_ws(" ", F.slice(tokens, start + 1, width)).alias("text"),
            start.alias("start"),
        ),
    )

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, index: Column) -> Column:
            prev_window = get(sorted_windows, index - 1)
            next_window = get(sorted_windows, index + 1)
            return window["text"].eqNullSafe(prev_window["text"]) | window[
                "text"
            ].eqNullSafe(next_window["text"])

        return sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_tokens(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, index: least(lit(width), start - get(starts, index - 1)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    return evaluate_once(
        evaluate_once(sort_array(windows), find_repeated_starts), count_covered_tokens
    )


def count_repeated_words(tokens: Column, width: int) -> Column:
    """Count the tokens covered by a window of ``width`` tokens that occurs more than once in the array."""
    has_duplicate_hashes = evaluate_once(
        window_hashes(tokens, width),
        lambda hashes: size(array_distinct(hashes)) < size(hashes),
    )
    return when(has_duplicate_hashes, _count_repeat_coverage(tokens, width)).otherwise(
        0
    )


def count_duplicate_lines(text: Column) -> Column:
    """Count the lines that contain a word and duplicate an earlier line."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return evaluate_once(
        lines, lambda values: size(values) - size(array_distinct(values))
    )


def with_text_statistics(
    docs: DataFrame,
    min_words: int = 20,
    repeat_width: int = 8,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and ``base_failed``.

    A document fails if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of them are in
    windows repeated within it. Null and empty texts get 0 for every metric and fail. Each row is evaluated
    independently and without truncation, in O(n log n) time for n words.
    """
    text = coalesce("text", lit(""))

    def compute_metrics(tokens: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": regexp_count(text, lit(SYMBOLS)),
            "n_dup_lines": count_duplicate_lines(text),
            "n_repeat_words": count_repeated_words(tokens, repeat_width),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    docs_with_metrics = with_struct_fields(
        docs, evaluate_once(split_words(text), compute_metrics)
    )
    return docs_with_metrics.withColumn(
        "base_failed", (col("n_words") < min_words) | is_repetitive
    )
