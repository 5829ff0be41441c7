"""Remove lines repeated across a host's documents, and flag documents that are mostly boilerplate.

Uses only built-in Spark functions. Lines are shuffled as hashes; text is shuffled only if ``clean_text`` is read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from chatterscope.llm.frames import (
    ROW_KEY,
    Materializer,
    left_join_on_key,
    select_with_row_key,
    row_key,
    scratch,
)
from chatterscope.llm.words import WHITESPACE_PATTERN, evaluate_once, index_range
from chatterscope.workspace import stage


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for removing boilerplate lines and for flagging the cleaned document as ``depleted``.

    A line is removed if it appears in more than ``max_documents`` documents of its host. To cover small hosts, it is
    also removed if it appears in at least ``min_documents`` and more than ``max_host_share`` of the host's documents.
    """

    max_documents: int = 10
    min_documents: int = 4
    max_host_share: float = 0.3
    min_kept_chars: int = 50
    min_kept_share: float = 0.3


def normalise_line(line: Column) -> Column:
    """Normalise a line's case, whitespace and numbers (such as the year in a footer)."""
    return lower(
        trim(
            regexp_replace(regexp_replace(line, "[0-9]+", "0"), WHITESPACE_PATTERN, " ")
        )
    )


def _hash_lines(docs: DataFrame, host_col: str) -> DataFrame:
    """Return one row per distinct document, with the index, length and hash of each non-blank line."""

    def to_line_struct(line: Column, index: Column) -> Column:
        return struct(
            index.alias("place"),
            length(line).alias("chars"),
            xxhash64(normalise_line(line)).alias("line"),
        )

    all_lines = transform(split(coalesce("text", lit("")), "\n"), to_line_struct)
    non_blank_lines = F.filter(
        all_lines, lambda line: line["line"] != xxhash64(lit(""))
    )
    return select_with_row_key(
        docs, xxhash64(host_col).alias("host"), non_blank_lines.alias("lines")
    ).distinct()


def _find_boilerplate_lines(
    hashed_docs: DataFrame, limits: BoilerplateThresholds, materialize: Materializer
) -> DataFrame:
    """Return the (host, line) pairs whose document frequency exceeds the thresholds."""
    host_counts = materialize(
        hashed_docs.groupBy("host").agg(count("*").alias("host_documents"))
    )
    line_counts = materialize(
        hashed_docs.select("host", explode(array_distinct("lines.line")).alias("line"))
        .groupBy("host", "line")
        .agg(count("*").alias("documents"))
        .where(col("documents") >= min(limits.min_documents, limits.max_documents + 1))
    )
    threshold = least(
        lit(limits.max_documents), limits.max_host_share * col("host_documents")
    )
    return (
        line_counts.join(host_counts, "host")
        .where(col("documents") > threshold)
        .select("host", "line")
    )


def _compute_line_removals(
    docs: DataFrame, host_col: str, limits: BoilerplateThresholds
) -> DataFrame:
    """Return the row key, ``removed_lines`` and ``depleted`` for each distinct document."""
    with scratch(docs.sparkSession, "lines") as materialize:
        hashed_docs = materialize(_hash_lines(docs, host_col))
        removals = (
            hashed_docs.select(*ROW_KEY, "host", inline("lines"))
            .join(
                materialize(_find_boilerplate_lines(hashed_docs, limits, materialize)),
                ["host", "line"],
                "left_semi",
            )
            .groupBy(*ROW_KEY)
            .agg(
                sort_array(collect_list("place")).alias("places"),
                F.sum("chars").alias("lost"),
            )
        )
        total_chars = aggregate("lines.chars", lit(0), lambda acc, x: acc + x)
        min_remaining_chars = greatest(
            lit(limits.min_kept_chars), limits.min_kept_share * col("chars")
        )
        results = (
            hashed_docs.select(*ROW_KEY, total_chars.alias("chars"))
            .join(removals, list(ROW_KEY), "left")
            .select(
                *ROW_KEY,
                coalesce("places", array().cast("array<int>")).alias("removed_lines"),
                coalesce(
                    col("chars") - col("lost") < min_remaining_chars, col("chars") == 0
                ).alias("depleted"),
            )
        )
        return stage(results, "line-verdicts")


def remove_frequent_lines(
    docs: DataFrame,
    host_col: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Add ``clean_text``, ``removed_lines`` (zero-based line indices) and ``depleted``.

    Lines are normalised and counted once per document, grouped by ``host_col``. Null hosts form their own group.
    Rows with the same id, text and host count as one document and get the same result. Blank lines are always kept.
    Null or blank text is returned unchanged and flagged as depleted; other documents are flagged only if lines were
    removed and too little text remains. Long texts are not truncated.
    """
    key_cols = ("doc_id", "text", host_col)
    joined = left_join_on_key(
        docs,
        _compute_line_removals(docs.select(*key_cols), host_col, limits),
        row_key(*key_cols),
    )

    def concat_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(index_range(size(lines)), "removed_lines")
        return concat_ws("\n", transform(remaining_indices, lambda index: lines[index]))

    return joined.withColumn(
        "clean_text",
        when(
            col("text").isNotNull(),
            evaluate_once(split("text", "\n"), concat_remaining_lines),
        ),
    )
