"""Substring deduplication by compacting the De Bruijn graph of a corpus.

Each window of k words is an edge from its first k - 1 words to its last k - 1, and each document is a walk.

1. Most edges occur once and are pruned before the graph is built. A window's anchor is its minimizer, the half-length
   subwindow with the minimum hash. A window can only repeat if its anchor does. About one word in ten starts an anchor.
2. The remaining edges are counted. A self-join links each repeated edge to its successor if no walk enters, leaves,
   starts or ends between them. The unmatched edges are the boundaries of the nonbranching paths.
3. Each path is joined on its first edge to find its positions in the documents.
4. The words at those positions are reread, and a span is a duplicate only if their 128-bit digest occurs at least
   twice. Collisions of the 64-bit edge hashes, which are inevitable in a large corpus, therefore remove no text.

Counts use partial aggregation and joins read materialized tables, so no task collects all copies of a frequent passage.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from itertools import chain

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    get,
    inline,
    lead,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from chatterscope.llm.frames import (
    ROW_KEY,
    Materializer,
    left_join_on_key,
    select_with_row_key,
    row_key,
    scratch,
    with_struct_fields,
)
from chatterscope.llm.tasks import make_arrow_udf, slices, to_utf8_bytes
from chatterscope.llm.words import WordSequence
from chatterscope.workspace import stage

WINDOW_WORDS = 35

_SPANS_SCHEMA = "array<struct<start int, stop int>>"


def _merge_ranges(starts: Iterable[int], stops: Iterable[int]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges. The input must be sorted by start."""
    merged = []
    for start, stop in zip(starts, stops):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        else:
            merged.append((start, stop))
    return merged


def _find_anchors(
    text: bytes, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Return the hash of each anchor and the range of windows that share it."""
    words = text.split()
    if len(words) < width:
        return None
    anchor_width = max(width // 2, 1)
    # A sum of word hashes is sufficient: anchor collisions only add a few extra edges to the graph.
    prefix_sums = np.fromiter(
        chain([0], map(xxh3_64_intdigest, words)), np.uint64, len(words) + 1
    ).cumsum()
    hashes = (prefix_sums[anchor_width:] - prefix_sums[:-anchor_width]).view(np.int64)
    windows = sliding_window_view(hashes, width - anchor_width + 1)
    positions = np.concatenate(
        [chunk.argmin(axis=1) for chunk in slices(windows, 2**16)]
    ) + np.arange(len(windows))
    bounds = np.concatenate(
        ([0], np.flatnonzero(positions[1:] != positions[:-1]) + 1, [len(positions)])
    ).astype(np.int32)
    return hashes[positions[bounds[:-1]]], bounds[:-1], bounds[1:]


def _build_walks(
    text: bytes, starts: list[int], stops: list[int], width: int
) -> list[tuple[int, np.ndarray]]:
    sequence = WordSequence(text)
    return [
        (start, sequence.hashes(width, start, stop))
        for start, stop in _merge_ranges(starts, stops)
    ]


def _hash_spans(text: bytes, starts: list[int], stops: list[int]) -> list[bytes]:
    return list(map(xxh3_128_digest, map(WordSequence(text).between, starts, stops)))


def _remove_spans(
    text: bytes, starts: list[int] | None, stops: list[int] | None
) -> tuple:
    """Return the word count, removed word count, removed spans and cleaned text (None if unchanged)."""
    if not starts:
        return len(text.split()), 0, [], None
    codes = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (codes == ord(" ")) | ((codes >= ord("\t")) & (codes <= ord("\r")))
    offsets = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
    )
    spans = _merge_ranges(starts, stops)
    n_words = len(offsets) - 1
    bounds = [0, *offsets[np.ravel(spans)], len(text)]
    clean_text = b"".join(
        text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
    )
    return (
        n_words,
        sum(stop - start for start, stop in spans),
        spans,
        clean_text if spans[-1][1] < n_words else clean_text.rstrip(),
    )


def _filter_repeated(
    spans: DataFrame, column: str, materialize: Materializer
) -> DataFrame:
    duplicate_keys = materialize(
        spans.groupBy(column).count().where("count > 1").select(column)
    )
    return spans.join(duplicate_keys, column, "left_semi")


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*ROW_KEY).agg(
        sort_array(collect_set(struct("start", "stop"))).alias("spans")
    )


def find_candidate_walks(
    texts: DataFrame, width: int, materialize: Materializer
) -> DataFrame:
    """Return the keyed texts that have a repeated anchor, adding ``walks``: the runs of potentially repeated edges."""
    anchors_udf = make_arrow_udf(
        partial(_find_anchors, width=width),
        "anchor array<long>, start array<int>, stop array<int>",
    )
    walks_udf = make_arrow_udf(
        partial(_build_walks, width=width),
        "array<struct<start int, edges array<long>>>",
    )
    with scratch(texts.sparkSession, "anchors") as materialize_temp:
        anchors = materialize_temp(
            with_struct_fields(texts, anchors_udf("text")).drop("text")
        )
        ranges = anchors.select(*ROW_KEY, inline(arrays_zip("anchor", "start", "stop")))
        candidates = texts.join(
            materialize_temp(
                _group_spans_by_document(
                    _filter_repeated(ranges, "anchor", materialize_temp)
                )
            ),
            list(ROW_KEY),
        )
        return materialize(
            candidates.select(
                *ROW_KEY,
                "text",
                walks_udf("text", "spans.start", "spans.stop").alias("walks"),
            )
        )


def _explode_walks(walks: DataFrame) -> DataFrame:
    """Return one row per edge occurrence, with its ``start`` position in the document and the next edge."""
    return (
        walks.select(*ROW_KEY, inline("walks"))
        .select("*", posexplode("edges").alias("step", "edge"))
        .select(
            *ROW_KEY,
            "edge",
            (col("start") + col("step")).alias("start"),
            get("edges", col("step") + 1).alias("following"),
        )
    )


def find_repeated_edges(walks: DataFrame) -> DataFrame:
    """Return each edge with two or more ``copies``, and its ``successor`` if all copies have the same next edge.

    The steps of a walk have consecutive addresses, so the minimum ``address`` increases by one along a nonbranching
    path, and ``home`` identifies one document containing the whole path. ``walks`` must be a materialized table so
    that rows are read in the same order if a task is retried.
    """
    has_unique_successor = (F.min("following") == F.max("following")) & (
        count("following") == count("*")
    )
    return (
        _explode_walks(walks)
        .withColumn("address", monotonically_increasing_id())
        .groupBy("edge")
        .agg(
            count("*").alias("copies"),
            when(has_unique_successor, F.min("following")).alias("successor"),
            F.min("address").alias("address"),
            F.min("row_hash").alias("home"),
        )
        .where("copies > 1")
    )


def compact_paths(edges: DataFrame) -> DataFrame:
    """Return the first ``edge``, the ``length`` in edges and the number of ``copies`` of each maximal nonbranching path."""
    predecessors = edges.alias("leaving")
    successors = edges.alias("entering")
    join_conditions = [
        col("leaving.address") + 1 == col("entering.address"),
        col("leaving.successor") == col("entering.edge"),
        col("leaving.copies") == col("entering.copies"),
    ]
    is_path_start = col("leaving.address").isNull()
    is_path_end = col("entering.address").isNull()
    bounds = (
        predecessors.join(successors, join_conditions, "full")
        .where(is_path_start | is_path_end)
        .select(
            *(
                coalesce(f"leaving.{name}", f"entering.{name}").alias(name)
                for name in ("home", "address")
            ),
            is_path_end.alias("closes"),
            "entering.edge",
            "entering.copies",
        )
    )
    last_address = lead("address").over(
        Window.partitionBy("home").orderBy("address", "closes")
    )
    bounds_with_length = bounds.withColumn(
        "length", (last_address - col("address") + 1)
    )
    return bounds_with_length.where(~col("closes")).select(
        "edge", col("length").cast("int"), "copies"
    )


def verify_duplicate_spans(
    texts: DataFrame, spans: DataFrame, materialize: Materializer
) -> DataFrame:
    """Keep the spans whose words, reread from the keyed texts, have the same digest as another span."""
    digests = make_arrow_udf(_hash_spans, "array<binary>")(
        "text", "spans.start", "spans.stop"
    )
    texts_with_spans = texts.join(_group_spans_by_document(spans), list(ROW_KEY))
    hashed_spans = materialize(
        texts_with_spans.select(
            *ROW_KEY, "spans.start", "spans.stop", digests.alias("digest")
        )
    )
    return _filter_repeated(
        hashed_spans.select(*ROW_KEY, inline(arrays_zip("start", "stop", "digest"))),
        "digest",
        materialize,
    )


def _find_repeated_spans(docs: DataFrame, width: int) -> DataFrame:
    spark = docs.sparkSession
    with scratch(spark, "substrings") as materialize:
        walks = find_candidate_walks(
            select_with_row_key(docs, to_utf8_bytes("text")), width, materialize
        )
        with scratch(spark, "edges") as materialize_temp:
            paths = materialize(
                compact_paths(materialize_temp(find_repeated_edges(walks)))
            )
        spans = (
            _explode_walks(walks)
            .join(paths, "edge")
            .withColumn("stop", col("start") + col("length") + (width - 1))
        )
        return stage(
            _group_spans_by_document(
                verify_duplicate_spans(walks.drop("walks"), spans, materialize)
            ),
            "repeated-spans",
        )


def remove_repeated_spans(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by a window of ``width`` words that occurs more than once in the corpus.

    Adds ``clean_text``, ``n_words``, ``n_removed`` and ``removed_spans`` (zero-based word positions, ``stop`` exclusive).
    All occurrences are removed, within and across documents, so no tie-breaking is needed. Whitespace before a removed
    span is kept unless the span ends the text. Texts are processed without truncation; null, empty and unaffected texts
    are returned unchanged. Duplicate rows count as repeats of each other, and ids may be null or non-unique.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    spans = _find_repeated_spans(
        docs.select("doc_id", "text"), width
    ).withColumnRenamed("spans", "removed_spans")
    remove_spans_udf = make_arrow_udf(
        _remove_spans,
        f"n_words long, n_removed long, removed_spans {_SPANS_SCHEMA}, clean_text binary",
    )
    docs_with_spans = left_join_on_key(docs, spans, row_key("doc_id", "text"))
    result = with_struct_fields(
        docs_with_spans,
        remove_spans_udf(
            to_utf8_bytes("text"), "removed_spans.start", "removed_spans.stop"
        ),
    )
    return result.withColumn(
        "clean_text", coalesce(col("clean_text").cast("string"), "text")
    )
