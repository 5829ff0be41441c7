import hashlib
import random
from collections import Counter

import pytest

from chatterscope.llm import substrings
from chatterscope.llm.frames import select_with_row_key, scratch
from chatterscope.llm.queries import repeated_passages
from chatterscope.llm.tasks import to_utf8_bytes
from tests.llm.support import (
    corpus,
    make_document,
    make_edge_case_documents,
    sort_tuples,
    random_text,
    split_words,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import records, collect_sorted_tuples


def brute_force_dedup(rows, width):
    """Yield (doc_id, word count, removed word count, remaining words) per row after removing repeated n-grams."""
    doc_words = [split_words(row["text"]) for row in rows]
    doc_ngrams = [
        [" ".join(words[i : i + width]) for i in range(len(words) - width + 1)]
        for words in doc_words
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for row, words, ngrams in zip(rows, doc_words, doc_ngrams):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(width)
        }
        yield row["doc_id"], len(words), len(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]


def assert_matches_brute_force(docs, rows, width):
    deduplicated = substrings.remove_repeated_spans(docs, width)
    actual = collect_sorted_tuples(
        deduplicated, "doc_id", "n_words", "n_removed", "clean_text", "text"
    )
    assert sort_tuples(
        (*row[:3], split_words(row[3])) for row in actual
    ) == sort_tuples(brute_force_dedup(rows, width))
    assert all(
        clean_text == text
        for _, _, n_removed, clean_text, text in actual
        if not n_removed
    )


@pytest.mark.parametrize(("width", "vocabulary"), [(1, 3000), (4, 9), (12, 2)])
def test_matches_brute_force_on_graph_with_branches_and_cycles(
    spark, distributed, width, vocabulary
):
    rng = random.Random(width)
    texts = [
        " ".join(str(rng.randrange(vocabulary)) for _ in range(rng.randint(0, 80)))
        for _ in range(40)
    ]
    rows = [
        make_document(i, text)
        for i, text in enumerate([*texts, "0 " * 50, "0 1 " * 30, texts[0]])
    ]
    assert_matches_brute_force(corpus(spark, rows), rows, width)


def test_edge_case_rows_and_passages_near_window_width(spark):
    rows = make_edge_case_documents() + [
        make_document(1, f"{random_text('self', 35)} between {random_text('self', 35)}")
    ]
    for length in (34, 35, 36, 200):
        passage = random_text(length, length)
        rows.append(
            make_document(length, f"{random_text(-length - 0.5, 40)} {passage} end")
        )
        rows += [
            make_document(length, f"start{i}\n" + passage.replace(" ", " \t"))
            for i in range(30)
        ]
    assert_matches_brute_force(with_conflicting_columns(corpus(spark, rows)), rows, 35)


def test_preserves_formatting_around_removed_spans(spark):
    rows = [
        make_document(0, "Title\n\na b c  rest\tof it\n"),
        make_document(1, "x a b c\n"),
        make_document(2, " a b c "),
    ]
    deduplicated = substrings.remove_repeated_spans(corpus(spark, rows), 3)
    assert collect_sorted_tuples(
        deduplicated, "doc_id", "clean_text", "removed_spans"
    ) == [
        (0, "Title\n\nrest\tof it\n", [{"start": 1, "stop": 4}]),
        (1, "x", [{"start": 1, "stop": 4}]),
        (2, "", [{"start": 0, "stop": 3}]),
    ]


def test_compacted_paths_split_only_where_walks_enter_or_exit(spark):
    rows = [
        make_document(0, "p a b c d e f g h q"),
        make_document(1, "r a b c d e f g h s"),
        make_document(2, "t d e f u"),
    ]
    with scratch(spark, "test") as materialize:
        walks = substrings.find_candidate_walks(
            select_with_row_key(corpus(spark, rows), to_utf8_bytes("text")),
            2,
            materialize,
        )
        paths = substrings.compact_paths(
            materialize(substrings.find_repeated_edges(walks))
        )
        assert collect_sorted_tuples(paths, "length", "copies") == [
            (2, 2),
            (2, 3),
            (3, 2),
        ]


def test_verification_rejects_span_with_different_words(spark):
    key_schema = "doc_key long, row_hash long"
    texts = spark.createDataFrame(
        [(0, 0, b"a b c"), (1, 1, b"x a  b"), (2, 2, b"a c b")],
        f"{key_schema}, text binary",
    )
    spans = spark.createDataFrame(
        [(0, 0, 0, 2), (1, 1, 1, 3), (2, 2, 0, 2)], f"{key_schema}, start int, stop int"
    )
    with scratch(spark, "test") as materialize:
        assert collect_sorted_tuples(
            substrings.verify_duplicate_spans(texts, spans, materialize), "doc_key"
        ) == [(0,), (1,)]


def test_query_returns_sha256_of_remaining_words(spark, medium_dir):
    expected = [
        (*fields, hashlib.sha256(" ".join(words).encode()).hexdigest())
        for *fields, words in brute_force_dedup(
            read_parquet_rows(medium_dir, "documents"), 35
        )
    ]
    assert collect_sorted_tuples(repeated_passages(spark, medium_dir)) == sort_tuples(
        expected
    )


def test_empty_table(spark):
    assert records(substrings.remove_repeated_spans(corpus(spark, []))) == []
