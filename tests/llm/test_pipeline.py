from collections import Counter

import pytest

import corpus_pipeline
from chatterscope.workspace import stage
from tests.llm.support import (
    DOCUMENTS,
    corpus,
    make_document,
    make_edge_case_documents,
    random_text,
    split_words,
    with_conflicting_columns,
)
from tests.support import records


def test_each_stage_processes_previous_stage_output(spark):
    def make_text(seed, n_words):
        return random_text(seed, n_words, "aeiklmnt")

    passage = make_text("shared", 60)
    clean_rows = [
        make_document(i, make_text(i, 80), "xa", "ab"[i % 2]) for i in range(10, 40)
    ]
    rows = [
        make_document(0, "12345 ...", "xa", "a"),
        make_document(1, random_text(1, 80, "αβγδεζ"), None, "a"),
        make_document(2, make_text("copied", 3000), "xa", "c"),
        make_document(3, make_text("copied", 3000) + " tail", "xa", "c"),
        make_document(4, f"{make_text(4, 20)} {passage}", "xa", "b"),
        make_document(5, passage, None, "b"),
    ]
    docs = corpus(spark, rows + clean_rows)
    outputs = []
    for name, transform in corpus_pipeline.STAGES:
        docs = stage(transform(spark, docs, ""), name)
        outputs.append(sorted(records(docs), key=lambda row: row["doc_id"]))
    language_filtered, deduplicated, span_deduplicated, mixed, packed = outputs

    assert language_filtered == rows[2:] + clean_rows
    assert deduplicated == [rows[2], *rows[4:], *clean_rows]
    assert span_deduplicated == [
        rows[2],
        make_document(4, make_text(4, 20), "xa", "b"),
        *clean_rows,
    ]
    assert all(row in span_deduplicated for row in mixed)
    word_counts = Counter()
    for row in mixed:
        word_counts[row["source"]] += len(split_words(row["text"]))
    assert word_counts["b"] == pytest.approx(2 * word_counts["a"], abs=160)
    assert [row["doc_id"] for row in packed if row["piece"] == 0] == [
        row["doc_id"] for row in mixed
    ]


@pytest.mark.parametrize("rows", [[], make_edge_case_documents()], ids=["empty", "odd"])
@pytest.mark.parametrize(
    ("number", "odd_rows_left"), list(enumerate([8, 9, 11, None, None]))
)
def test_stages_handle_edge_case_and_empty_tables(spark, rows, number, odd_rows_left):
    docs = corpus(spark, rows)
    result = corpus_pipeline.STAGES[number][1](
        spark, with_conflicting_columns(docs), ""
    )
    actual = records(result)
    assert number == 4 or result.dtypes == docs.dtypes
    assert bool(actual) == bool(rows) and (
        not rows or odd_rows_left in (None, len(actual))
    )


def test_language_filter_keeps_all_texts_with_letters_in_unlabelled_corpus(spark):
    docs = corpus(
        spark,
        [make_document(0, "word"), make_document(1, "42"), make_document(2, None)],
    )
    assert records(corpus_pipeline.keep_known_languages(spark, docs, "")) == [
        make_document(0, "word")
    ]


def test_run_returns_packed_sequences(spark, small_dir):
    pieces = records(corpus_pipeline.run(spark, small_dir))
    assert corpus_pipeline.COLUMNS == tuple(DOCUMENTS.names)
    assert (
        sum(row["length"] for row in pieces)
        > 0.95 * 4096 * len({row["sequence_id"] for row in pieces})
        > 0
    )
