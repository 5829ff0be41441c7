from collections import Counter

from chatterscope.llm.line_frequency import BoilerplateThresholds, remove_frequent_lines
from chatterscope.llm.queries import document_quality
from chatterscope.llm.text_statistics import with_text_statistics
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

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_edge_case_metrics_match_brute_force(spark):
    passage = random_text(1, 9)
    texts = [
        "x " * 8,
        "x " * 9,
        "x " * 20_000,
        f"{passage} <b> {passage}",
        "a\na\n \n \na\r\na",
        random_text(2, 300, "a"),
    ]
    rows = make_edge_case_documents() + [
        make_document(i, text) for i, text in enumerate(texts)
    ]
    actual = collect_sorted_tuples(
        with_text_statistics(with_conflicting_columns(corpus(spark, rows))),
        "doc_id",
        *METRIC_COLUMNS,
    )
    assert actual == sort_tuples(
        (row["doc_id"], *compute_expected_metrics(row["text"])) for row in rows
    )


def test_query_computes_metrics_for_every_document_without_python_udfs(
    spark, small_dir
):
    result = document_quality(spark, small_dir)
    expected = [
        (row["doc_id"], *compute_expected_metrics(row["text"]))
        for row in read_parquet_rows(small_dir, "documents")
    ]
    assert collect_sorted_tuples(result, "doc_id", *METRIC_COLUMNS) == sort_tuples(
        expected
    )
    outcome_counts = Counter(collect_sorted_tuples(result, "base_failed", "kept"))
    assert (
        outcome_counts[True, True] == 0
        and outcome_counts[False, True] > 20 * outcome_counts[False, False]
    )
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_lines_are_counted_per_host_and_per_document(spark, distributed):
    def make_page(doc_id, host, *lines):
        return make_document(
            doc_id, "\n".join([random_text(doc_id, 20), *lines]), source=host
        )

    rows = [
        *(make_page(i, "big", "", f"Copyright  {2020 + i} ") for i in range(3)),
        make_document(3, "COPYRIGHT 1999\nhi", source="big"),
        make_page(4, "other", "Copyright 2020"),
        *[make_page(5, "echo", "again", "again", "again", "again")] * 4,
        *(make_page(i, None, "no host") for i in range(6, 10)),
    ]
    thresholds = BoilerplateThresholds(max_documents=3, max_host_share=1.0)
    cleaned = remove_frequent_lines(
        with_conflicting_columns(corpus(spark, rows + make_edge_case_documents())),
        limits=thresholds,
    )
    assert collect_sorted_tuples(
        cleaned, "doc_id", "clean_text", "removed_lines", "depleted"
    ) == sort_tuples(
        [
            *((i, random_text(i, 20) + "\n", [2], False) for i in range(3)),
            (3, "hi", [0], True),
            *((row["doc_id"], row["text"], [], False) for row in rows[4:9]),
            *((i, random_text(i, 20), [1], False) for i in range(6, 10)),
            *(
                (row["doc_id"], row["text"], [], not split_words(row["text"]))
                for row in make_edge_case_documents()
            ),
        ]
    )


def test_host_share_threshold_removes_boilerplate_from_small_host(spark):
    rows = [
        make_document(i, random_text(i, 20) + "\nmenu" * (i < 4), source="small")
        for i in range(6)
    ]
    rows += [
        make_document(i, random_text(i, 20) + "\nmenu" * (i < 14), source="large")
        for i in range(10, 40)
    ]
    assert (
        collect_sorted_tuples(
            remove_frequent_lines(corpus(spark, rows)).where("text != clean_text"),
            "source",
        )
        == [("small",)] * 4
    )


def test_empty_table(spark):
    assert records(remove_frequent_lines(with_text_statistics(corpus(spark, [])))) == []
