from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from chatterscope.llm.mixing import mix_sources, with_source_targets
from chatterscope.llm.queries import rotating_weights, source_mix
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

SOURCES_SCHEMA = "source string, source_size long, weight double"


def test_redistributes_excess_budget_from_capped_sources(spark):
    sources = spark.createDataFrame(
        [("a", 1, 1.0), ("b", 10, 1.0), ("c", 89, 2.0), ("d", 5, 0.0)], SOURCES_SCHEMA
    )
    targets = with_source_targets(sources, budget=100, max_epochs=3)
    assert dict(collect_sorted_tuples(targets, "source", "target")) == {
        "a": 3,
        "b": 30,
        "c": 67,
        "d": 0,
    }


@pytest.mark.parametrize("weight", [-1.0, float("inf"), float("nan")])
def test_rejects_invalid_weights(spark, weight):
    with pytest.raises(ValueError):
        with_source_targets(
            spark.createDataFrame([("a", 1, weight)], SOURCES_SCHEMA), 1, 1
        )


def test_computes_targets_for_skewed_sources(spark, distributed):
    sources = [f"host{i}" if i % 3 else "busy" for i in range(900)]
    rows = [
        make_document(i, "w " * (1 + i % 40), source=name)
        for i, name in enumerate(sources)
    ]
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(split_words(row["text"]))
    weights = {
        name: (rank % 3 + 1) * sizes[name] ** 0.25
        for rank, name in enumerate(sorted(sizes))
    }
    capped = {}
    while True:
        scale = (sizes.total() - sum(capped.values())) / sum(
            weights[name] for name in sizes.keys() - capped.keys()
        )
        next_capped = {
            name: 3 * size
            for name, size in sizes.items()
            if scale * weights[name] >= 3 * size
        }
        if next_capped == capped:
            break
        capped = next_capped

    mix = mix_sources(
        corpus(spark, rows),
        lambda rank: rotating_weights(rank) * col("source_size") ** 0.25,
    )
    expected = {name: scale * weight for name, weight in weights.items()} | capped
    assert capped and dict(
        collect_sorted_tuples(mix.report(), "source", "target")
    ) == pytest.approx(expected)


def test_every_prefix_matches_target_proportions_regardless_of_partitioning(
    spark, distributed
):
    rows = [
        make_document(i, random_text(i, 1 + i % 10), source="aaaabbc"[i % 7])
        for i in range(700)
    ]
    weights = {"a": 1, "b": 2, "c": 1}
    docs = corpus(spark, rows)
    mixed, mixed_repartitioned = (
        collect_sorted_tuples(
            mix_sources(df, weights, budget=4000).documents(),
            "position",
            "source",
            "epoch",
            "text",
        )
        for df in (docs, docs.repartition(5))
    )
    assert mixed == mixed_repartitioned
    offsets = list(accumulate((len(split_words(row[3])) for row in mixed), initial=0))
    assert [row[0] for row in mixed] == offsets[:-1] and 3990 < offsets[-1] <= 4000
    word_counts, epochs = Counter(), Counter()
    for (_, source, epoch, text), end in zip(mixed, offsets[1:]):
        word_counts[source] += len(split_words(text))
        assert all(
            abs(word_counts[name] - end * weight / 4) <= 20
            for name, weight in weights.items()
        )
        assert epoch >= epochs[source]
        epochs[source] = epoch
    assert epochs == {"a": 0, "b": 1, "c": 1}


def test_query_meets_source_targets_within_tolerance(spark, medium_dir):
    rows = read_parquet_rows(medium_dir, "documents")
    actual = records(source_mix(spark, medium_dir))
    sizes = {row["doc_id"]: len(split_words(row["text"])) for row in rows}
    assert sort_tuples((row["doc_id"], row["size"]) for row in actual) == sort_tuples(
        sizes.items()
    )
    assert all(
        row["taken"] in [copies * row["size"] for copies in range(4)] for row in actual
    )
    assert (
        0
        <= sum(sizes.values()) - sum(row["taken"] for row in actual)
        < max(sizes.values())
    )
    for source in {row["source"] for row in rows}:
        source_rows = [row for row in actual if row["source"] == source]
        assert source_rows[0]["source_size"] == sum(row["size"] for row in source_rows)
        deviation = sum(row["taken"] for row in source_rows) - source_rows[0]["target"]
        assert abs(deviation) < min(
            max(row["size"] for row in source_rows), 0.05 * source_rows[0]["target"]
        )


@pytest.mark.parametrize("epochs_before", [0, 1])
def test_fills_target_with_short_documents_when_long_ones_exceed_it(
    spark, epochs_before
):
    sizes = [5000] * 6 + [10] * 60
    rows = [
        make_document(i, random_text(i, size), source="a")
        for i, size in enumerate(sizes)
    ]
    mix = mix_sources(
        corpus(spark, rows), {"a": 1}, budget=epochs_before * sum(sizes) + 500
    )
    copies = Counter(
        (size, taken // size - epochs_before)
        for size, taken in collect_sorted_tuples(mix.report(), "size", "taken")
    )
    assert copies == {(5000, 0): 6, (10, 1): 50, (10, 0): 10}


def test_report_and_sampled_documents_agree_on_edge_case_rows(spark):
    rows = make_edge_case_documents()
    mix = mix_sources(
        with_conflicting_columns(corpus(spark, rows)), rotating_weights, budget=10**6
    )
    sizes = [len(split_words(row["text"])) for row in rows]
    assert collect_sorted_tuples(
        mix.report(), "doc_id", "source", "size", "taken"
    ) == sort_tuples(
        (row["doc_id"], row["source"], size, 3 * size) for row, size in zip(rows, sizes)
    )
    assert collect_sorted_tuples(
        mix.documents(), "doc_id", "text", "epoch"
    ) == sort_tuples(
        (row["doc_id"], row["text"], epoch)
        for row, size in zip(rows, sizes)
        if size
        for epoch in range(3)
    )


def test_assigns_source_weights_in_code_point_order_with_nulls_last(spark):
    rows = [
        make_document(i, "w " * 9, source=source)
        for i, source in enumerate([None, "😀", "\uffff", "a", "B"])
    ]
    actual = collect_sorted_tuples(
        mix_sources(corpus(spark, rows), rotating_weights).report(), "doc_id", "target"
    )
    assert actual == [(0, 10.0), (1, 5.0), (2, 15.0), (3, 10.0), (4, 5.0)]


def test_empty_table(spark):
    mix = mix_sources(corpus(spark, []), rotating_weights)
    assert records(mix.report()) == records(mix.documents()) == []
