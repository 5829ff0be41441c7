import pytest
from pyspark.sql.functions import size
from xxhash import xxh64_intdigest

from chatterscope.llm.sketches import (
    containment,
    downsample_sketch,
    merge,
    sketch,
    to_hex,
    with_containment,
)
from tests.llm.support import (
    corpus,
    make_document,
    make_edge_case_documents,
    random_text,
    split_words,
    with_conflicting_columns,
)
from tests.support import records, collect_sorted_tuples


def brute_force_sketch(text, fraction):
    word_hashes = [
        xxh64_intdigest(word.encode(), 42).to_bytes(8, "little")
        for word in split_words(text)
    ]
    retained = set()
    for start in range(len(word_hashes) - 4):
        shingle_hash = 42
        for word_hash in word_hashes[start : start + 5]:
            shingle_hash = xxh64_intdigest(word_hash, shingle_hash)
        if (hash_offset := shingle_hash ^ 2**63) < fraction * 2**64:
            retained.add(hash_offset - 2**63)
    return sorted(retained)


def test_retains_every_hash_below_threshold(spark):
    sketches = corpus(spark, make_edge_case_documents()).select(
        "text", sketch("text"), to_hex(sketch("text"))
    )
    for text, hashes, hex_string in collect_sorted_tuples(sketches):
        if not 0 < len(split_words(text)) < 5:
            assert hashes == brute_force_sketch(text, 1 / 8)
        assert hex_string == "".join(f"{value % 2**64:016x}" for value in hashes)


def test_estimates_containment_between_texts_of_different_lengths(spark):
    page = random_text("page", 1000)
    other = random_text("other", 1000)
    row = page, f"{page} {other}", f"{random_text(0, 20_000)} {page}", ""
    texts = spark.createDataFrame(
        [row], "page string, half string, book string, blank string"
    )
    pairs = [
        ("page", "book"),
        ("half", "book"),
        ("book", "page"),
        ("page", "blank"),
        ("blank", "page"),
    ]
    (actual,) = collect_sorted_tuples(
        texts.select(
            *(
                containment(sketch(query), sketch(reference))
                for query, reference in pairs
            )
        )
    )
    assert actual == (
        1.0,
        pytest.approx(0.5, abs=0.1),
        pytest.approx(1 / 21, abs=0.02),
        0.0,
        None,
    )


def test_merges_and_downsamples_sketches(spark):
    texts = spark.createDataFrame(
        [(random_text(1, 400), random_text(2, 400), "two words")],
        "a string, b string, short string",
    )
    (actual,) = collect_sorted_tuples(
        texts.select(
            downsample_sketch(merge(sketch("a", 1), sketch("b", 0.5)), 0.1),
            size(sketch("short", 1)),
        )
    )
    assert actual == (
        sorted(
            brute_force_sketch(random_text(1, 400), 0.1)
            + brute_force_sketch(random_text(2, 400), 0.1)
        ),
        1,
    )


def test_computes_containment_against_reference_corpus(spark, distributed):
    reference_docs = corpus(
        spark,
        [
            make_document(0, random_text("twice", 60)),
            make_document(1, random_text("unnamed", 27)),
            make_document(2, None),
        ],
    )
    docs = with_conflicting_columns(corpus(spark, make_edge_case_documents()))
    actual = collect_sorted_tuples(
        with_containment(docs, reference_docs, fraction=1), "text", "containment"
    )
    expected = {random_text("twice", 60): 1.0, random_text("unnamed", 50): 0.5}
    assert len(actual) == len(make_edge_case_documents())
    assert all(
        score == (expected.get(text, 0.0) if split_words(text) else None)
        for text, score in actual
    )


def test_empty_tables(spark):
    assert records(with_containment(corpus(spark, []), corpus(spark, []))) == []
