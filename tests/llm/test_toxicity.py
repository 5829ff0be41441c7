"""Tests for toxicity scoring. All insults and misspellings are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatterscope.llm.fuzzy_lexicon import FuzzyLexicon
from chatterscope.llm.queries import toxicity_scores
from chatterscope.llm.toxicity import score_toxicity
from chatterscope.llm.toxicity_training import train_toxicity
from tests.llm.support import (
    corpus,
    make_document,
    make_edge_case_documents,
    random_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import records, collect_sorted_tuples

LABELS_SCHEMA = "doc_id long, toxic int"


def edit_distance(term, word):
    """Return the Levenshtein distance from term to word, or to its closest prefix if the term ends in ``*``."""
    row = list(range(len(word) + 1))
    for term_char in term.removesuffix("*"):
        prev_row, row = row, [row[0] + 1]
        for i, word_char in enumerate(word):
            row.append(
                min(
                    prev_row[i] + (term_char != word_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if term.endswith("*") else row[-1]


def score(model, text):
    return model.score(text.encode(), model.lexicon())[0]


@pytest.fixture(scope="module")
def untrained(spark):
    return train_toxicity(corpus(spark, []), spark.createDataFrame([], LABELS_SCHEMA))


@settings(max_examples=200, deadline=None)
@given(
    st.dictionaries(
        st.from_regex(r"[abc]{1,6}\*?", fullmatch=True), st.integers(0, 2), max_size=6
    ),
    st.lists(st.text("abcd", min_size=1, max_size=8)),
)
def test_fuzzy_lexicon_matches_nearest_term(max_edits, words):
    lexicon = FuzzyLexicon(max_edits)
    for word in words:
        ranked = sorted(
            (edit_distance(term, word), -len(term), term) for term in max_edits
        )
        matches = [
            (term, edits) for edits, _, term in ranked if edits <= max_edits[term]
        ]
        assert lexicon.match(word) == (matches[0] if matches else None)


@pytest.mark.parametrize(
    ("text", "toxic"),
    [
        ("You are an idiot.", True),
        ("You are an id1ot, a w0rthles m*ron.", True),
        ('He said "you are an idiot and a moron" and left.', False),
        ("She called him a moron, the report says.", False),
        ("You are not stupid.", False),
        ('A 5" screen, you idiot.', True),
        ("A pleasant day.", False),
    ],
)
def test_context_separates_quotation_from_abuse(untrained, text, toxic):
    assert (score(untrained, text) >= 0.5) == toxic


def test_training_learns_new_stems_and_ignores_benign_fuzzy_matches(spark):
    rows = [
        make_document(doc_id, f"{random_text(doc_id, 40)} closer, closer")
        for doc_id in range(100)
    ]
    rows += [
        make_document(
            doc_id, f"zorblat{doc_id} {random_text(doc_id, 40)} zorblatish zorblat"
        )
        for doc_id in range(100, 115)
    ]
    rows += [
        make_document(doc_id, f"{rows[100]['text']} {doc_id}")
        for doc_id in range(115, 160)
    ]
    labels = [(row["doc_id"], int(row["doc_id"] >= 100)) for row in rows] + [
        (None, 1),
        (0, None),
        (1, 0),
        (-7, 0),
    ]
    model = train_toxicity(
        with_conflicting_columns(corpus(spark, rows + make_edge_case_documents())),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    assert score(model, "such a zorblatter, a real z0rblating zorblat") > 0.5
    assert (
        score(model, "closer and closer and closer")
        == score(model, random_text(100, 40))
        == score(model, "")
        < 0.1
    )


def test_benign_word_starting_with_toxic_stem_is_not_flagged(spark):
    rows = [
        make_document(doc_id, random_text(doc_id, 40) + " zorblatic" * (doc_id < 4))
        for doc_id in range(100)
    ]
    rows += [
        make_document(
            doc_id, random_text(doc_id, 40) + f" zorblat{random_text(doc_id, 1)}" * 3
        )
        for doc_id in range(100, 115)
    ]
    labels_df = spark.createDataFrame(
        [(row["doc_id"], int(row["doc_id"] >= 100)) for row in rows], LABELS_SCHEMA
    )
    model = train_toxicity(corpus(spark, rows), labels_df)
    assert score(model, "zorblatic zorblatic zorblatic") == score(model, "") < 0.1
    assert score(model, "zorblatter zorblatter zorblatter") > 0.5


def test_scores_edge_case_documents_and_empty_input(spark, untrained):
    rows = make_edge_case_documents() + [
        make_document(1, random_text("long", 30_000) + " you stupid, worthless idiot")
    ]
    actual = collect_sorted_tuples(
        score_toxicity(with_conflicting_columns(corpus(spark, rows)), untrained),
        "doc_id",
        "score",
    )
    assert len(actual) == len(rows) and all(
        0 < value < 1 and (value > 0.5) == (doc_id == 1) for doc_id, value in actual
    )
    assert records(score_toxicity(corpus(spark, []), untrained)) == []


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_parquet_rows(medium_dir, "labels")
    }
    actual = records(toxicity_scores(spark, medium_dir))
    pairs = [
        (labels[row["doc_id"]], row["predicted"])
        for row in actual
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert len(actual) == len(read_parquet_rows(medium_dir, "documents"))
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) >= 0.8
