"""Language identification tests using synthetic languages, each with its own small alphabet."""

import pytest

from chatterscope.llm.language import identify_languages, train_languages
from chatterscope.llm.queries import document_languages
from tests.llm.support import (
    corpus,
    make_document,
    make_edge_case_documents,
    random_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import records, collect_sorted_tuples

ALPHABETS = {"xa": "aeiklm", "xb": "aeoprs", "xc": "äöüпрt"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        make_document(None, random_text(lang, 3000, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
    ]
    rows += [
        make_document(1, "zzz", None),
        make_document(2, None, "xd"),
        make_document(3, "1", "xe"),
    ]
    return train_languages(corpus(spark, rows))


def test_training_ignores_documents_without_labels_or_letters(model):
    assert model.languages == tuple(ALPHABETS)


def test_estimates_language_mixture_proportions(model):
    text = " ".join(
        random_text(1, n_words, ALPHABETS[lang])
        for lang, n_words in (("xa", 300), ("xb", 700))
    )
    primary_lang, score, mixture = model.identify(text, max_languages=4, penalty=2.0)
    assert (primary_lang, [lang for lang, _ in mixture]) == ("xb", ["xb", "xa"])
    assert score == pytest.approx(0.7, abs=0.03)


def test_single_foreign_word_adds_language_only_without_penalty(model):
    text = f"{random_text(2, 200, ALPHABETS['xa'])} prospro"
    assert model.identify(text, 4, penalty=2.0) == ("xa", 1.0, [("xa", 1.0)])
    assert "xb" in dict(model.identify(text, 4, penalty=0.0)[2])


def test_unknown_script_scores_zero(model):
    primary_lang, score, mixture = model.identify(random_text(3, 50, "αβγδεζ"), 4, 2.0)
    assert primary_lang in ALPHABETS and (score, mixture) == (0.0, [("und", 1.0)])


def test_edge_case_rows(spark, model):
    docs = with_conflicting_columns(corpus(spark, make_edge_case_documents()))
    actual = collect_sorted_tuples(
        identify_languages(docs, model), "text", "lang_pred", "score"
    )
    assert len(actual) == len(make_edge_case_documents())
    for text, lang, score in actual:
        if any(map(str.isalpha, text or "")):
            assert lang in ALPHABETS and 0 <= score <= 1
        else:
            assert (lang, score) == ("und", 0)


def test_empty_tables(spark, model):
    empty_model = train_languages(corpus(spark, []))
    assert collect_sorted_tuples(
        identify_languages(corpus(spark, [make_document(0, "word")]), empty_model),
        "lang_pred",
    ) == [("und",)]
    assert records(identify_languages(corpus(spark, []), model)) == []


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_parquet_rows(medium_dir, "documents")
    }
    actual = records(document_languages(spark, medium_dir))
    held_out_matches = [
        row["lang_pred"] == labels[row["doc_id"]] for row in actual if row["held_out"]
    ]
    assert (
        len(actual) == len(labels) and 0.2 < len(held_out_matches) / len(actual) < 0.3
    )
    assert sum(held_out_matches) >= 0.98 * len(held_out_matches)
