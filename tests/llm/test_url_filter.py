"""Tests for URL filtering. All URLs are synthetic."""

import random

import numpy as np
import pytest

from chatterscope.llm.boosting import fit_trees
from chatterscope.llm.queries import URL_RULES, url_verdicts
from chatterscope.llm.url_filter import classify_urls, lexical_features, train_url_model
from tests.llm.support import (
    sort_tuples,
    random_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import records, collect_sorted_tuples

CASES = [
    (
        "https://WWW.Example.com/en/a?x=/b#c",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://net/es/\nx://y", "net", "/es/\nx://y", "net/es/", "block"),
    ("http://É.net/fr", "É.net", "/fr", None, "allow"),
    ("http://a.com?q=/", "a.com", "", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (
        "x://a.net/fr/" + "y" * 100_000,
        "a.net",
        "/fr/" + "y" * 100_000,
        "net/fr/",
        "block",
    ),
]


def generate_labelled_urls(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        words = random_text(rng.random(), 4).split()
        yield f"https://{words[0]}.{rng.choice(['example', 'test'])}/{words[1]}/{words[2]}.html", False
        host = f"{words[3]}-{rng.getrandbits(40):x}.{rng.choice(['test', 'invalid'])}"
        query = "&".join(
            f"{word}={rng.getrandbits(16)}" for word in words[: rng.randint(0, 4)]
        )
        yield f"http://{host}/go?{query}", True


def test_rules_handle_edge_case_urls_with_untrained_model(spark):
    model = train_url_model(
        spark.createDataFrame(
            [(None, True), ("x://y", None)], "url string, blocked boolean"
        )
    )
    pages_df = with_conflicting_columns(
        spark.createDataFrame([case[:1] for case in CASES], "url string")
    )
    assert collect_sorted_tuples(
        classify_urls(pages_df, URL_RULES, model),
        "url",
        "host",
        "path",
        "rule",
        "verdict",
    ) == sort_tuples(CASES)
    assert records(classify_urls(pages_df.limit(0), [], model).select("verdict")) == []


def test_lexical_features_match_hand_computed_values(spark):
    url_df = spark.createDataFrame(
        [("http://a1-b.c.io/x/y.php?p=1&q#z",)], "url string"
    )
    (actual,) = records(url_df.withColumns(lexical_features()))
    expected = {
        "length": 32,
        "host_depth": 3,
        "path_depth": 2,
        "digit_ratio": 2 / 32,
        "parameters": 2,
    }
    expected |= {
        "host_hyphens": 1,
        "suffix_length": 2,
        "extension_length": 3,
        "host_entropy": np.log2(9) - 2 / 9,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).uniform(-1, 1, (3000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > -0.2)
    predicted = fit_trees(features[:2000], labels[:2000]).predict(features[2000:]) > 0.5
    assert (predicted == labels[2000:]).mean() > 0.96


def test_model_is_accurate_on_held_out_urls(spark, distributed):
    train_df, test_df = (
        spark.createDataFrame(
            generate_labelled_urls(seed, 150), "url string, blocked boolean"
        )
        for seed in (0, 1)
    )
    verdicts = collect_sorted_tuples(
        classify_urls(test_df, [], train_url_model(train_df, max_examples=200)),
        "blocked",
        "verdict",
    )
    assert (
        sum(blocked == (verdict == "block") for blocked, verdict in verdicts)
        >= 0.98 * 300
    )


def test_query_classifies_every_page(spark, small_dir):
    actual = records(url_verdicts(spark, small_dir))
    assert sorted(row["page_id"] for row in actual) == sorted(
        row["page_id"] for row in read_parquet_rows(small_dir, "pages")
    )
    assert all(
        (row["verdict"] == "block") == (row["block_score"] > 0.5)
        for row in actual
        if row["rule"] is None
    )
