"""Tests for models with no exact expected output, evaluated on synthetic posts with known structure."""

import random
from itertools import product

import pytest
from pyspark.sql.functions import col, unix_seconds

from chatterscope.jobs.relevance import classify_corpus
from chatterscope.operators.adaptive import AdaptiveRule
from chatterscope.plans.corpus import relevance_classifier
from chatterscope.plans.trending import adaptive_clusters_stream
from chatterscope.sources.lexicons import Lexicon
from chatterscope.streaming.adaptive_topics import AdaptiveTopics
from chatterscope.streaming.replay import replay
from tests.odd_tables import SYNTHETIC
from tests.support import (
    assert_rows_equal,
    make_message,
    records,
    table,
    collect_sorted_tuples,
)

DATASETS = [SYNTHETIC]

BANK = "bank ransom servers locked overnight"
MAIL = "mail client flaw update reboot"
ROUTER = "router botnet floods gaming portals"


def make_synthetic_feed(spark):
    """Build a feed that starts with two topics, adds a third, then merges the first two and drops the third."""
    rng = random.Random(3)
    merged_themes = [f"{BANK} {MAIL} vault", f"{BANK} {MAIL} inbox"]
    themes_by_minute = [
        [f"{BANK} vault", f"{MAIL} inbox"],
        [f"{BANK} vault", f"{MAIL} inbox", ROUTER],
        merged_themes,
        merged_themes,
        merged_themes,
    ]
    posts = [
        make_message(-1, 3, None),
        make_message(-2, 4, b"alert \xff"),
        make_message(-3, 999, "calm"),
    ]
    for minute, themes in enumerate(themes_by_minute):
        for theme, second in product(themes, range(20)):
            posts.append(
                make_message(
                    len(posts),
                    60 * minute + second,
                    f"alert {theme} noise{rng.randrange(999)}",
                )
            )
    return table(spark, "messages", posts)


def test_adaptive_topics_are_created_merged_and_retired_regardless_of_batching(
    spark, folder
):
    lexicon = Lexicon(("alert",))
    rule = AdaptiveRule(decay=0.1)
    jobs = [
        AdaptiveTopics(spark, f"{folder}/{name}", lexicon, rule=rule)
        for name in ("whole", "sliced")
    ]
    for job, num_batches in zip(jobs, (1, 2)):
        replay(make_synthetic_feed(spark), job, num_batches)
    assert_rows_equal(jobs[0].topics(), jobs[1].topics())

    def get_topics_by_status(status):
        return records(
            jobs[0]
            .topics()
            .where(col("status") == status)
            .orderBy("window_end", "text")
        )

    bank, mail, router = get_topics_by_status("new")
    for topic, theme, window_end in [
        (bank, BANK, 60),
        (mail, MAIL, 60),
        (router, ROUTER, 120),
    ]:
        assert theme in topic["text"] and (topic["window_end"], topic["members"]) == (
            window_end,
            20,
        )
    (merged,), (retired,) = get_topics_by_status("merged"), get_topics_by_status(
        "retired"
    )
    assert [merged["merged_into"], merged["topic_id"]] == sorted(
        [bank["topic_id"], mail["topic_id"]]
    )
    assert retired["topic_id"] == router["topic_id"]
    assert collect_sorted_tuples(
        jobs[0].topics().where(unix_seconds("window_end") == 300), "status", "members"
    ) == [("active", 40)]


def test_window_can_create_more_topics_than_anchors_per_pass(spark, folder):
    texts = [
        f"alert a{theme} b{theme} c{theme}" for theme in range(20) for _ in range(5)
    ] + ["alert lone remark"]
    job = AdaptiveTopics(
        spark, folder, Lexicon(("alert",)), rule=AdaptiveRule(buckets=2**16)
    )
    replay(
        table(
            spark,
            "messages",
            [make_message(post_id, 1, text) for post_id, text in enumerate(texts)],
        ),
        job,
        1,
    )
    assert collect_sorted_tuples(job.topics(), "status", "members") == [
        ("new", 5)
    ] * 20 + [("unassigned", 1)]


def test_adaptive_topic_representatives_are_security_posts_from_same_window(
    spark, data_dir, tables
):
    posts = {row["post_id"]: row for row in tables.expected("keyword_filter")}
    rows = records(adaptive_clusters_stream(spark, data_dir))
    assert (
        len({(row["window_end"], row["topic_id"]) for row in rows})
        == len(rows)
        >= min(len(posts), 1)
    )
    assert sum(row["members"] for row in rows) == len(posts)
    for row in rows:
        assert (row["members"] > 0) == (row["post_id"] is not None)
        if row["members"]:
            post = posts[row["post_id"]]
            assert (
                post["text"] == row["text"]
                and 0 < row["window_end"] - post["received_at"] <= 60
            )


def test_classifier_scores_every_row_and_gives_duplicate_texts_same_score(
    spark, data_dir, tables
):
    source_by_id = {
        row["row_id"]: row
        for row in tables.run(
            "FROM corpus_rows LEFT JOIN relevance_labels USING (row_id)"
        )
    }
    rows = records(relevance_classifier(spark, data_dir))
    assert sorted(row["row_id"] for row in rows) == sorted(source_by_id)
    score_by_text = {}
    for row in rows:
        source_row = source_by_id[row["row_id"]]
        assert row["split"] == (
            "unlabelled"
            if source_row["relevant"] is None
            else "train" if row["row_id"] % 5 else "test"
        )
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        assert (
            score_by_text.setdefault(source_row["tweet"] or "", row["score"])
            == row["score"]
        )


def test_classifier_tolerates_label_noise_without_test_set_leakage(spark, folder):
    rng = random.Random(1)
    words_by_label = {
        True: f"{BANK} {MAIL}".split(),
        False: "rain market derby bakery concert update".split(),
    }
    true_labels = {row_id: rng.random() < 0.6 for row_id in range(700)}
    texts = [
        (row_id, " ".join(rng.sample(words_by_label[relevant], 3)))
        for row_id, relevant in true_labels.items()
    ]
    raw_df = spark.createDataFrame(
        [*texts, (-1, None), (-2, "")], "row_id bigint, tweet string"
    )

    def classify(name, should_flip):
        labels = [
            (row_id, relevant != should_flip(row_id))
            for row_id, relevant in true_labels.items()
        ]
        return classify_corpus(
            raw_df,
            table(spark, "relevance_labels", [*labels, (999, True)]),
            f"{folder}/{name}",
        )

    scores_df, error = classify("noisy", lambda row_id: row_id % 10 == 1)
    inverted_run_scores_df, inverted_error = classify(
        "inverted", lambda row_id: row_id % 10 == 1 or row_id % 5 == 0
    )
    assert error <= 0.02 and inverted_error == pytest.approx(1 - error)
    assert_rows_equal(scores_df, inverted_run_scores_df, 0)


@pytest.mark.parametrize(
    "verdicts, score",
    [([(1, True), (5, False)], 1.0), ([(1, False)], 0.0), ([(1, None)], 0.5)],
)
def test_classifier_returns_constant_score_with_single_class_or_no_labels(
    spark, folder, verdicts, score
):
    raw_df = spark.createDataFrame([(1, "a"), (5, None)], "row_id bigint, tweet string")
    scores_df, _ = classify_corpus(
        raw_df, table(spark, "relevance_labels", verdicts), folder
    )
    assert collect_sorted_tuples(scores_df, "score") == [(score,)] * 2
