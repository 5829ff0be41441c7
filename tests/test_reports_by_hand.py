"""Test reports against hand-computed results on small inputs. All posts and names are synthetic."""

import pytest

from chatterscope.functions.windows import SlidingWindows
from chatterscope.operators import (
    accounts,
    corpus,
    deliveries,
    hashtags,
    snapshots,
    terms,
)
from chatterscope.sources.lexicons import Lexicon
from chatterscope.sources.statuses import parse_fetches
from tests.support import at, make_message, table, collect_sorted_tuples


def texts(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "text string")


@pytest.fixture
def rankings(spark):
    """Hashtag snapshots for windows 20, 40 and 100. Window 40 is written twice; the later write takes precedence."""
    counts_by_time = {
        21: [("a", 3), ("b", 2)],
        41: [("x", 9)],
        45: [("b", 7), ("a", 1)],
        101: [("b", 4), ("c", 1)],
    }
    return table(
        spark,
        "hashtag_snapshots",
        [(second, 1, at(second), counts) for second, counts in counts_by_time.items()],
    )


@pytest.fixture
def raw(spark):
    rows = [
        (1, "Alba", True, "['x', 'Y']", "['Newt', 'alba']", "a patch"),
        (2, "alba", False, "['y']", "['newt']", "#Patch!"),
        (3, "alba", False, "[]", "['quiet']", "calm"),
        (4, "brixo", False, None, "['newt']", "dispatch"),
    ]
    return table(spark, "corpus_rows", rows)


@pytest.fixture
def watchlist(spark):
    return spark.createDataFrame([("alba",), ("silent",)], "watched string")


def test_gaps_streaks_and_rank_changes(rankings):
    deduped_df = snapshots.deduplicate_snapshots(
        snapshots.with_window_end(rankings), "hashtags"
    )
    assert collect_sorted_tuples(snapshots.find_gaps(rankings)) == [(1, 40, 100, 2)]
    assert collect_sorted_tuples(snapshots.find_streaks(deduped_df).drop("run_id")) == [
        ("a", 20, 40, 2, 3),
        ("b", 20, 40, 2, 7),
        ("b", 100, 100, 1, 4),
        ("c", 100, 100, 1, 1),
    ]
    assert collect_sorted_tuples(
        snapshots.compute_rank_changes(deduped_df), "window_end", "name", "movement"
    ) == [
        (20, "a", "new"),
        (20, "b", "new"),
        (40, "a", "down"),
        (40, "b", "up"),
        (100, "a", "gone"),
        (100, "b", "same"),
        (100, "c", "new"),
    ]


def test_lifetimes(spark):
    snapshots_df = table(
        spark,
        "cluster_snapshots",
        [(1, 1, at(21), [(0.0, "x"), (1.0, "y")]), (2, 1, at(61), [(1.0, "x")])],
    )
    assert collect_sorted_tuples(
        snapshots.compute_lifetimes(snapshots.with_window_end(snapshots_df))
    ) == [
        (1, "x", 2, 20, 60, 2),
        (1, "y", 1, 20, 20, 1),
    ]


def test_lifetimes_handle_edge_cases_and_duplicate_snapshots(spark):
    nan = float("nan")
    rows = [
        (1, 1, at(21), [(0.0, "superseded"), (4.0, "x")]),
        *[
            (
                2,
                1,
                at(25),
                [
                    None,
                    (0.0, "x"),
                    (1.0, "x"),
                    (1.0, "x"),
                    (2.0, None),
                    (None, "X"),
                    (3.0, ""),
                ],
            )
        ]
        * 2,
        (2, 1, at(61), [(None, "x")]),
        (3, 1, at(81), []),
        (4, 1, at(101), None),
        (5, 1, None, [(2.0, "x"), (0.0, "timeless")]),
        (6, None, at(21), [(0.0, "x")]),
        (
            7,
            2,
            at(21),
            [(0.0, "zero"), (-0.0, "zero"), (0.5, "zero"), (nan, "nan"), (nan, "nan")],
        ),
        (8, 2, at(41), [(-0.0, "zero"), (nan, "nan")]),
    ]
    deduped_df = snapshots.deduplicate_snapshots(
        snapshots.with_window_end(table(spark, "cluster_snapshots", rows)), "clusters"
    )
    assert collect_sorted_tuples(snapshots.compute_lifetimes(deduped_df.limit(0))) == []
    assert collect_sorted_tuples(snapshots.compute_lifetimes(deduped_df)) == [
        (None, "x", 1, 20, 20, 1),
        (1, "", 1, 20, 20, 1),
        (1, "X", 1, 20, 20, 0),
        (1, "timeless", 0, None, None, 1),
        (1, "x", 2, 20, 60, 3),
        (2, "nan", 2, 20, 40, 1),
        (2, "zero", 2, 20, 40, 2),
    ]


def test_lifetimes_count_distinct_windows(spark):
    snapshots_df = table(
        spark,
        "cluster_snapshots",
        [(1, 1, at(21), [(0.0, "x")]), (2, 1, at(25), [(1.0, "x")])],
    )
    assert collect_sorted_tuples(
        snapshots.compute_lifetimes(snapshots.with_window_end(snapshots_df))
    ) == [(1, "x", 1, 20, 20, 2)]


def test_bursts(spark):
    rows = (
        [(at(5), ["old"])] * 9
        + [(at(15), ["old", "new", "new"])] * 5
        + [(at(15), ["old", "rare"])]
    )
    posts_df = spark.createDataFrame(rows, "received_at timestamp, terms array<string>")
    assert collect_sorted_tuples(
        terms.detect_bursts(posts_df, SlidingWindows(10, 10))
    ) == [(20, "new", 5, 0, pytest.approx(5 / 6 / (1 / 10)))]


def test_hashtag_co_occurrence(spark):
    pairs_df = hashtags.compute_co_occurrence(
        texts(spark, "#a #B #a", "#a #b #c", "#c", "none")
    )
    assert collect_sorted_tuples(pairs_df) == [
        ("a", "b", 2, 2.0),
        ("a", "c", 1, 1.0),
        ("b", "c", 1, 1.0),
    ]


def test_keyword_candidates(spark):
    posts_df = texts(
        spark, "worm bank", "worm bank mail", "bank holiday", "rain", "sun"
    )
    result_df = terms.compute_keyword_lift(posts_df, Lexicon(("worm",)), min_posts=2)
    assert collect_sorted_tuples(result_df) == [
        ("bank", 2, 1, pytest.approx((3 / 4) / (2 / 5)))
    ]


def test_hash_collisions_by_bucket_count(spark):
    posts_df = spark.createDataFrame(
        [(["alert", "alert", "malware"],), (["alert"],)], "terms array<string>"
    )
    assert collect_sorted_tuples(
        terms.compute_collisions_by_size(posts_df, [1, 500])
    ) == [(1, 1, 1, 0.25), (500, 2, 0, 0.0)]


def test_loss_by_grace_period(spark):
    posts_df = table(
        spark,
        "messages",
        [make_message(arrival, arrival, "x", published=5) for arrival in (6, 25, 65)],
    )
    result_df = deliveries.compute_loss_by_grace_period(
        posts_df, SlidingWindows(), [0, 10, 60]
    )
    assert collect_sorted_tuples(result_df) == [
        (0, 3, 2, 1, pytest.approx(4 / 9)),
        (10, 3, 1, 0, pytest.approx(2 / 9)),
        (60, 3, 0, 0, 0),
    ]


def test_account_profiles_and_candidates(raw, watchlist):
    assert collect_sorted_tuples(accounts.build_account_profiles(raw, ["patch"])) == [
        ("alba", 3, 1, 2, 2 / 3, "y"),
        ("brixo", 1, 0, 1, 1.0, None),
    ]
    assert collect_sorted_tuples(
        accounts.find_watchlist_candidates(raw, watchlist, ["patch"])
    ) == [("newt", 2, 1)]


def test_watchlist_coverage(spark, watchlist):
    valid_json = '{"full_text": "x"}'
    rows = [
        (1, "Alba", 1, valid_json),
        (1, "alba", 1, valid_json),
        (2, "alba", 2, valid_json),
    ]
    rows += [(3, "alba", 3, "{"), (4, "other", 4, None)]
    fetches_df = table(
        spark,
        "statuses",
        [(key, name, at(time), at(9), body) for key, name, time, body in rows],
    )
    assert collect_sorted_tuples(
        accounts.compute_crawl_coverage(
            parse_fetches(fetches_df), watchlist, per_account=1
        )
    ) == [
        ("alba", True, 4, 1, 2, 2, 1),
        ("other", False, 1, 1, 0, None, 0),
        ("silent", True, 0, 0, 0, None, 0),
    ]


def test_matcher_comparison_and_accuracy(spark, raw):
    labels_df = table(
        spark, "relevance_labels", [(1, True), (2, True), (3, None), (4, False)]
    )
    assert collect_sorted_tuples(corpus.compare_matchers(raw, ["patch", "worm"])) == [
        ("patch", 1, 0, 2),
        ("worm", 0, 0, 0),
    ]
    assert collect_sorted_tuples(
        corpus.evaluate_matchers(raw, labels_df, ["patch"])
    ) == [
        ("lenient", 2, 1, 0, 0, 2 / 3, 1.0),
        ("strict", 1, 0, 1, 1, 1.0, 0.5),
    ]
