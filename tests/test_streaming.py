"""Tests for windowing, late data, restarts and crash recovery in the streaming jobs. All posts are synthetic."""

import logging
import os

import numpy as np
import pytest

from chatterscope.functions.windows import SlidingWindows
from chatterscope.jobs.trends import TrendSettings, TrendStore, backfill, track_messages
from chatterscope.models import IdfModel
from chatterscope.operators import stretches, topics, tracking
from chatterscope.operators.kmeans import init_random_model
from chatterscope.sources.lexicons import Lexicon
from chatterscope.sources.messages import from_broker, stream_messages
from chatterscope.streaming.alerts import WatchlistAlerts
from chatterscope.streaming.appenders import FrozenFeatures, Ingest
from chatterscope.streaming.counts import PostCounts, PublishMinuteCounts
from chatterscope.streaming.hashtags import HashtagTotals, TrendingHashtags
from chatterscope.streaming.replay import replay
from chatterscope.streaming.trending_clusters import TrendingClusters
from tests.support import (
    assert_rows_equal,
    at,
    make_message,
    table,
    collect_sorted_tuples,
)

LEXICON = Lexicon(("malware",))


class Feed:
    """A file streaming source that tests append to one micro-batch at a time."""

    def __init__(self, spark, path):
        os.mkdir(path)
        self._spark, self._path = spark, path
        self.stream = stream_messages(spark, path)
        self.sent = []

    def send(self, *messages):
        self.sent += messages
        table(self._spark, "messages", messages).coalesce(1).write.parquet(
            self._path, mode="append"
        )
        return self.stream


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, f"{tmp_path}/inbox")


def delete_last_commit(folder):
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a micro-batch."""
    commits_dir = f"{folder}/checkpoint/commits"
    last_batch_id = max(int(name) for name in os.listdir(commits_dir) if name.isdigit())
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        os.remove(f"{commits_dir}/{name}")


def test_windows_are_emitted_once_in_order_and_match_backfill(
    spark, folder, feed, caplog
):
    caplog.set_level(logging.INFO, "chatterscope")
    settings = TrendSettings(
        LEXICON, init_random_model(spark, 2, 200), SlidingWindows(20, 10)
    )
    emitted = []

    def record_window(window_end, clusters):
        emitted.append((window_end, len(clusters)))

    def make_job(settings=settings):
        return TrendingClusters(spark, folder, settings, record_window, wait_seconds=0)

    make_job().catch_up(
        feed.send(
            make_message(1, 1, "malware bank"),
            make_message(2, 2, "malware in mail"),
            make_message(3, 10, "hello"),
        )
    )
    assert emitted == [(at(10), 2)]
    reseeded_settings = TrendSettings(
        LEXICON, init_random_model(spark, 2, 200, seed=9), settings.windows
    )
    make_job(reseeded_settings).drain(
        feed.send(
            make_message(4, 10, "malware bank again"), make_message(5, 55, "goodbye")
        )
    )
    assert emitted == [(at(10), 2), (at(20), 2), (at(30), 1), (at(60), 0), (at(70), 0)]
    assert (
        "Window ending 1970-01-01T00:01:10Z for the past 20 seconds\n\nNo clusters in this window."
        in caplog.text
    )

    backfill_store = TrendStore(spark, f"{folder}/rebuilt")
    for _ in range(2):
        backfill(table(spark, "messages", feed.sent), backfill_store, settings)
    assert_rows_equal(
        backfill_store.snapshots.read(), make_job().store.snapshots.read(), 0
    )
    assert_rows_equal(backfill_store.models.read(), make_job().store.models.read(), 0)


def test_late_post_is_added_only_to_open_windows(spark, folder, feed):
    settings = TrendSettings(LEXICON, init_random_model(spark, 2, 20), publish_grace=10)
    store = TrendStore(spark, folder, keep_members=True)
    job = TrendingClusters(spark, folder, settings, store=store, wait_seconds=0)
    job.catch_up(
        feed.send(
            make_message(1, 5, "malware a"),
            make_message(2, 20, "malware b"),
            make_message(3, 55, "malware c"),
        )
    )
    assert collect_sorted_tuples(store.snapshots.read(), "window_end") == [(20,), (40,)]
    job.drain(
        feed.send(
            make_message(4, 69.9, "malware late", published=6),
            make_message(5, 70, "malware too late", published=6),
            make_message(6, 71, "malware again", message_id=3),
        )
    )
    expected_members = {20: [1], 40: [1, 2], 60: [1, 2, 3, 4], 80: [2, 3], 100: [3]}
    assert collect_sorted_tuples(store.members.read(), "window_end", "post_id") == [
        (end, p) for end in expected_members for p in expected_members[end]
    ]
    assert collect_sorted_tuples(
        job.late_posts.read(), "post_id", "missed_windows"
    ) == [(4, 2), (5, 3)]


@pytest.mark.parametrize("kind", ["clusters", "counts"])
def test_out_of_order_and_far_future_timestamps_cause_no_data_loss(
    spark, folder, feed, caplog, kind
):
    settings = TrendSettings(
        LEXICON, init_random_model(spark, 2, 9), SlidingWindows(20, 20)
    )

    def make_job():
        if kind == "counts":
            return PostCounts(spark, folder, LEXICON.keywords, settings.windows)
        return TrendingClusters(spark, folder, settings)

    def read_window_counts():
        output_table = (
            make_job().table if kind == "counts" else make_job().store.snapshots
        )
        return collect_sorted_tuples(
            output_table.read(), "window_end", "matching_posts"
        )

    for timestamps in ([5, 21, 86_400], [86_401], [19, 45, 61], [3, 62]):
        make_job().catch_up(
            feed.send(*(make_message(ts, ts, f"malware {ts}") for ts in timestamps))
        )
    assert read_window_counts() == [(20, 2), (40, 1)]
    make_job().drain(feed.stream)
    assert read_window_counts() == [(20, 2), (40, 1), (60, 1), (80, 2), (86_420, 2)]
    assert collect_sorted_tuples(
        make_job().late_posts.read(), "post_id", "missed_windows"
    ) == [(3, 1)]
    assert "1 posts of batch 3 missed a window" in caplog.text


def test_multi_batch_replay_with_large_window_matches_backfill(spark, folder):
    payload_expr = "cast(concat('malware w', id % 7, ' v', id % 11, ' u', id % 101) AS binary) AS payload"
    timestamp_exprs = [
        f"timestamp_millis(id * 3) AS {name}"
        for name in ("published_at", "received_at")
    ]
    messages_df = spark.range(27_000).selectExpr(
        "id AS post_id",
        "id AS message_id",
        *timestamp_exprs,
        "'a' AS account",
        payload_expr,
    )
    settings = TrendSettings(LEXICON, init_random_model(spark, 3, 50))
    job = TrendingClusters(spark, folder, settings)
    backfill_store = TrendStore(spark, f"{folder}/rebuilt")
    replay(messages_df, job, slices=5)
    backfill(messages_df, backfill_store, settings)
    assert max(
        collect_sorted_tuples(backfill_store.snapshots.read(), "matching_posts")
    ) == (20_000,)
    assert_rows_equal(backfill_store.snapshots.read(), job.store.snapshots.read(), 0)
    assert_rows_equal(backfill_store.models.read(), job.store.models.read(), 0)


def test_results_are_independent_of_chunk_size(spark, monkeypatch):
    posts = [
        make_message(i, 3_560 + 9 * i, f"malware w{i % 3} v{i % 4}") for i in range(9)
    ]
    settings = TrendSettings(LEXICON, init_random_model(spark, 3, 30))

    def compute_results():
        def score_chunk(chunk):
            scored_df = chunk.members().join(
                topics.least_familiar(chunk), ["window_end", "post_id"], "left"
            )
            return scored_df.select(
                "window_end", "post_id", "cluster_id", "sq_dist", "novelty"
            )

        return collect_sorted_tuples(
            stretches.union_chunks(
                track_messages(table(spark, "messages", posts), settings), score_chunk
            )
        )

    expected = compute_results()
    monkeypatch.setattr(tracking, "MAX_STRETCH_WINDOWS", 2)
    assert compute_results() == expected and len(expected) == 27


def test_snapshot_keeps_only_lowest_cluster_ids(spark):
    rows = [(at(20), i, 9 - i, 0.0, "text") for i in range(4)]
    schema = "window_end timestamp, post_id long, cluster_id long, sq_dist double, text string"
    members_df = spark.createDataFrame(rows, schema)
    window_counts_df = spark.createDataFrame(
        [(at(20), 4)], "window_end timestamp, matching_posts long"
    )
    assert collect_sorted_tuples(
        topics.snapshots(members_df, window_counts_df, per_window=2),
        "clusters.cluster_id",
    ) == [([6, 7],)]


def test_flushed_windows_are_recomputed_when_stream_resumes(spark, folder, feed):
    job = TrendingHashtags(spark, folder, SlidingWindows(20, 20), wait_seconds=0)
    job.drain(feed.send(make_message(1, 5, "#a"), make_message(2, 25, "#b")))
    job.drain(feed.send(make_message(3, 30, "#c #C"), make_message(4, 45, "none")))
    assert collect_sorted_tuples(job.table.read(), "window_end", "hashtags.name") == [
        (20, ["a"]),
        (40, ["c", "b"]),
        (60, []),
    ]
    assert [name.split("-")[0] for name in os.listdir(f"{folder}/open_windows")] == [
        "batch=1"
    ]
    with pytest.raises(ValueError, match="20 s every 20 s"):
        TrendingHashtags(spark, folder)


def test_query_stops_after_time_limit(spark, folder, feed):
    job = Ingest(spark, folder)
    job.follow(
        feed.send(make_message(1, 1, "hello"), make_message(2, 2, None)),
        every_seconds=1,
        minutes=0.02,
    )
    assert not spark.streams.active
    job.catch_up(feed.stream)
    assert (
        collect_sorted_tuples(job.posts(), "text"),
        collect_sorted_tuples(job.set_aside(), "post_id"),
    ) == ([("hello",)], [(2,)])


@pytest.mark.parametrize("kind", ["ingest", "totals", "trending", "minutes", "alerts"])
def test_micro_batch_retry_after_crash_is_idempotent(spark, folder, feed, kind):
    watchlist_df = spark.createDataFrame([("someone",)], "watched string")
    make_job, read_output, expected = {
        "ingest": (
            Ingest,
            lambda job: job.posts().select("post_id"),
            [(1,), (2,), (3,)],
        ),
        "totals": (
            HashtagTotals,
            lambda job: job.table.read().select("occurrences", "posts"),
            [(4, 3)],
        ),
        "trending": (
            lambda *args: TrendingHashtags(
                *args, SlidingWindows(20, 20), wait_seconds=50
            ),
            lambda job: job.table.read().select("hashtags.occurrences"),
            [([2],)],
        ),
        "minutes": (
            lambda *args: PublishMinuteCounts(*args, ["malware"]),
            lambda job: job.table.read().select("message_count", "late_count"),
            [(2, 1)],
        ),
        "alerts": (
            lambda *args: WatchlistAlerts(*args, ["malware"], watchlist_df),
            lambda job: job.table.read().select("post_id"),
            [(1,), (3,)],
        ),
    }[kind]
    make_job(spark, folder).catch_up(feed.send(make_message(1, 1, "malware #a")))
    second_batch = [
        make_message(2, 2, "malware #a", message_id=1),
        make_message(3, 70, "malware #a #A", published=3),
    ]
    make_job(spark, folder).catch_up(feed.send(*second_batch))
    delete_last_commit(folder)
    job = make_job(spark, folder)
    job.catch_up(feed.stream)
    assert collect_sorted_tuples(read_output(job)) == expected


def test_rejects_idf_with_mismatched_bucket_count(spark, folder):
    idf = IdfModel(1, np.zeros(200, np.int64))
    with pytest.raises(ValueError, match="200 buckets"):
        FrozenFeatures(spark, folder, LEXICON, idf)
    with pytest.raises(ValueError, match="200 buckets"):
        TrendSettings(LEXICON, init_random_model(spark, 2, 10), idf=idf)


def test_broker_records_get_distinct_ids(spark):
    rows = [(0, 1, at(5), b"same"), (1, 1, at(5), b"same"), (0, 2, at(6), None)]
    messages_df = from_broker(
        spark.createDataFrame(
            rows, "partition int, offset long, timestamp timestamp, value binary"
        )
    )
    assert messages_df.dtypes == table(spark, "messages", []).dtypes
    assert collect_sorted_tuples(messages_df, "post_id", "payload") == [
        (1, b"same"),
        (2, None),
        (2**48 + 1, b"same"),
    ]
