"""Tests for table storage, model persistence and working directories. All posts are synthetic."""

import json
import os
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from chatterscope import files, workspace
from chatterscope.jobs import training
from chatterscope.jobs.merges import LabelledCorpus, MessageArchive, RekeyedSnapshots
from chatterscope.models import IdfModel
from chatterscope.operators.kmeans import init_random_model
from chatterscope.sources import model_files
from chatterscope.sources.lexicons import Lexicon
from chatterscope.sources.merge_table import MergeTable
from chatterscope.sources.result_tables import WindowTable
from chatterscope.streaming.ledger import DeliveryLedger, build_id_range_filter
from tests.support import at, make_message, table, collect_sorted_tuples

TOTALS_SCHEMA = "key bigint, total bigint"


def test_archive_merge_is_idempotent_and_order_independent(spark, folder):
    first = make_message(5, 10, "first", message_id=1, account=None)
    tied = make_message(6, 10, "tied", message_id=1)
    late = make_message(2, 90, "late", message_id=1)
    others = [
        make_message(7, 5, None, message_id=1),
        make_message(8, 20, "first", message_id=2**40),
    ]
    archive = MessageArchive(spark, folder)
    for batch in ([late, tied], [first, late, *others], [late, tied]):
        archive.merge(table(spark, "messages", batch))
    assert collect_sorted_tuples(archive.table.read()) == [
        (1, 5, 10, 10, None, "first", 3, 90),
        (2**40, 8, 20, 20, "someone", "first", 1, 20),
    ]


def test_archive_reads_each_batch_once(spark, folder):
    def count_read(post):
        posts_read.add(1)
        return post

    posts_read = spark.sparkContext.accumulator(0)
    posts = [make_message(i, i, "text", message_id=i % 2) for i in range(5)]
    batch_df = table(
        spark, "messages", spark.sparkContext.parallelize(posts, 2).map(count_read)
    )
    archive = MessageArchive(spark, folder)
    for _ in range(4):
        archive.merge(batch_df)
    assert collect_sorted_tuples(archive.table.read(), "message_id", "deliveries") == [
        (0, 3),
        (1, 2),
    ]
    assert posts_read.value == 4 * len(posts)


def test_archive_compaction_preserves_counts_of_malformed_and_duplicate_posts(
    spark, folder
):
    def merge_and_collect(batch):
        MessageArchive(spark, folder).merge(table(spark, "messages", batch).coalesce(1))
        return collect_sorted_tuples(
            MessageArchive(spark, folder).table.read(),
            "message_id",
            "post_id",
            "text",
            "deliveries",
        )

    # The null IDs and the corrupt payload are synthetic.
    edge_cases = [
        *[make_message(5, 10, "twice", message_id=1)] * 2,
        make_message(6, 20, "again", message_id=1),
        make_message(6, 20, b"same post id \xff", message_id=2),
        *[make_message(None, 30, "", message_id=3)] * 2,
        make_message(7, 5, None, message_id=4),
        (8, None, at(5), at(5), None, b"no message id"),
    ]
    unchanged_rows = [(2, 6, "same post id \ufffd", 1), (3, None, "", 1)]
    assert (
        collect_sorted_tuples(MessageArchive(spark, folder).table.read())
        == merge_and_collect([])
        == []
    )
    for _ in range(4):
        assert merge_and_collect(edge_cases) == [(1, 5, "twice", 2), *unchanged_rows]
    for _ in range(5):
        assert merge_and_collect([make_message(9, 1, "earliest", message_id=1)]) == [
            (1, 9, "earliest", 3),
            *unchanged_rows,
        ]


def test_archive_compacts_to_one_row_per_message_after_crash(
    spark, folder, monkeypatch
):
    def crash(*_):
        raise OSError("made-up crash")

    *earlier_dfs, last_df = (
        table(spark, "messages", [make_message(i, i, "text", message_id=1)])
        for i in range(4)
    )
    archive = MessageArchive(spark, folder)
    for batch_df in earlier_dfs:
        archive.merge(batch_df)
    with monkeypatch.context() as patched, pytest.raises(OSError, match="made-up"):
        patched.setattr(files, "write_new_text", crash)
        archive.merge(last_df)
    assert collect_sorted_tuples(
        archive.table.read(), "post_id", "deliveries", "last_received_at"
    ) == [(0, 3, 2)]
    archive.merge(last_df)
    assert collect_sorted_tuples(
        archive.table.read(), "post_id", "deliveries", "last_received_at"
    ) == [(0, 4, 3)]
    assert archive.table.read_segments().count() == 1


def redelivered(spark):
    """Return 40 posts: 10 messages, each delivered four times."""
    return table(
        spark,
        "messages",
        [make_message(i, i, "text", message_id=i % 10) for i in range(40)],
    )


def test_compacted_archive_reads_one_row_per_message_in_single_scan(spark, folder):
    archive = MessageArchive(spark, folder)
    for _ in range(4):
        archive.merge(redelivered(spark))
    archive_df = archive.table.read()
    assert [row.deliveries for row in archive_df.collect()] == [4] * 10
    plan = archive_df._jdf.queryExecution().executedPlan()
    assert plan.toString().count("FileScan") == 1 and "Exchange" not in plan.toString()
    assert plan.collectLeaves().head().metrics().apply("numOutputRows").value() == 10


def test_compaction_computes_counts_and_receipts_from_single_id_scan(
    spark, folder, monkeypatch
):
    def capture_plan_and_write(merge_table, df, *args):
        df.collect()
        plans.append(
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("Initial Plan")[0]
        )
        return original_write(merge_table, df, *args)

    archive = MessageArchive(spark, folder)
    original_write = MergeTable._write
    plans = []
    conf = spark.conf
    original_partition_size = conf.get(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    monkeypatch.setattr(MergeTable, "_write", capture_plan_and_write)
    for _ in range(4):
        archive.merge(redelivered(spark))
    (compaction_plan,) = plans[4:]
    assert (
        compaction_plan.count("FileScan") == 2 and "ReusedExchange" in compaction_plan
    )
    assert not [
        operator
        for operator in ("Join", "Window", "collect_")
        if operator in compaction_plan
    ]
    assert (
        conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        == original_partition_size
    )


def test_post_with_null_timestamp_or_id_counts_as_first_delivery(spark, folder):
    # The null timestamps and IDs are synthetic.
    posts = [
        (None, 1, None, None, None, b"blank"),
        make_message(2, 10, "x", message_id=1),
        (3, 2, None, None, None, b""),
    ]
    archive = MessageArchive(spark, folder)
    for _ in range(5):
        archive.merge(table(spark, "messages", posts).coalesce(1))
        assert collect_sorted_tuples(archive.table.read()) == [
            (1, None, None, None, None, "blank", 2, 10),
            (2, 3, None, None, None, "", 1, None),
        ]


def test_archive_with_separate_receipts_table_preserves_counts(spark, folder):
    def write_table(name, rows, schema):
        MergeTable(spark, f"{folder}/{name}", schema, lambda df: df).merge(
            spark.createDataFrame(rows, schema)
        )

    id_fields = "message_id bigint, post_id bigint"
    value_fields = "published_at timestamp, received_at timestamp, account string, text string, last_received_at timestamp"
    write_table(
        "rows",
        [(1, 1, at(1), at(1), None, "first", at(3))],
        f"{id_fields}, {value_fields}",
    )
    # The last receipt belongs to a batch that crashed before it was committed.
    write_table("receipts", [(1, 1), (1, 2), (1, 3), (2, 9)], id_fields)
    archive = MessageArchive(spark, folder)
    assert collect_sorted_tuples(archive.table.read(), "text", "deliveries") == [
        ("first", 3)
    ]
    batch_df = table(
        spark,
        "messages",
        [make_message(i, i, "again", message_id=1) for i in range(3, 1_001)],
    )
    for _ in range(3):
        archive.merge(batch_df)
        assert collect_sorted_tuples(archive.table.read(), "text", "deliveries") == [
            ("first", 1_000)
        ]
    assert archive.table.read_segments().count() == 1


def test_stale_or_corrupt_crawl_does_not_overwrite_newer_text(spark, folder):
    def make_status(seconds, text):
        return 1, "alba", at(0), at(seconds), text and json.dumps({"full_text": text})

    corpus = LabelledCorpus(spark, folder, ["Patch"])
    for batch in (
        [make_status(20, "New #patch!")],
        [make_status(10, "old"), make_status(30, None)],
        [make_status(10, "old")],
    ):
        corpus.merge(table(spark, "statuses", batch))
    assert collect_sorted_tuples(corpus.table.read()) == [
        (1, "alba", False, "new patch", True, 10, 20)
    ]


def test_snapshot_merge_is_idempotent(spark, folder):
    snapshots = [
        (9, 1, at(21), [(0.0, "early")]),
        (3, 1, at(39), None),
        (4, 1, at(40), [(2.0, "next"), None]),
    ]
    rekeyed = RekeyedSnapshots(spark, folder)
    for batch in (snapshots[1:], snapshots, snapshots):
        rekeyed.merge(table(spark, "cluster_snapshots", batch))
    assert collect_sorted_tuples(
        rekeyed.table.read(), "window_end", "snapshot_id", "writes", "clusters"
    ) == [
        (20, 3, 2, []),
        (40, 4, 1, [{"cluster_id": 2, "tweet": "next"}, None]),
    ]


def test_repeated_compaction_preserves_snapshot_counts(spark, folder):
    # The null IDs and timestamps are synthetic.
    edge_cases = [
        (5, None, at(21), None),
        (6, 1, None, None),
        *[(None, 2, at(21), None)] * 2,
    ]
    snapshots_df = table(
        spark,
        "cluster_snapshots",
        [(9, 1, at(21), [(0.0, "early")]), (3, 1, at(39), None), *edge_cases],
    )
    rekeyed = RekeyedSnapshots(spark, folder)
    for _ in range(4):
        rekeyed.merge(snapshots_df.limit(0))
    assert collect_sorted_tuples(rekeyed.table.read()) == []
    for batch_df in (snapshots_df, *[snapshots_df.where("snapshot_id = 3")] * 7):
        rekeyed.merge(batch_df.coalesce(1))
        assert collect_sorted_tuples(rekeyed.table.read()) == [
            (1, 20, 3, 39, 2, []),
            (2, 20, None, 21, 1, []),
        ]


def make_totals_table(spark, folder):
    return MergeTable(
        spark,
        folder,
        TOTALS_SCHEMA,
        lambda df: df.groupBy("key").agg(F.sum("total").alias("total")),
    )


def test_small_batches_of_sparse_keys_do_not_read_or_rewrite_table(spark, tmp_path):
    totals_table = make_totals_table(spark, str(tmp_path))
    sparse_df = spark.range(20_000).select(
        "id", xxhash64("id").alias("key"), lit(1).alias("total")
    )
    totals_table.merge(sparse_df)
    # Temporarily corrupt the large segment so that reading it during the small merges would fail.
    original_contents = {
        path: path.read_bytes() for path in tmp_path.rglob("*.parquet")
    }
    for path in original_contents:
        path.write_bytes(b"unreadable")
    for _ in range(5):
        totals_table.merge(sparse_df.where("id < 3"))
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert collect_sorted_tuples(totals_table.read().groupBy("total").count()) == [
        (1, 19_997),
        (6, 3),
    ]
    assert len(list(tmp_path.glob("segment-*"))) == 3


def test_micro_batch_is_merged_exactly_once_after_crash_before_commit(
    spark, folder, monkeypatch
):
    def crash(*_):
        raise OSError("made-up crash")

    first_df, second_df = (
        spark.createDataFrame(rows, TOTALS_SCHEMA)
        for rows in ([(1, 5)], [(1, 1), (2, 7)])
    )
    totals_table = make_totals_table(spark, folder)
    for batch_id in range(3):
        totals_table.merge(first_df, batch_id)
    with monkeypatch.context() as patched, pytest.raises(OSError, match="made-up"):
        patched.setattr(files, "write_new_text", crash)
        totals_table.merge(second_df, 3)
    assert collect_sorted_tuples(totals_table.read()) == [(1, 15)]
    for _ in range(2):
        make_totals_table(spark, folder).merge(second_df, 3)
    assert collect_sorted_tuples(totals_table.read()) == [(1, 16), (2, 7)]


def test_windows_are_partitioned_by_hour_and_read_without_listing_partitions(
    spark, tmp_path, monkeypatch
):
    def make_windows(window_ends, value):
        return spark.createDataFrame(
            [(at(end), value) for end in window_ends],
            "window_end timestamp, value string",
        )

    window_table = WindowTable(spark, str(tmp_path), "value string")
    window_table.replace(make_windows(range(0, 10_000, 20), "old"))
    assert len(list(tmp_path.rglob("*.parquet"))) == 3
    (tmp_path / "hour=1" / "version=2" / "_temporary").mkdir(parents=True)
    assert window_table.read().count() == 500
    window_table.replace(make_windows([3_580, 3_600], "new"))
    assert collect_sorted_tuples(window_table.read().groupBy("value").count()) == [
        ("new", 2),
        ("old", 498),
    ]
    assert collect_sorted_tuples(window_table.read_last(2, before=10**6)) == [
        (9_960, "old"),
        (9_980, "old"),
    ]
    monkeypatch.delattr(WindowTable, "_hours")
    assert collect_sorted_tuples(window_table.read_last(before=3_600)) == [
        (3_580, "new")
    ]


def test_ledger_pushes_down_id_range_filter_per_broker_partition(spark, folder):
    def make_posts(*offsets):
        post_ids = [
            (partition << 48) + offset for partition in (0, 1) for offset in offsets
        ]
        return table(
            spark,
            "messages",
            [make_message(post_id, 1, "text") for post_id in post_ids],
        )

    ledger = DeliveryLedger(spark, folder)
    ledger.admit(make_posts(*range(100)), 0)
    deduplicated_df = ledger.admit(make_posts(99, 100), 1)
    assert collect_sorted_tuples(deduplicated_df, "message_id") == [
        (100,),
        (2**48 + 100,),
    ]
    assert (
        "PushedFilters: [Or(And(GreaterThanOrEqual"
        in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )
    assert (
        make_posts(*range(100))
        .where(build_id_range_filter(make_posts(99, 100)))
        .count()
        == 2
    )


def test_idf_refresh_is_idempotent_and_ignores_incomplete_versions(spark, folder):
    lexicon = Lexicon(("alert",))
    store = model_files.IdfStore(spark, folder)
    texts_df = spark.createDataFrame(
        [("alert malware",), ("alert alert",), ("nothing",)], "text string"
    )
    training.save_idf(texts_df, lexicon, store)
    os.mkdir(f"{folder}/version=2")
    for load_id in ("monday", "monday"):
        training.refresh_idf(texts_df, lexicon, store, load_id)
    model = store.load()
    assert (model.n, model.df[483], model.df[69], model.df.sum(), model.loads) == (
        4,
        4,
        2,
        6,
        ("monday",),
    )


def test_cluster_model_round_trips_and_must_match_idf_dimensions(spark, folder):
    model = init_random_model(spark, 2, 8)
    model_files.save_clusters(spark, model, f"{folder}/clusters")
    assert np.array_equal(
        model_files.load_clusters(spark, f"{folder}/clusters").centers, model.centers
    )
    with pytest.raises(FileExistsError):
        model_files.save_clusters(spark, model, f"{folder}/clusters")
    model_files.IdfStore(spark, f"{folder}/idf").save(
        IdfModel(0, np.zeros(9, np.int64))
    )
    with pytest.raises(ValueError, match="9 buckets"):
        model_files.load_topics(spark, folder)


def test_init_rejects_model_too_large_to_load(spark):
    with pytest.raises(ValueError, match="1000 clusters"):
        init_random_model(spark, 1_001, 2)


def test_cleanup_removes_only_paths_created_by_current_run(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    path_manager = files.TempPathManager(spark)
    for name in ("theirs", "ours"):
        files.make_directory(spark, path_manager.claim(f"{tmp_path}/{name}"))
        path_manager.discard(f"{tmp_path}/{name}")
    assert os.listdir(tmp_path) == ["theirs"]


def test_staging_on_cluster_requires_shared_checkpoint_dir():
    def make_fake_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert workspace.new_staging_path(
        make_fake_session({"spark.checkpoint.dir": "hdfs:///shared"}), "x"
    ).startswith("hdfs:///shared/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_staging_path(make_fake_session({}), "x")
