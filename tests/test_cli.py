"""End-to-end CLI tests, from argument parsing to stored output. All posts are synthetic."""

import pytest

from chatterscope.cli import main, parse_arguments
from chatterscope.operators.snapshots import NO_HASHTAGS_MESSAGE
from chatterscope.sources.corpus_csv import corpus_schema, read_csv
from tests.support import at, make_message, table, collect_sorted_tuples


def run(command):
    main(command.split())


@pytest.fixture
def inbox(spark, folder):
    posts = [make_message(1, 1, "malware one #x"), make_message(2, 2, "hello #y #Y")]
    table(spark, "messages", posts).coalesce(1).write.parquet(f"{folder}/inbox")
    return f"{folder}/inbox"


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        ("--window 60 --slide 20 --minutes 0", "required: --checkpoint"),
        ("--window 50 --slide 20 --minutes 0 --checkpoint c", "not a multiple"),
        ("--window 60 --slide 0 --minutes 0 --checkpoint c", "must be positive"),
        ("--window 60 --slide 20 --minutes -1 --checkpoint c", "must not be negative"),
    ],
)
def test_rejects_invalid_arguments(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        parse_arguments(f"trending-clusters --source s {arguments}".split())
    assert complaint in capsys.readouterr().err


def test_latest_clusters_reads_streaming_and_backfill_output(
    inbox, folder, odd_dir, capsys
):
    run(
        f"pretrain --input {odd_dir}/corpus_rows.parquet --clusters 1 --buckets 50 --passes 1 --output {folder}/topics"
    )
    common_args = f"--window 1 --slide 1 --topics {folder}/topics"
    run(
        f"trending-clusters --source {inbox} --checkpoint {folder}/live --minutes 0 --drain {common_args}"
    )
    run(f"latest-clusters --input {folder}/live")
    run(
        f"backfill --input {inbox} --output {folder}/again --window 60 --slide 60 --clusters 1"
    )
    run(f"latest-clusters --input {folder}/again")
    assert capsys.readouterr().out == "No clusters in this window.\n0, malware one #x\n"


def test_history_reports_last_five_snapshots_and_gap_for_broker_stream(
    spark, tmp_path, odd_dir, capsys
):
    (tmp_path / "accounts.txt").write_text("alba\nbrixo\n")
    records = [
        (second % 2, second // 2, at(second), f"malware {second}".encode())
        for second in (0, 1, 2, 3, 4, 8)
    ]
    schema = "partition int, offset long, timestamp timestamp, value binary"
    spark.createDataFrame(records, schema).coalesce(1).write.json(f"{tmp_path}/topic")
    run(
        f"collect --input {odd_dir}/statuses.parquet --watchlist {tmp_path}/accounts.txt --output {tmp_path}/raw"
    )
    run(
        f"pretrain --input {tmp_path}/raw/corpus --clusters 2 --passes 1 --output {tmp_path}/topics"
    )
    source_args = f"--source {tmp_path}/topic --format json --records broker --option mode=FAILFAST --minutes 0 --drain"
    run(
        f"trending-clusters {source_args} --checkpoint {tmp_path}/live --window 1 --slide 1 --topics {tmp_path}/topics"
    )
    for report in ("recent", "gap"):
        run(
            f"history --input {tmp_path}/live --kind clusters --slide 1 --report {report}"
        )
    *recent, gap = (line.split("\t") for line in capsys.readouterr().out.splitlines())
    assert [line[-1] for line in recent] == [
        f"malware {second}" for second in (8, 4, 3, 2, 1)
    ]
    assert gap == ["1970-01-01T00:00:05Z", "1970-01-01T00:00:09Z", "3"]


def test_latest_hashtags_prints_notice_until_snapshot_exists(inbox, folder, capsys):
    run(f"latest-hashtags --input {folder}/job")
    run(
        f"trending-hashtags --source {inbox} --checkpoint {folder}/job --window 60 --slide 20 --minutes 0 --drain"
    )
    run(f"latest-hashtags --input {folder}/job")
    assert capsys.readouterr().out == f"{NO_HASHTAGS_MESSAGE}\n1. y (2)\n2. x (1)\n"


def test_prepare_matches_sequential_collect_clean_and_label(spark, tmp_path, odd_dir):
    (tmp_path / "accounts.txt").write_text("ALBA\n brixo \n")
    crawl_args = (
        f"--input {odd_dir}/statuses.parquet --watchlist {tmp_path}/accounts.txt"
    )
    run(f"collect {crawl_args} --output {tmp_path}/raw")
    run(f"clean --input {tmp_path}/raw/corpus --output {tmp_path}/processed")
    run(f"label --input {tmp_path}/processed --output {tmp_path}/filtered")
    run(f"prepare {crawl_args} --output {tmp_path}/whole")
    sequential_rows = collect_sorted_tuples(
        read_csv(spark, f"{tmp_path}/filtered", corpus_schema(labelled=True))
    )
    prepared_df = read_csv(
        spark, f"{tmp_path}/whole/corpus", corpus_schema("status_id", labelled=True)
    )
    assert sequential_rows and sequential_rows == collect_sorted_tuples(
        prepared_df.drop("status_id")
    )


def test_runs_query_by_name(spark, folder, odd_dir):
    run(f"query corpus_slice --data {odd_dir} --output {folder}/out")
    assert spark.read.parquet(f"{folder}/out").count() == 15
