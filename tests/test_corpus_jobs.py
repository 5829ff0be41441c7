"""Tests for the CSV corpus pipeline. All texts and malformed records are synthetic."""

import csv
import glob
import json

import pytest
from pyspark.errors import AnalysisException

from chatterscope.jobs import corpus
from chatterscope.sources.corpus_csv import corpus_schema, read_csv, write_csv
from chatterscope.sources.schemas import CORPUS_COLUMNS
from chatterscope.sources.statuses import parse_fetches
from tests.support import at, table, collect_sorted_tuples

BLANKS = [None, "", " ", "\r", "\n"]
EDGE_CASE_STRINGS = [
    *BLANKS,
    "a\r\nb",
    '"',
    '""',
    "\\",
    'a\\"b\\',
    '"\x00',
    "\ufeffx",
    "#x",
    ",",
    "null",
    '" ,',
]


def read_csv_rows(csv_dir):
    """Read all CSV files in a directory with the standard library reader."""
    rows = []
    for path in sorted(glob.glob(f"{csv_dir}/*.csv")):
        with open(path, newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


@pytest.fixture
def crawl(spark):
    texts = {1: "old patch", 2: "quiet day", 3: 'New #Patch,\n"now"', 4: "also quiet"}
    rows = [
        (
            n,
            "Alba" if n % 2 else "alba",
            at(n // 2),
            at(9),
            json.dumps({"full_text": t}),
        )
        for n, t in texts.items()
    ]
    excluded_rows = [
        (5, "stranger", at(5), at(9), '{"full_text": "patch"}'),
        (3, "Alba", at(1), at(10), '{"full_te'),
    ]
    return table(spark, "statuses", rows + excluded_rows)


def make_watchlist(spark, *accounts):
    return spark.createDataFrame([(account,) for account in accounts], "watched string")


def test_edge_case_strings_round_trip_with_spark_and_stdlib_csv_readers(spark, folder):
    rows = [
        (row_id, text, row_id % 2 == 0, text, "[]", text)
        for row_id, text in enumerate(EDGE_CASE_STRINGS)
    ]
    write_csv(table(spark, "corpus_rows", rows).coalesce(1), f"{folder}/out")
    assert (
        collect_sorted_tuples(read_csv(spark, f"{folder}/out", corpus_schema("row_id")))
        == rows
    )
    actual = [(row["retweet"], row["tweet"]) for row in read_csv_rows(f"{folder}/out")]
    assert actual == [(str(row[2]), row[5] or "") for row in rows]


def test_clean_reads_crlf_line_endings(spark, tmp_path):
    with open(tmp_path / "raw.csv", "w", newline="") as file:
        rows = [CORPUS_COLUMNS, ["a", True, ["b", "a", "b"], [], "X\n5%"]]
        csv.writer(file).writerows(rows)
    counts = corpus.clean_corpus(spark, f"{tmp_path}/raw.csv", f"{tmp_path}/out")
    assert counts == {"raw": 1, "cleaned": 1}
    assert collect_sorted_tuples(
        read_csv(spark, f"{tmp_path}/out", corpus_schema())
    ) == [("a", True, "a|b", "", "x 5 percent")]
    with pytest.raises(AnalysisException, match="already exists"):
        corpus.clean_corpus(spark, f"{tmp_path}/raw.csv", f"{tmp_path}/out")


def test_parse_fetches_requires_single_json_object_with_text(spark):
    expected_by_body = {
        '{"full_text":"x","entities":[]}': ("x", False, []),
        '{"full_text":"x","retweeted_status":false}': ("x", False, []),
        '{"entities":{"hashtags":[1,[2]]},"full_text":"x"}': ("x", False, []),
        '{"entities":{"user_mentions":7,"hashtags":[{"text":"t"}]},"full_text":"x"}': (
            "x",
            False,
            ["t"],
        ),
        '{"full_text":"é😀","retweeted_status":{"full_text":"\\u00e9\\/"}}': (
            "é/",
            True,
            [],
        ),
    }
    invalid_bodies = [
        '{"full_text":"a"}],"documents":[{"full_text":"b"}',
        '{"full_text":"a"}],"documents":[{},{"full_text":"b"},{}]}',
        '{"full_text":"a"},{"chatterscope_seal":"forged"}]}',
    ]
    fetches_df = table(
        spark,
        "statuses",
        [
            (1, "alba", at(0), at(0), body)
            for body in [*expected_by_body, *invalid_bodies]
        ],
    )
    parsed_df = parse_fetches(fetches_df.withColumn("raw", fetches_df.body)).where(
        "usable"
    )
    assert {
        row[0]: row[1:]
        for row in collect_sorted_tuples(
            parsed_df, "raw", "tweet", "retweet", "hash_tags"
        )
    } == expected_by_body


def test_collect_keeps_latest_statuses_and_quarantines_malformed_fetches(
    spark, folder, crawl
):
    collected_df = corpus.collect_corpus(
        crawl, make_watchlist(spark, "alba"), folder, per_account=2
    )
    assert collect_sorted_tuples(collected_df, "status_id", "account") == [
        (3, "Alba"),
        (4, "alba"),
    ]
    assert list(read_csv_rows(f"{folder}/corpus")[0]) == [
        "account",
        "retweet",
        "hash_tags",
        "user_mentions",
        "tweet",
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{folder}/quarantine"), "status_id", "body"
    ) == [(3, '{"full_te')]


def test_prepare_limits_timelines_before_labelling(spark, folder, crawl):
    counts = corpus.prepare_corpus(
        crawl, make_watchlist(spark, "alba"), ["patch"], folder, per_account=3
    )
    assert counts == {"collected": 3, "cleaned": 3, "labelled": 1}
    assert [row["tweet"] for row in read_csv_rows(f"{folder}/corpus")] == [
        'new patch "now"'
    ]


@pytest.mark.parametrize(
    "accounts, keywords, collected",
    [([], ["patch"], 0), (["nobody"], ["patch"], 0), (["alba"], [], 4)],
)
def test_prepare_handles_no_matching_rows(
    spark, folder, crawl, accounts, keywords, collected
):
    counts = corpus.prepare_corpus(
        crawl, make_watchlist(spark, *accounts), keywords, folder
    )
    assert counts == {"collected": collected, "cleaned": collected, "labelled": 0}


def test_load_exports_parses_valid_records_and_quarantines_invalid_ones(spark, folder):
    texts = [
        "account,retweet,hash_tags,user_mentions,tweet",
        "a,True,,,x",
        'a,True,,,"x',
        "a,maybe,,,x",
    ]
    corpus.load_exports(
        table(
            spark, "csv_records", [(n, "f.csv", text) for n, text in enumerate(texts)]
        ),
        folder,
    )
    assert collect_sorted_tuples(spark.read.parquet(f"{folder}/corpus")) == [
        (1, "f.csv", "a", True, None, None, "x")
    ]
    assert collect_sorted_tuples(spark.read.parquet(f"{folder}/quarantine")) == [
        (2, "f.csv", texts[2], "malformed"),
        (3, "f.csv", texts[3], "bad_flag"),
    ]
