"""Test that skewed groups are split across tasks without changing results, and that query plans stay scalable."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lit,
    pmod,
    row_number,
    timestamp_seconds,
    when,
)

from chatterscope.functions.windows import SlidingWindows
from chatterscope.operators import corpus, hashtags, ranking, stretches
from chatterscope.operators.influence import count_mentions, page_rank
from chatterscope.plans.catalog import QUERIES
from chatterscope.session import overriding
from chatterscope.sources.lexicons import Lexicon, stage_watched_accounts
from tests import brute_force
from tests.odd_tables import SYNTHETIC
from tests.support import assert_rows_equal, collect_sorted_tuples

DATASETS = [SYNTHETIC, "sf0.01"]

# Simulate a large table: disable automatic broadcast joins and lower the AQE size thresholds so skew is detected.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """A DataFrame in which a third of the rows share one key and most values are tied."""
    id_col = col("id")
    return spark.range(3_000).select(
        "id",
        when(id_col % 3 == 0, -1).otherwise(id_col % 7).alias("key"),
        pmod(F.hash("id"), lit(4)).alias("value"),
        timestamp_seconds(id_col * id_col).alias("time"),
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def with_row_number(df):
    return df.withColumn(
        "place", row_number().over(Window.partitionBy("key").orderBy("value", "id"))
    )


def test_ranks_are_correct_when_groups_span_partitions(spark, skewed):
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_rows_equal(
            ranking.rank_in_groups(skewed, ["key"], ["value", "id"], "place"),
            with_row_number(skewed),
        )


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    assert "Partial" in get_executed_plan(
        ranking.get_top_n_per_group(skewed, ["key"], ["value", "id"], 1_000)
    )


@pytest.mark.parametrize("spark_cuts_up_to, task_rows", [("1", 1_000), ("1000", 10)])
def test_top_n_uses_salting_when_window_group_limit_is_insufficient(
    spark, skewed, monkeypatch, spark_cuts_up_to, task_rows
):
    monkeypatch.setattr(ranking, "MAX_TASK_ROWS", task_rows)
    with overriding(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": spark_cuts_up_to}
    ):
        top_df = ranking.get_top_n_per_group(skewed, ["key"], ["value", "id"], 2)
        assert "xxhash64" in get_executed_plan(top_df)
        assert_rows_equal(top_df, with_row_number(skewed).where("place <= 2"))


def test_previous_value_matches_lag_across_hour_boundaries_and_gaps(skewed):
    expected_df = skewed.withColumn(
        "before", lag("id").over(Window.partitionBy("key").orderBy("time"))
    )
    assert_rows_equal(
        ranking.with_previous_value(skewed, ["key"], "time", "id", "before"),
        expected_df,
    )


def test_page_rank_is_unchanged_when_a_hub_is_salted(spark):
    mentions = [("hub", {f"fan{i}", "hub", "side"}) for i in range(30)] + [
        ("side", {"hub"}),
        ("mute", set()),
    ]
    rows = [(account, str(sorted(names))) for account, names in mentions]
    pairs_df = count_mentions(
        spark.createDataFrame(rows, "account string, user_mentions string")
    )
    assert_rows_equal(
        page_rank(pairs_df, iterations=3, hub_edges=5),
        brute_force.page_rank(mentions, 3),
        1e-12,
    )


def test_page_rank_without_edges_is_uniform(spark):
    raw_df = spark.createDataFrame(
        [("a", "['A']"), ("b", None)], "account string, user_mentions string"
    )
    assert collect_sorted_tuples(page_rank(count_mentions(raw_df))) == [
        ("a", 0.5, 0),
        ("b", 0.5, 0),
    ]


@pytest.mark.parametrize("name", ["post_clean", "keyword_filter", "hashed_term_counts"])
def test_per_post_queries_prune_columns_and_avoid_shuffles_and_python_udfs(
    spark, data_dir, name
):
    plan = get_executed_plan(QUERIES[name](spark, data_dir))
    assert "PushedFilters: [IsNotNull(payload)]" in plan
    assert not [
        token
        for token in ("Exchange", "Python", "account", "published_at")
        if token in plan
    ]


def test_lifetimes_use_two_shuffles_with_partial_aggregation(spark, data_dir):
    plan = get_executed_plan(QUERIES["representative_lifetimes"](spark, data_dir))
    assert plan.count("Exchange") == 2 and "Expand" not in plan
    assert all("partial_" in subplan for subplan in plan.split("Exchange")[1:])


@pytest.fixture
def lopsided(spark):
    """Synthetic skewed statuses, 95% of which share one account and one hashtag."""
    with overriding(spark, SKEW_JOIN_CONF):
        yield spark.range(0, 20_000, numPartitions=4).selectExpr(
            "id AS status_id",
            "if(id % 20 = 0, concat('user', id % 400), 'Busy') AS account",
            "timestamp_seconds(id % 100) AS created_at",
            "false AS retweet",
            "array('a') AS hash_tags",
            "array('b') AS user_mentions",
            "concat('alert #', account, ' #z', id) AS tweet",
        )


def test_skewed_account_is_limited_or_split_before_watchlist_join(spark, lopsided):
    watchlist_df = stage_watched_accounts(
        spark.createDataFrame([("busy",), ("user20",)], "line_text string")
    )
    corpus_df = corpus.collect(lopsided, watchlist_df, per_account=2)
    assert (
        "Partial"
        in get_executed_plan(corpus_df).split("Range")[0].rpartition("Exchange")[2]
    )
    assert collect_sorted_tuples(corpus_df, "status_id") == [
        (19_220,),
        (19_620,),
        (19_899,),
        (19_999,),
    ]
    watched_df = corpus.filter_by_watchlist(lopsided, watchlist_df)
    assert watched_df.toArrow().num_rows == 19_050 and "skew=true" in get_executed_plan(
        watched_df
    )


def test_co_occurrence_uses_skew_join_for_popular_hashtag(lopsided):
    pairs_df = hashtags.compute_co_occurrence(
        lopsided.withColumnRenamed("tweet", "text")
    )
    assert pairs_df.toArrow().num_rows == 20_000 and "skew=true" in get_executed_plan(
        pairs_df
    )


def test_per_window_term_weighting_does_not_shuffle_posts(lopsided):
    windows = SlidingWindows()
    feed_df = lopsided.withColumnsRenamed({"tweet": "text", "status_id": "post_id"})
    posts_df = stretches.prepare_windowed_posts(
        feed_df, windows.span("created_at"), Lexicon(("alert",)), 50
    )
    (chunk,) = stretches.iter_window_chunks(posts_df, windows)
    assert "Exchange hashpartitioning" not in get_executed_plan(
        chunk.weighted_terms(50)
    )
