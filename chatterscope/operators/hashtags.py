"""Counts, rankings and co-occurrence of hashtags in post text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    get,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from chatterscope.functions.entities import hashtag_names
from chatterscope.functions.windows import SPAN_COLUMNS, SlidingWindows
from chatterscope.operators.ranking import get_top_n_per_group
from chatterscope.workspace import stage


def count_per_span(posts: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Count ``occurrences`` per window span and hashtag ``name``. Posts without hashtags produce a null name."""
    with_spans = posts.withColumns(windows.span("received_at"))
    exploded = with_spans.withColumn("name", explode_outer(hashtag_names(col("text"))))
    return exploded.groupBy(*SPAN_COLUMNS, "name").agg(
        count("name").alias("occurrences")
    )


def get_top_hashtags(
    span_counts: DataFrame, windows: SlidingWindows, limit: int = 10
) -> DataFrame:
    """Return one row per non-empty window, with its most frequent ``hashtags`` in rank order."""
    totals = (
        windows.expand(span_counts)
        .groupBy("window_end", "name")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    top_hashtags = get_top_n_per_group(
        totals, ["window_end"], [desc("occurrences"), "name"], limit
    )
    entry = when(col("name").isNotNull(), struct("place", "name", "occurrences"))
    sorted_entries = transform(
        sort_array(collect_list(entry)), lambda x: x.dropFields("place")
    )
    return top_hashtags.groupBy("window_end").agg(sorted_entries.alias("hashtags"))


def compute_totals(posts: DataFrame) -> DataFrame:
    """Compute each hashtag's occurrence count, post count, and first and last seen times."""
    is_first_in_post = ~get("names", col("position") - 1).eqNullSafe(col("name"))
    return (
        posts.select(
            "received_at", sort_array(hashtag_names(col("text"))).alias("names")
        )
        .select("*", posexplode_outer("names").alias("position", "name"))
        .where(col("name").isNotNull())
        .groupBy("name")
        .agg(
            count("*").alias("occurrences"),
            count_if(is_first_in_post).alias("posts"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def compute_co_occurrence(posts: DataFrame) -> DataFrame:
    """Return co-occurring hashtag pairs with their number of shared ``posts`` and their ``lift``.

    Avoids a self-join on posts. Posts are pre-aggregated by hashtag set, so duplicates add no pairing cost, and large
    sets are split into blocks and repartitioned before pair generation to limit skew.
    """
    names = sort_array(array_distinct(hashtag_names(col("text"))))
    set_counts = stage(
        posts.groupBy(names.alias("names")).agg(count("*").alias("posts")),
        "hashtag-sets",
    )
    total_posts = set_counts.select(F.sum("posts")).first()[0] or 0
    hashtag_counts = stage(
        set_counts.select(explode("names").alias("name"), "posts")
        .groupBy("name")
        .sum("posts"),
        "hashtags",
    )
    block_size = ceil(sqrt(size("names"))).cast("int")
    later_names = F.slice("names", col("start") + col("position") + 1, size("names"))
    pair_counts = (
        set_counts.where(size("names") > 1)
        .withColumn("start", explode(sequence(lit(1), size("names") - 1, block_size)))
        .repartition("names", "start")
        .select(
            "*",
            posexplode(F.slice("names", col("start"), block_size)).alias(
                "position", "name_a"
            ),
        )
        .select("name_a", explode(later_names).alias("name_b"), "posts")
        .groupBy("name_a", "name_b")
        .agg(F.sum("posts").alias("posts"))
    )
    lift = (
        col("posts")
        * float(total_posts)
        / (col("posts_a").cast("double") * col("posts_b"))
    )
    return (
        pair_counts.join(hashtag_counts.toDF("name_a", "posts_a"), "name_a")
        .join(hashtag_counts.toDF("name_b", "posts_b"), "name_b")
        .select("name_a", "name_b", "posts", lift.alias("lift"))
    )
