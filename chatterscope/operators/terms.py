"""Term statistics for posts with a ``terms`` column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    inline,
    lit,
    min_by,
    pmod,
    spark_partition_id,
    struct,
    unix_seconds,
    when,
)

from chatterscope.functions.matching import names_keyword
from chatterscope.functions.text import (
    DEFAULT_BUCKETS,
    distinct_words,
    is_one_of,
    tokenize_post,
    term_bucket,
)
from chatterscope.functions.windows import SPAN_COLUMNS, SlidingWindows
from chatterscope.sources.lexicons import Lexicon
from chatterscope.workspace import stage

# The empty string is never a word, so it serves as the key for totals. One scan then yields term counts and totals.
_TOTAL_SENTINEL = ""

# Capacity of the frequent-items sketch. The count error is at most 3.5 / SKETCH_TERMS of the total.
SKETCH_TERMS = 8_192
_SKETCH_GROUPS = 64


def _explode_words_with_total() -> Column:
    return explode(array_append(distinct_words(col("terms")), _TOTAL_SENTINEL))


def _count_occurrences(posts: DataFrame) -> DataFrame:
    # Every post has a term. explode_outer only avoids the implicit non-empty filter, which would clean each text twice.
    return posts.select(explode_outer("terms").alias("term")).groupBy("term").count()


def compute_hash_collisions(
    posts: DataFrame, num_buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Return the occurrence count, distinct term count, and top term with its share for each non-empty bucket."""
    return (
        _count_occurrences(posts)
        .groupBy(term_bucket(col("term"), num_buckets).alias("bucket"))
        .agg(
            F.sum("count").alias("occurrences"),
            count("*").alias("distinct_terms"),
            min_by("term", struct(-col("count"), "term")).alias("top_term"),
            (F.max("count") / F.sum("count")).alias("top_share"),
        )
    )


def compute_collisions_by_size(
    posts: DataFrame, bucket_counts: Sequence[int]
) -> DataFrame:
    """For each bucket count, return bucket occupancy and the share of occurrences outside each bucket's top term."""
    bucket_assignments = [
        struct(lit(size), term_bucket(col("term"), size)) for size in bucket_counts
    ]
    return (
        _count_occurrences(posts)
        .select("count", inline(array(*bucket_assignments)).alias("buckets", "bucket"))
        .groupBy("buckets", "bucket")
        .agg(
            count("*").alias("terms"),
            F.sum("count").alias("occurrences"),
            F.max("count").alias("top"),
        )
        .groupBy("buckets")
        .agg(
            count("*").alias("occupied"),
            count_if(col("terms") > 1).alias("shared"),
            (1 - F.sum("top") / F.sum("occurrences")).alias("masked_share"),
        )
    )


def detect_bursts(
    posts: DataFrame, windows: SlidingWindows, min_posts: int = 5, min_ratio: int = 3
) -> DataFrame:
    """Find terms whose share of a window's posts is at least ``min_ratio`` times that of one window length earlier."""
    span_counts = (
        posts.withColumns(windows.span("received_at"))
        .select(*SPAN_COLUMNS, _explode_words_with_total().alias("term"))
        .groupBy(*SPAN_COLUMNS, "term")
        .count()
    )
    # Extend each span by one window length so its count also serves as the baseline for later windows.
    extended = span_counts.withColumns(
        {"own_until": col("last_end"), "last_end": col("last_end") + windows.length}
    )
    current_count = when(
        unix_seconds("window_end") <= col("own_until"), col("count")
    ).otherwise(0)
    counts = (
        windows.expand(extended)
        .groupBy("window_end", "term")
        .agg(
            F.sum(current_count).alias("posts"),
            F.sum(col("count") - current_count).alias("earlier_posts"),
        )
    )
    counts = stage(counts.where(col("posts") >= min_posts), "term-counts")

    is_total = col("term") == _TOTAL_SENTINEL
    totals = counts.where(is_total).drop("term").toDF("window_end", "n", "earlier_n")
    numerator = col("posts").cast("decimal(18,0)") * (col("earlier_n") + 1)
    denominator = col("n").cast("decimal(18,0)") * (col("earlier_posts") + 1)
    return (
        counts.where(~is_total)
        .join(totals, "window_end")
        .where(numerator >= denominator * min_ratio)
        .select(
            *counts.columns,
            (numerator.cast("double") / denominator.cast("double")).alias("ratio"),
        )
    )


def compute_keyword_lift(
    posts: DataFrame, lexicon: Lexicon, min_posts: int = 5
) -> DataFrame:
    """Compute the lift of each non-keyword term in security posts relative to other posts."""
    text, is_match = col("text"), col("matching")
    is_total = col("term") == _TOTAL_SENTINEL
    counts = (
        posts.select(
            names_keyword(text, lexicon.keywords).alias("matching"),
            tokenize_post(text, lexicon.stopwords).alias("terms"),
        )
        .select(is_match, _explode_words_with_total().alias("term"))
        .groupBy("term")
        .agg(
            count_if(is_match).alias("matching_posts"),
            count_if(~is_match).alias("other_posts"),
        )
    )
    counts = stage(counts.where(col("matching_posts") >= min_posts), "term-counts")
    _, total_matching, total_other = counts.where(is_total).first() or (
        _TOTAL_SENTINEL,
        0,
        0,
    )
    lift = ((col("matching_posts") + 1) / (total_matching + 2)) / (
        (col("other_posts") + 1) / (total_other + 2)
    )
    is_keyword = is_one_of(col("term"), map(str.lower, lexicon.keywords))
    return counts.where(~is_total & ~is_keyword).withColumn("lift", lift)


def find_heavy_hitters(posts: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find terms that account for at least ``min_share`` of all occurrences, using fixed-size sketches.

    There are no false negatives, and false positives fall below the threshold by at most twice the sketch error. Each
    task builds one sketch. The sketches are merged into a fixed number of groups, whose estimates are then summed.
    """
    max_error = 3.5 / SKETCH_TERMS
    if min_share <= 2 * max_error:
        raise ValueError(f"the sketch cannot resolve shares of {2 * max_error} or less")
    top_terms = expr(f"approx_top_k(term, {SKETCH_TERMS}, {SKETCH_TERMS})")
    exact_total = struct(lit(_TOTAL_SENTINEL).alias("item"), count("*").alias("count"))
    estimates = (
        posts.select(explode(array_remove("terms", "")).alias("term"))
        .withColumn("sketch_group", pmod(spark_partition_id(), lit(_SKETCH_GROUPS)))
        .groupBy("sketch_group")
        .agg(array_append(top_terms, exact_total).alias("entries"))
        .select(inline("entries").alias("term", "estimate"))
        .groupBy("term")
        .agg(F.sum("estimate").alias("estimate"))
    )
    # Limit to the maximum number of terms that can reach the threshold, plus the total row, which sorts first.
    candidates = estimates.orderBy(desc("estimate")).limit(
        int(1 / (min_share - 2 * max_error)) + 1
    )
    return candidates.withColumn(
        "total", F.max("estimate").over(Window.partitionBy())
    ).where(
        (col("term") != _TOTAL_SENTINEL)
        & (col("estimate") >= (min_share - max_error) * col("total"))
    )
