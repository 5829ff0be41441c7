"""Per-window snapshots, reports and diagnostics for the tracked clusters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode_outer,
    format_string,
    inline,
    lag,
    lit,
    log,
    size,
    sort_array,
    struct,
    transform,
    unix_seconds,
    when,
)

from chatterscope.functions.text import distinct_words, tokenize_post
from chatterscope.functions.windows import (
    SPAN_COLUMNS,
    SlidingWindows,
    format_utc_timestamp,
)
from chatterscope.operators.kmeans import (
    DISTANCE_DECIMALS,
    representatives,
    with_assignment,
)
from chatterscope.operators.ranking import get_top_n_per_group
from chatterscope.operators.tracking import TrainedChunk

WINDOW_CLUSTER_KEYS = ["window_end", "cluster_id"]

# Text templates for the per-window report.
REPORT_HEADING = "-------------------------\nWindow ending %s for the past %d seconds\n"
REPORT_EMPTY = "No clusters in this window."
REPORT_INTRO = "Clusters in this window:"


def representatives_type(anonymous: bool = False) -> str:
    field_name = "members" if anonymous else "post_id"
    return f"array<struct<cluster_id:bigint,{field_name}:bigint,text:string,sq_dist:double>>"


def snapshots(
    members: DataFrame,
    window_sizes: DataFrame,
    per_window: int,
    anonymous: bool = False,
) -> DataFrame:
    """For each row of ``window_sizes``, list the representatives of the first ``per_window`` non-empty clusters.

    If ``anonymous`` is set, ties are broken by text and each entry has a ``members`` count instead of a post ID.
    """
    entry = struct(
        "cluster_id", "members" if anonymous else "post_id", "text", "sq_dist"
    )
    tiebreak_columns = ["text"] if anonymous else ["post_id", "text"]
    window_clusters = (
        representatives(members, WINDOW_CLUSTER_KEYS, *tiebreak_columns)
        .groupBy("window_end")
        .agg(F.slice(sort_array(collect_list(entry)), 1, per_window).alias("clusters"))
    )
    return window_sizes.join(window_clusters, "window_end", "left").withColumn(
        "clusters", coalesce("clusters", array().cast(representatives_type(anonymous)))
    )


def format_report(window_length: int) -> Column:
    """Format a snapshot row as a human-readable report."""
    heading = format_string(
        REPORT_HEADING, format_utc_timestamp("window_end"), lit(window_length)
    )
    lines = transform(
        "clusters", lambda entry: concat_ws(", ", entry["cluster_id"], entry["text"])
    )
    intro = when(size("clusters") > 0, REPORT_INTRO).otherwise(REPORT_EMPTY)
    return concat_ws("\n", heading, intro, lines)


def cluster_health(stretch: TrainedChunk) -> DataFrame:
    """Compute each cluster's size, distance statistics and centroid shift for every window with security posts."""
    member_stats = (
        stretch.members()
        .groupBy(WINDOW_CLUSTER_KEYS)
        .agg(
            F.count("*").alias("members"),
            F.min("sq_dist").alias("min_sq_dist"),
            avg("sq_dist").alias("mean_sq_dist"),
            F.max("sq_dist").alias("max_sq_dist"),
        )
    )
    all_clusters = stretch.versions().join(member_stats, WINDOW_CLUSTER_KEYS, "left")
    return all_clusters.select(
        *WINDOW_CLUSTER_KEYS,
        coalesce("members", lit(0)).alias("members"),
        "min_sq_dist",
        "mean_sq_dist",
        "max_sq_dist",
        F.round("sq_shift", DISTANCE_DECIMALS).alias("sq_shift"),
        "split_from",
    )


def get_top_terms(
    stretch: TrainedChunk, stopwords: Sequence[str], count: int = 5
) -> DataFrame:
    """Return each cluster's top terms, scored by in-cluster document frequency times the term's IDF in the window."""
    members = stretch.members(
        words=distinct_words(tokenize_post(col("text"), stopwords))
    )
    counts = (
        members.select(*WINDOW_CLUSTER_KEYS, explode_outer("words").alias("term"))
        .where(col("term").isNotNull())
        .groupBy(*WINDOW_CLUSTER_KEYS, "term")
        .agg(F.count("*").alias("posts"))
    )
    doc_freq = F.sum("posts").over(Window.partitionBy("window_end", "term"))
    score = F.round(
        col("posts") * log((col("matching_posts") + 1) / (doc_freq + 1)),
        DISTANCE_DECIMALS,
    )
    scored = counts.join(stretch.size_table(), "window_end").withColumn("score", score)
    top_terms = get_top_n_per_group(
        scored, WINDOW_CLUSTER_KEYS, [desc("score"), "term"], count
    )
    return top_terms.select(*WINDOW_CLUSTER_KEYS, "place", "term", "posts", "score")


def count_transitions(members: DataFrame) -> DataFrame:
    """Count the posts in each cluster-to-cluster transition between consecutive windows."""
    previous_cluster = lag("cluster_id").over(
        Window.partitionBy("post_id").orderBy("window_end")
    )
    outgoing_total = F.sum("posts").over(
        Window.partitionBy("window_end", "from_cluster")
    )
    return (
        members.select(
            "window_end",
            previous_cluster.alias("from_cluster"),
            col("cluster_id").alias("to_cluster"),
        )
        .where(col("from_cluster").isNotNull())
        .groupBy("window_end", "from_cluster", "to_cluster")
        .agg(F.count("*").alias("posts"))
        .withColumn("share", col("posts") / outgoing_total)
    )


def compute_window_shares(scored: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Compute the count and share of posts assigned to each cluster in each window."""
    span_counts = (
        scored.withColumns(windows.span("received_at"))
        .groupBy(*SPAN_COLUMNS, "cluster_id")
        .count()
    )
    counts = (
        windows.expand(span_counts)
        .groupBy(WINDOW_CLUSTER_KEYS)
        .agg(F.sum("count").alias("posts"))
    )
    return counts.withColumn(
        "share", col("posts") / F.sum("posts").over(Window.partitionBy("window_end"))
    )


def least_familiar(stretch: TrainedChunk, count: int = 5) -> DataFrame:
    """Return the posts in each window's last slide that are farthest from their nearest pre-update centroid."""
    scored = with_assignment(
        stretch.arrivals(), stretch.nearest(updated=False)
    ).withColumnRenamed("sq_dist", "novelty")
    novel_posts = get_top_n_per_group(
        scored, ["window_end"], [desc("novelty"), "post_id"], count
    )
    return novel_posts.select("window_end", "place", "post_id", "text", "novelty")


def fit_costs(stretch: TrainedChunk) -> DataFrame:
    """Compute the mean squared distance to the nearest centroid per model and window, before and after the update."""
    distances, summaries = {}, []
    for model_index, rule in enumerate(stretch.rules):
        distances[f"before_{model_index}"] = stretch.nearest(
            model_index, updated=False
        )["sq_dist"]
        distances[f"after_{model_index}"] = stretch.nearest(model_index)["sq_dist"]
        split_window_ends = [
            end
            for end, fit in stretch.fits.items()
            if fit.updates[model_index].split_from
        ]
        summaries.append(
            struct(
                lit(rule.decay_unit).alias("decay_unit"),
                lit(float(rule.decay)).alias("decay"),
                "window_end",
                F.round(avg(f"before_{model_index}"), DISTANCE_DECIMALS).alias(
                    "cost_before"
                ),
                F.round(avg(f"after_{model_index}"), DISTANCE_DECIMALS).alias(
                    "cost_after"
                ),
                unix_seconds("window_end").isin(split_window_ends).alias("did_split"),
            )
        )
    post_distances = stretch.windows.expand(stretch.posts).withColumns(distances)
    return (
        post_distances.groupBy("window_end")
        .agg(array(*summaries).alias("tracks"))
        .select(inline("tracks"))
    )
