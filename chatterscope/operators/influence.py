"""PageRank over the mention graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    lower,
    pmod,
    sequence,
    when,
)

from chatterscope.functions.entities import parse_lowercase_names
from chatterscope.workspace import (
    cached,
    estimate_num_partitions,
    stage,
    temporary_folder,
    write_table,
)

# An account is a hub if its out-degree exceeds both HUB_EDGE_THRESHOLD and 1 / MAX_HUBS of all edges.
HUB_EDGE_THRESHOLD = 100_000
MAX_HUBS = 1_000
HUB_SALT_BUCKETS = 512

_PARTITION_KEYS = ["source", "salt"]


def count_mentions(raw: DataFrame) -> DataFrame:
    """Count the rows in which each ``source`` mentions each ``target``, adding a self-loop for every account."""
    source = lower("account")
    targets = array_union(
        coalesce(parse_lowercase_names(col("user_mentions")), array()), array(source)
    )
    pairs = raw.select(source.alias("source"), explode(targets).alias("target"))
    return pairs.groupBy("source", "target").agg(count("*").alias("weight"))


def _partition_edges(
    edges: DataFrame, edge_count: int, hub_edges: int
) -> tuple[DataFrame, Column]:
    """Normalise edge weights per source as ``share`` and partition by source, salting hubs to limit skew.

    Also returns a generator expression that emits every salt of a ``source``, for joining to the salted edges.
    """
    out_degrees = edges.groupBy("source").agg(
        count("*").alias("edges"), F.sum("weight").alias("total")
    )
    hubs = out_degrees.where(
        col("edges") > max(hub_edges, edge_count / MAX_HUBS)
    ).collect()
    num_salts = when(
        col("source").isin([hub.source for hub in hubs]), HUB_SALT_BUCKETS
    ).otherwise(1)
    exploded_salt = explode(sequence(lit(0), num_salts - 1)).alias("salt")
    normalised_edges = (
        edges.withColumn("salt", pmod(F.hash("target"), num_salts))
        .join(out_degrees.select("*", exploded_salt), _PARTITION_KEYS)
        .select(
            *_PARTITION_KEYS, "target", (col("weight") / col("total")).alias("share")
        )
    )
    return (
        normalised_edges.repartition(
            estimate_num_partitions(edges.sparkSession, edge_count), *_PARTITION_KEYS
        ),
        exploded_salt,
    )


def page_rank(
    pairs: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    hub_edges: int = HUB_EDGE_THRESHOLD,
) -> DataFrame:
    """Compute each node's PageRank ``score`` and its in-degree as ``mentioned_by``.

    Nodes are the targets in ``pairs``, and edges are the pairs excluding self-loops. Edges are partitioned once and
    cached, so each iteration shuffles only score contributions. Dangling nodes (those with no outgoing edges)
    distribute their score uniformly.
    """
    pairs = stage(pairs, "mentions")
    is_edge = col("source") != col("target")
    nodes = pairs.groupBy(col("target").alias("account")).agg(
        count_if(is_edge).alias("mentioned_by")
    )
    node_count, edge_count = nodes.select(count("*"), F.sum("mentioned_by")).first()
    if not edge_count:
        return nodes.select(
            "account", lit(1 / max(node_count, 1)).alias("score"), "mentioned_by"
        )
    edges, exploded_salt = _partition_edges(pairs.where(is_edge), edge_count, hub_edges)

    # A score is the node's damped incoming contributions plus a uniform share of the teleport and dangling mass.
    base_score = 1 / node_count
    contribs = nodes.select(
        col("account").alias("source"), lit(0.0).alias("received")
    ).limit(0)
    damped_contrib = damping * coalesce("received", lit(0.0))
    with cached(edges), temporary_folder(pairs.sparkSession, "scores") as temp_dir:
        for iteration in range(iterations):
            observation = Observation()
            next_contribs = (
                edges.join(contribs.select("*", exploded_salt), _PARTITION_KEYS, "left")
                .groupBy(col("target").alias("source"))
                .agg(
                    F.sum((base_score + damped_contrib) * col("share")).alias(
                        "received"
                    )
                )
                .observe(observation, F.sum(damped_contrib).alias("total"))
            )
            contribs = write_table(next_contribs, f"{temp_dir}/{iteration}")
            base_score = (1 - observation.get["total"]) / node_count
        scored = nodes.join(contribs, col("account") == col("source"), "left")
        return stage(
            scored.select(
                "account", (base_score + damped_contrib).alias("score"), "mentioned_by"
            ),
            "influence",
        )
