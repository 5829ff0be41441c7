"""Adaptive clustering that creates, merges and retires topics instead of using a fixed number of centres.

A topic is an exponentially decayed sum of the term sets of its posts. In each window:

1. Each post is assigned to the topic with the highest cosine similarity under the window's IDF, or left unassigned if
   none reaches the threshold.
2. The highest-weighted terms in the unassigned posts become anchors. Each such post is grouped under the first anchor
   it contains, and a large enough group becomes a new topic. This repeats with new anchors on the remaining posts
   until no anchor qualifies. Posts that still match no topic are reported as unassigned.
3. Similar topics are merged into the older one, and topics whose weight has decayed too far are retired.

Step 1 and each round of step 2 take one distributed pass. Step 3 uses only the topics, and a topic needs
``retire_share`` of the total weight to stay active, which bounds their number.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, min_by, struct, unix_seconds, when

from chatterscope.functions.vectors import TermRows, TermSpace
from chatterscope.operators.kmeans import DISTANCE_DECIMALS, VectorSet

LIVE_STATUSES = ("new", "active")
UNASSIGNED = "unassigned"

# Added to the IDF, so that a term has non-zero weight even when it occurs in every post of a window.
_BASE_WEIGHT = 1


@dataclass(frozen=True)
class AdaptiveRule:
    """Adaptive clustering settings. Similarities are cosine similarities, and ``decay`` applies once per window.

    A new topic needs at least ``founding_posts`` posts, and at least ``founding_share`` of its window's posts.
    ``anchors`` is the number of anchor terms tried per pass.
    """

    buckets: int = 2_048
    decay: float = 0.5
    join_similarity: float = 0.2
    merge_similarity: float = 0.5
    anchors: int = 12
    founding_posts: int = 3
    founding_share: float = 0.02
    retire_share: float = 0.01


@dataclass(frozen=True, eq=False)
class Topic:
    """The state of a topic after a window. ``status`` is new, active, merged or retired."""

    topic_id: int
    status: str
    merged_into: int | None
    weight: float
    profile: np.ndarray


def window_space(idf: np.ndarray) -> TermSpace:
    return TermSpace(idf + _BASE_WEIGHT)


def _topic_unit_vectors(topics: Sequence[Topic], space: TermSpace) -> np.ndarray:
    weighted = np.reshape(
        [topic.profile * space.scale for topic in topics],
        (len(topics), len(space.scale)),
    )
    return weighted / np.linalg.norm(weighted, axis=1, keepdims=True)


def _find_most_similar(
    rows: TermRows, centroids: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each row's most similar unit centroid, and the cosine similarity.

    Rows below the threshold for every centroid get the label ``len(centroids)``.
    """
    similarities = rows.dots(centroids) / np.sqrt(rows.sq_norms)[:, None]
    similarities = np.column_stack([similarities, np.full(rows.count, threshold)])
    return similarities.argmax(axis=1), similarities.max(axis=1)


def _group_totals(
    vectors: VectorSet,
    space: TermSpace,
    centroids: np.ndarray,
    anchors: Sequence[int],
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return post counts and profiles for each topic, then each anchor, and finally the unassigned posts."""
    n_groups = len(centroids) + len(anchors) + 1
    bucket_to_group = np.full(len(space.scale), n_groups - 1)
    bucket_to_group[list(anchors)] = len(centroids) + np.arange(len(anchors))

    def aggregate_batch(batch: pa.ListArray) -> np.ndarray:
        rows = space.rows(batch)
        labels, _ = _find_most_similar(rows, centroids, threshold)
        anchor_labels = np.full(rows.count, n_groups - 1)
        np.minimum.at(anchor_labels, rows.row, bucket_to_group[rows.bucket])
        labels = np.where(labels < len(centroids), labels, anchor_labels)
        profiles = rows.raw_totals(labels, n_groups, 1 / np.sqrt(rows.sq_norms))
        return np.column_stack([np.bincount(labels, minlength=n_groups), profiles])

    totals = vectors.total(
        space.column, aggregate_batch, (n_groups, 1 + len(space.scale))
    )
    return totals[:, 0], totals[:, 1:]


def _choose_anchors(
    unassigned_profile: np.ndarray, space: TermSpace, count: int
) -> np.ndarray:
    """Return the top buckets by TF-IDF. Those in nearly every post rank last, as they would group unrelated topics."""
    buckets = np.flatnonzero(unassigned_profile)
    frequencies = unassigned_profile[buckets]
    tf_idf = frequencies * (space.scale[buckets] - _BASE_WEIGHT)
    return buckets[np.lexsort(-np.round([frequencies, tf_idf], 9))[:count]]


def _merge_similar_topics(
    topics: list[Topic], space: TermSpace, threshold: float
) -> list[Topic]:
    live, merged = list(topics), []
    while len(live) > 1:
        centroids = _topic_unit_vectors(live, space)
        similarities = np.triu(centroids @ centroids.T, 1)
        older, newer = np.unravel_index(similarities.argmax(), similarities.shape)
        if similarities[older, newer] < threshold:
            break
        target, source = live[older], live.pop(newer)
        live[older] = replace(
            target,
            weight=target.weight + source.weight,
            profile=target.profile + source.profile,
        )
        if source.status != "new":
            merged.append(replace(source, status="merged", merged_into=target.topic_id))
    return live + merged


def update_topics(
    vectors: VectorSet,
    space: TermSpace,
    previous_topics: Sequence[Topic],
    next_id: int,
    rule: AdaptiveRule,
) -> list[Topic]:
    """Return the topics after one window, including those merged or retired in it. New ids start at ``next_id``."""
    existing = [topic for topic in previous_topics if topic.status in LIVE_STATUSES]
    centroids = _topic_unit_vectors(existing, space)
    counts, profiles = _group_totals(
        vectors, space, centroids, [], rule.join_similarity
    )
    min_posts = max(rule.founding_posts, rule.founding_share * counts.sum())
    anchors = np.empty(0, np.int64)
    untried = np.ones(len(space.scale), bool)
    unassigned = np.arange(len(counts)) == len(existing)
    while counts[unassigned].sum() >= min_posts:
        new_anchors = _choose_anchors(
            profiles[unassigned].sum(axis=0) * untried, space, rule.anchors
        )
        untried[new_anchors] = False
        candidates = np.concatenate([anchors, new_anchors])
        counts, profiles = _group_totals(
            vectors, space, centroids, candidates, rule.join_similarity
        )
        qualified = counts[len(existing) : -1] >= min_posts
        if not qualified[len(anchors) :].any():
            break
        anchors = candidates[qualified]
        unassigned = np.concatenate([np.zeros(len(existing), bool), ~qualified, [True]])

    topics = [
        Topic(
            topic.topic_id,
            "active",
            None,
            rule.decay * topic.weight + count,
            rule.decay * topic.profile + profile,
        )
        for topic, count, profile in zip(existing, counts, profiles)
    ]
    new_groups = [
        group
        for group in range(len(existing), len(counts) - 1)
        if counts[group] >= min_posts
    ]
    topics += [
        Topic(next_id + i, "new", None, counts[group], profiles[group])
        for i, group in enumerate(new_groups)
    ]

    # Only merge topics with enough posts in this window: its IDF is not informative for the others.
    idle = [
        topic
        for topic, count in zip(topics[: len(existing)], counts)
        if count < rule.founding_posts
    ]
    topics = idle + _merge_similar_topics(
        [topic for topic in topics if topic not in idle], space, rule.merge_similarity
    )

    min_weight = rule.retire_share * sum(
        topic.weight for topic in topics if topic.status in LIVE_STATUSES
    )
    return [
        (
            replace(topic, status="retired")
            if topic.status in LIVE_STATUSES and topic.weight < min_weight
            else topic
        )
        for topic in sorted(topics, key=lambda topic: topic.topic_id)
    ]


def describe_topics(
    members: DataFrame,
    history: Mapping[int, tuple[TermSpace, Sequence[Topic]]],
    rule: AdaptiveRule,
) -> DataFrame:
    """Return the post count (``members``) and the most similar post for each window and topic.

    Unassigned posts are counted under topic id -1, represented by the lowest post id and a null similarity.
    """
    models_by_window = {}
    for end, (space, topics) in history.items():
        live = [topic for topic in topics if topic.status in LIVE_STATUSES]
        models_by_window[end] = (
            space,
            _topic_unit_vectors(live, space),
            np.array([*(topic.topic_id for topic in live), -1]),
        )

    def assign_topics(ends: pa.Array, vectors: pa.Array) -> pa.Array:
        ends = ends.to_numpy()
        topic_ids = np.empty(len(ends), np.int64)
        similarities = np.empty(len(ends))
        for end in np.unique(ends):
            space, centroids, ids = models_by_window[end]
            idx = np.flatnonzero(ends == end)
            labels, similarities[idx] = _find_most_similar(
                space.rows(vectors.take(idx)), centroids, rule.join_similarity
            )
            topic_ids[idx] = ids[labels]
        return pa.StructArray.from_arrays(
            [topic_ids, similarities], ["topic_id", "similarity"]
        )

    assignment = arrow_udf(assign_topics, "topic_id bigint, similarity double")(
        unix_seconds("window_end"), "buckets"
    )
    similarity = F.round("found.similarity", DISTANCE_DECIMALS)
    best_post = min_by(
        struct("post_id", "text", similarity.alias("similarity")),
        struct(-similarity, "post_id"),
    )
    return (
        members.withColumn("found", assignment)
        .groupBy("window_end", "found.topic_id")
        .agg(F.count("*").alias("members"), best_post.alias("best"))
        .select("window_end", "topic_id", "members", "best.*")
        .withColumn("similarity", when(col("topic_id") >= 0, col("similarity")))
    )
