"""Cluster quality metrics and a sweep for choosing the number of clusters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    desc,
    lit,
    log,
    percentile_approx,
    shiftrightunsigned,
    sort_array,
    sqrt,
    xxhash64,
)

from chatterscope.functions.vectors import TermSpace, nearest
from chatterscope.models import ClusterModel, UpdateRule
from chatterscope.operators.deliveries import QUANTILE_ACCURACY
from chatterscope.operators.kmeans import (
    DISTANCE_DECIMALS,
    VectorSet,
    assign_clusters,
    cache_vectors,
)

TOLERANCE = UpdateRule().tie_tolerance

# Number of full passes used to sample candidates for the initial centres.
SEEDING_ROUNDS = 3

# A clustering has converged when at most this fraction of rows would be reassigned in another iteration.
CONVERGENCE_THRESHOLD = 0.005


def distance_quantiles(
    assigned: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return the number of ``posts`` and approximate ``sq_dist`` percentiles for each cluster."""
    sketch = percentile_approx(
        "sq_dist", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    quantiles = [
        sketch[i].alias(f"p{percentile}") for i, percentile in enumerate(percentiles)
    ]
    return assigned.groupBy("cluster_id").agg(F.count("*").alias("posts"), *quantiles)


def compute_silhouettes(
    documents: DataFrame, space: TermSpace, model: ClusterModel
) -> DataFrame:
    """Compute each cluster's ``members`` and exact mean squared-distance ``silhouette`` for a materialized table.

    A vector's mean squared distance to a cluster's members is its squared distance to their mean plus their
    variance, so this takes two passes and no pairwise comparisons.
    """

    def compute_moments(batch: pa.ListArray) -> np.ndarray:
        rows = space.rows(batch)
        labels, _ = nearest(rows, model.centers, TOLERANCE)
        counts, sq_norms = (
            np.bincount(labels, weights, model.size)
            for weights in (None, rows.sq_norms)
        )
        return np.column_stack(
            [counts, sq_norms, rows.raw_totals(labels, model.size) * space.scale]
        )

    with cache_vectors(documents.select("buckets"), documents.count()) as vectors:
        totals = vectors.total(
            "buckets", compute_moments, (model.size, 2 + model.dimensions)
        )
    sizes = totals[:, 0]
    averages = totals / np.maximum(sizes, 1)[:, None]
    means = averages[:, 2:]
    variances = np.where(
        sizes > 0, np.maximum(averages[:, 1] - (means**2).sum(axis=1), 0), np.inf
    )

    def score_batch(batch: pa.Array) -> pa.Array:
        rows = space.rows(batch)
        labels, _ = nearest(rows, model.centers, TOLERANCE)
        mean_distances = rows.sq_distances(means) + variances
        is_own_cluster = labels[:, None] == np.arange(model.size)
        intra_dist = (
            mean_distances[is_own_cluster]
            * sizes[labels]
            / np.maximum(sizes[labels] - 1, 1)
        )
        inter_dist = np.where(is_own_cluster, np.inf, mean_distances).min(axis=1)
        max_dist = np.maximum(intra_dist, inter_dist)
        is_defined = (sizes[labels] > 1) & np.isfinite(max_dist) & (max_dist > 0)
        scores = np.divide(
            inter_dist - intra_dist,
            max_dist,
            out=np.zeros(rows.count),
            where=is_defined,
        )
        return pa.StructArray.from_arrays(
            [model.ids[labels], scores], ["cluster_id", "value"]
        )

    scored = documents.select(
        arrow_udf(score_batch, "cluster_id bigint, value double")("buckets").alias(
            "row"
        )
    )
    return (
        scored.select("row.*")
        .groupBy("cluster_id")
        .agg(F.count("*").alias("members"), avg("value").alias("silhouette"))
    )


def _with_nearest_distance(
    vectors: VectorSet, space: TermSpace, centers: np.ndarray
) -> DataFrame:
    """Add ``sq_dist`` to the nearest centre, dropping rows that coincide with a centre."""
    model = ClusterModel(np.arange(len(centers)), np.zeros(len(centers)), centers)
    return assign_clusters(vectors.rows, space, model).where("sq_dist > 0")


def _first_vectors(df: DataFrame, space: TermSpace, count: int) -> np.ndarray:
    rows = space.rows(
        df.limit(count).select("buckets").toArrow()["buckets"].combine_chunks()
    )
    return np.reshape(
        [rows.dense(i) for i in range(rows.count)], (rows.count, len(space.scale))
    )


def _sample_seed_candidates(
    vectors: VectorSet, id_column: str, space: TermSpace, per_round: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample candidate centres as in k-means||, weighting each round by distance from earlier candidates.

    Returns the candidates and the number of rows nearest to each.
    """
    candidates = _first_vectors(
        vectors.rows.orderBy(xxhash64(id_column, lit(seed))), space, per_round
    )
    for round_index in range(1, SEEDING_ROUNDS):
        uniform = (
            shiftrightunsigned(xxhash64(id_column, lit(seed), lit(round_index)), 11) + 1
        ) / 2.0**53
        keyed = _with_nearest_distance(vectors, space, candidates).withColumn(
            "arrival", -log(uniform) / sqrt("sq_dist")
        )
        candidates = np.vstack(
            [candidates, _first_vectors(keyed.orderBy("arrival"), space, per_round)]
        )

    def count_nearest(batch: pa.ListArray) -> np.ndarray:
        return np.bincount(
            nearest(space.rows(batch), candidates, TOLERANCE)[0],
            minlength=len(candidates),
        )

    return candidates, vectors.total("buckets", count_nearest, (1, len(candidates)))[0]


def _spread_seeds(
    candidates: np.ndarray, sizes: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose centres as in k-means++, weighting by unsquared distance so that rare long posts are picked less often."""
    centers = []
    min_distances = np.inf
    weights = sizes
    while len(centers) < count:
        centers.append(rng.choice(candidates, p=weights / weights.sum()))
        min_distances = np.minimum(
            min_distances, np.linalg.norm(candidates - centers[-1], axis=1)
        )
        weights = sizes * (min_distances + TOLERANCE)
    return np.array(centers)


def _lloyd_step(
    vectors: VectorSet,
    space: TermSpace,
    trials: Sequence[tuple[np.ndarray, np.ndarray]],
) -> list[np.ndarray]:
    """Return per-cluster reassignment counts, row counts and raw totals for each (previous, current) centre pair."""

    def aggregate_batch(batch: pa.ListArray) -> np.ndarray:
        rows = space.rows(batch)
        blocks = []
        for previous, current in trials:
            old, new = (
                nearest(rows, centers, TOLERANCE)[0] for centers in (previous, current)
            )
            reassigned, counts = (
                np.bincount(new, weights, len(current))
                for weights in (old != new, None)
            )
            blocks.append(
                np.column_stack(
                    [reassigned, counts, rows.raw_totals(new, len(current))]
                )
            )
        return np.vstack(blocks)

    ends = np.cumsum([len(current) for _, current in trials])
    return np.split(
        vectors.total("buckets", aggregate_batch, (ends[-1], 2 + len(space.scale))),
        ends[:-1],
    )


def _farthest_vectors(
    vectors: VectorSet, space: TermSpace, centers: np.ndarray, count: int
) -> np.ndarray:
    """Return up to ``count`` distinct vectors that are farthest from their nearest centre."""
    distances = _with_nearest_distance(vectors, space, centers).select(
        sort_array("buckets").alias("buckets"), "sq_dist"
    )
    return _first_vectors(
        distances.distinct().orderBy(desc("sq_dist"), "buckets"), space, count
    )


def _run_lloyd(
    vectors: VectorSet, space: TermSpace, seeds: Mapping[int, np.ndarray]
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Run Lloyd's algorithm from each set of seeds. Return the centres used for assignment and the cluster means."""
    trials = {k: (centers, centers) for k, centers in seeds.items()}
    converged, visited = {}, set()
    while trials:
        steps = _lloyd_step(vectors, space, list(trials.values()))
        for (k, (previous, current)), totals in zip(list(trials.items()), steps):
            reassigned, counts = totals[:, 0], totals[:, 1]
            if (
                previous is not current
                and reassigned.sum() <= CONVERGENCE_THRESHOLD * counts.sum()
            ):
                converged[k] = trials.pop(k)
                continue
            if (
                state := hash(
                    (previous.tobytes(), current.tobytes(), previous is current)
                )
            ) in visited:
                raise ArithmeticError(
                    f"the clustering into {k} goes round in a circle without settling"
                )
            visited.add(state)
            non_empty = counts > 0
            empty = np.flatnonzero(counts == 0)
            means = current.copy()
            means[non_empty] = (
                totals[non_empty, 2:] * space.scale / counts[non_empty, None]
            )
            trials[k] = (current, means)
            if len(empty) and len(
                new_seeds := _farthest_vectors(
                    vectors, space, current[non_empty], len(empty)
                )
            ):
                means[empty[: len(new_seeds)]] = new_seeds
                trials[k] = (means, means)
    return converged


def sweep_cluster_counts(
    documents: DataFrame,
    id_column: str,
    space: TermSpace,
    k_values: Sequence[int],
    seed: int = 0,
) -> DataFrame:
    """Run k-means on a materialized table for each ``k``, sharing every pass over the data across all runs.

    Returns each row's ``cluster_id`` per ``k``, and its ``sq_dist`` to the exact mean of that cluster.
    """
    converged = {}
    if count := documents.count():
        with cache_vectors(documents.select(id_column, "buckets"), count) as vectors:
            candidates = _sample_seed_candidates(
                vectors, id_column, space, 2 * max(k_values), seed
            )
            seeds = {
                k: _spread_seeds(*candidates, k, np.random.default_rng([seed, k]))
                for k in k_values
            }
            converged = _run_lloyd(vectors, space, seeds)

    def label_batches(batches):
        for batch in batches:
            rows = space.rows(batch["buckets"])
            for k, (centers, means) in converged.items():
                labels, _ = nearest(rows, centers, TOLERANCE)
                distances = rows.sq_distances(means)[np.arange(rows.count), labels]
                columns = [
                    np.full(rows.count, k, np.int32),
                    batch[id_column],
                    labels,
                    distances,
                ]
                yield pa.record_batch(
                    columns, ["k", id_column, "cluster_id", "sq_dist"]
                )

    schema = f"k int, {id_column} bigint, cluster_id bigint, sq_dist double"
    labelled = documents.select(id_column, "buckets").mapInArrow(label_batches, schema)
    return labelled.withColumn("sq_dist", F.round("sq_dist", DISTANCE_DECIMALS))
