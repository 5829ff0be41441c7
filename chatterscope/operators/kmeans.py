"""K-means passes over distributed vectors.

Each pass is one Spark job: every task assigns its vectors to clusters, and only the per-cluster partial sums leave the
executors. The arithmetic runs in NumPy on Arrow batches, since SQL has no sparse matrix product.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    forall,
    lit,
    min_by,
    randn,
    size,
    struct,
)
from pyspark.sql.types import BinaryType, StructType

from chatterscope.functions.vectors import Space, nearest
from chatterscope.models import ClusterModel, Update, UpdateRule, check_model_size
from chatterscope.workspace import cached, estimate_num_partitions

DISTANCE_DECIMALS = 6

# Maximum number of partial sums merged at each node of the aggregation tree.
FAN_IN = 64

_PARTIAL = StructType().add("partial", BinaryType())


@dataclass(frozen=True)
class VectorSet:
    """A cached DataFrame of vectors with a known partition count."""

    rows: DataFrame
    partitions: int

    def where(self, condition: Column | str) -> VectorSet:
        return VectorSet(self.rows.where(condition), self.partitions)

    def total(
        self,
        column: str,
        aggregate_fn: Callable[[pa.ListArray], np.ndarray],
        shape: tuple[int, int],
    ) -> np.ndarray:
        """Sum ``aggregate_fn`` over all batches of a vector column using tree aggregation."""

        def make_reducer(map_batch: Callable[[pa.RecordBatch], np.ndarray]):
            def sum_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                partial = sum(
                    (map_batch(batch) for batch in batches if batch.num_rows),
                    np.zeros(shape),
                )
                yield pa.record_batch({"partial": [partial.tobytes()]})

            return sum_partition

        def merge_partials(partials: Sequence[bytes]) -> np.ndarray:
            return sum(
                (np.frombuffer(partial).reshape(shape) for partial in partials),
                np.zeros(shape),
            )

        partials = self.rows.select(column).mapInArrow(
            make_reducer(lambda batch: aggregate_fn(batch[column])), _PARTIAL
        )
        num_partitions = self.partitions
        while num_partitions > FAN_IN:
            num_partitions = math.ceil(num_partitions / FAN_IN)
            combine = make_reducer(
                lambda batch: merge_partials(batch["partial"].to_pylist())
            )
            partials = partials.repartition(num_partitions).mapInArrow(
                combine, _PARTIAL
            )
        return merge_partials([row.partial for row in partials.collect()])


@contextmanager
def cache_vectors(
    rows: DataFrame, count: int, per_pass: int | None = None, sort_by: str | None = None
) -> Iterator[VectorSet]:
    """Evenly repartition and cache ``count`` rows, sized for passes that each read about ``per_pass`` rows.

    With ``sort_by``, a pass that filters on that column can prune cached batches.
    """
    num_partitions = estimate_num_partitions(rows.sparkSession, count, per_pass)
    repartitioned = rows.repartition(num_partitions)
    with cached(
        repartitioned.sortWithinPartitions(sort_by) if sort_by else repartitioned
    ) as vectors:
        yield VectorSet(vectors, num_partitions)


def filter_valid_features(rows: DataFrame, length: int) -> DataFrame:
    """Return the rows whose ``features`` are exactly ``length`` finite numbers."""
    all_finite = forall("features", lambda value: F.abs(value) < math.inf)
    return rows.where((size("features") == length) & all_finite)


def init_random_model(
    spark: SparkSession,
    clusters: int,
    dimensions: int,
    weight: float = 0.0,
    seed: int = 0,
) -> ClusterModel:
    """Create a model with equally weighted standard-normal centres, matching MLlib's JVM draws for the same seed."""
    check_model_size(clusters, dimensions)
    if weight < 0:
        raise ValueError("a model needs a weight of 0 or more")
    samples = (
        spark.range(0, clusters * dimensions, 1, 1)
        .select(randn(seed))
        .toArrow()
        .column(0)
        .to_numpy()
    )
    return ClusterModel(
        np.arange(clusters),
        np.full(clusters, float(weight)),
        samples.reshape(clusters, dimensions),
    )


def update_models(
    vectors: VectorSet,
    space: Space,
    models: Sequence[ClusterModel],
    rules: Sequence[UpdateRule],
) -> list[Update]:
    """Run one update step for each of several independent models in a single pass over the data."""
    model_params = [
        (model.centers, rule.tie_tolerance)
        for model, rule in zip(models, rules, strict=True)
    ]

    def compute_counts_and_sums(batch: pa.ListArray) -> np.ndarray:
        rows = space.rows(batch)
        blocks = []
        for centers, tolerance in model_params:
            labels, _ = nearest(rows, centers, tolerance)
            counts = np.bincount(labels, minlength=len(centers))
            blocks.append(
                np.column_stack([counts, rows.raw_totals(labels, len(centers))])
            )
        return np.vstack(blocks)

    end_offsets = np.cumsum([model.size for model in models])
    totals = vectors.total(
        space.column,
        compute_counts_and_sums,
        (end_offsets[-1], 1 + models[0].dimensions),
    )
    return [
        model.update(block[:, 0], block[:, 1:] * space.scale, rule)
        for model, rule, block in zip(models, rules, np.split(totals, end_offsets[:-1]))
    ]


def train(
    rows: DataFrame,
    space: Space,
    model: ClusterModel,
    passes: int,
    rule: UpdateRule = UpdateRule(),
) -> ClusterModel:
    """Train a model for ``passes`` full passes over a materialised DataFrame."""
    with cache_vectors(rows.select(space.column), rows.count()) as vectors:
        for _ in range(passes):
            model = update_models(vectors, space, [model], [rule])[0].after
    return model


def find_nearest_cluster_by_key(
    key: Column,
    vector: Column,
    models: Mapping[int, tuple[Space, ClusterModel]],
    tolerance: float,
) -> Column:
    """Return a struct of the nearest ``cluster_id`` and its exact ``sq_dist``, using the model for each row's key."""

    def predict_batch(keys: pa.Array, vectors: pa.Array) -> pa.Array:
        keys = keys.to_numpy()
        cluster_ids = np.empty(len(keys), np.int64)
        distances = np.empty(len(keys))
        for model_key in np.unique(keys):
            space, model = models[model_key]
            indices = np.flatnonzero(keys == model_key)
            labels, distances[indices] = nearest(
                space.rows(vectors.take(indices)), model.centers, tolerance
            )
            cluster_ids[indices] = model.ids[labels]
        return pa.StructArray.from_arrays(
            [cluster_ids, distances], ["cluster_id", "sq_dist"]
        )

    # Marked nondeterministic so the optimiser does not re-evaluate the UDF for a filter on its result.
    return arrow_udf(
        predict_batch, "cluster_id bigint, sq_dist double"
    ).asNondeterministic()(key, vector)


def with_assignment(rows: DataFrame, assignment: Column) -> DataFrame:
    """Flatten the ``find_nearest_cluster_by_key`` struct, rounding the distance to six decimals so ties compare equal."""
    columns = {
        "cluster_id": col("_found.cluster_id"),
        "sq_dist": F.round("_found.sq_dist", DISTANCE_DECIMALS),
    }
    return rows.withColumn("_found", assignment).withColumns(columns).drop("_found")


def assign_clusters(
    rows: DataFrame, space: Space, model: ClusterModel, rule: UpdateRule = UpdateRule()
) -> DataFrame:
    """Add the nearest ``cluster_id`` and the ``sq_dist`` to it. Also supports streaming DataFrames."""
    return with_assignment(
        rows,
        find_nearest_cluster_by_key(
            lit(0), col(space.column), {0: (space, model)}, rule.tie_tolerance
        ),
    )


def representatives(
    members: DataFrame, keys: Sequence[str], id_column: str, *extra_cols: str
) -> DataFrame:
    """Return each group's ``members`` count and the member with the smallest distance, breaking ties by lowest id."""
    closest = min_by(
        struct(id_column, *extra_cols, "sq_dist"), struct("sq_dist", id_column)
    )
    groups = members.groupBy(*keys).agg(
        F.count("*").alias("members"), closest.alias("best")
    )
    return groups.select(*keys, "members", "best.*")


def flag_representatives(
    members: DataFrame, representatives_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Add ``is_representative``, true for members that match ``representatives_df`` on ``join_keys``."""
    joined = members.join(
        representatives_df.select(*join_keys, lit(True).alias("_chosen")),
        list(join_keys),
        "left",
    )
    return joined.select(
        *members.columns, col("_chosen").isNotNull().alias("is_representative")
    )
