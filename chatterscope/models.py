"""IDF and k-means models. Their size depends on the cluster and bucket counts, not on the data volume."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DECAY_UNITS = ("points", "batches")

# A cluster is considered dying when its weight is below this fraction of the largest cluster weight.
DYING_CLUSTER_RATIO = 1e-8

# Models are shipped to every task, so their size is validated on creation and load.
MAX_CLUSTERS = 1_000
MAX_COORDINATES = 4_000_000


def check_model_size(clusters: int, dimensions: int) -> None:
    if not (
        0 < clusters <= MAX_CLUSTERS and 0 < clusters * dimensions <= MAX_COORDINATES
    ):
        raise ValueError(
            f"a model needs 1 to {MAX_CLUSTERS} clusters and 1 to {MAX_COORDINATES} coordinates in all"
        )


@dataclass(frozen=True, eq=False)
class IdfModel:
    """Total document count ``n`` and document frequency ``df`` per hash bucket, computed from the named ``loads``."""

    n: int
    df: np.ndarray
    loads: tuple[str, ...] = ()

    @property
    def buckets(self) -> int:
        return len(self.df)

    @property
    def weights(self) -> np.ndarray:
        return np.log((self.n + 1) / (self.df + 1))

    def require_buckets(self, buckets: int) -> None:
        if buckets != self.buckets:
            raise ValueError(
                f"the IDF model has {self.buckets} buckets, but {buckets} are needed"
            )

    def plus(self, other: IdfModel, load: str) -> IdfModel:
        """Merge two models. The result is equivalent to a single fit over both sets of documents."""
        other.require_buckets(self.buckets)
        return IdfModel(self.n + other.n, self.df + other.df, (*self.loads, load))


@dataclass(frozen=True)
class UpdateRule:
    """Decay, cluster splitting and tie-breaking settings for online k-means.

    An update multiplies the old weights by ``decay`` once per point, or once per batch. A split places two centres
    ``split_offset`` to either side of the highest-weight one. Distances within ``tie_tolerance`` of the minimum are
    ties, which go to the lowest cluster id.
    """

    decay: float = 0.5
    decay_unit: str = "points"
    split_offset: float = 1e-3
    tie_tolerance: float = 1e-9

    def __post_init__(self) -> None:
        if not 0 <= self.decay <= 1:
            raise ValueError("decay must lie between 0 and 1")
        if self.decay_unit not in DECAY_UNITS:
            raise ValueError(f"decay unit must be one of {DECAY_UNITS}")

    def retention(self, n_points: int) -> float:
        return self.decay**n_points if self.decay_unit == "points" else self.decay


# Matches MLlib's StreamingKMeans. Its split centres are so close that floating-point error may decide the assignment.
MLLIB_RULE = UpdateRule(split_offset=1e-14, tie_tolerance=0.0)


@dataclass(frozen=True, eq=False)
class ClusterModel:
    """Cluster ids in ascending order, with a weight and a row of ``centers`` for each."""

    ids: np.ndarray
    weights: np.ndarray
    centers: np.ndarray

    @property
    def size(self) -> int:
        return len(self.ids)

    @property
    def dimensions(self) -> int:
        return self.centers.shape[1]

    def cut(self, clusters: int, dimensions: int) -> ClusterModel:
        """Truncate the model to its first ``clusters`` clusters and first ``dimensions`` dimensions."""
        if not (0 < clusters <= self.size and 0 < dimensions <= self.dimensions):
            raise ValueError(
                f"cannot cut {clusters} x {dimensions} from a model of {self.size} x {self.dimensions}"
            )
        return ClusterModel(
            self.ids[:clusters],
            self.weights[:clusters],
            self.centers[:clusters, :dimensions],
        )

    def update(self, counts: np.ndarray, sums: np.ndarray, rule: UpdateRule) -> Update:
        """Apply one batch update, given the count and sum of the vectors assigned to each centre."""
        n_points = int(counts.sum())
        if n_points == 0:
            return Update(self, self, {})
        weights = self.weights * rule.retention(n_points) + counts
        learning_rate = np.divide(
            counts, weights, out=np.zeros(self.size), where=counts > 0
        )[:, None]
        centers = (1 - learning_rate) * self.centers + learning_rate * (
            sums / np.maximum(counts, 1)[:, None]
        )

        split_from = {}
        largest = weights.argmax()
        smallest = weights.argmin()
        if weights[smallest] < DYING_CLUSTER_RATIO * weights[largest]:
            offset = rule.split_offset * np.maximum(np.abs(centers[largest]), 1)
            centers[[largest, smallest]] = (
                centers[largest] + offset,
                centers[largest] - offset,
            )
            weights[[largest, smallest]] = (weights[largest] + weights[smallest]) / 2
            split_from[int(self.ids[smallest])] = int(self.ids[largest])
        return Update(self, ClusterModel(self.ids, weights, centers), split_from)


@dataclass(frozen=True)
class Update:
    """The result of one k-means step. ``split_from`` maps a reseeded cluster to the cluster it was split from."""

    before: ClusterModel
    after: ClusterModel
    split_from: dict[int, int]


@dataclass(frozen=True)
class TopicModel:
    """A cluster model and the IDF model it was trained with."""

    idf: IdfModel
    clusters: ClusterModel

    def __post_init__(self) -> None:
        self.idf.require_buckets(self.clusters.dimensions)
