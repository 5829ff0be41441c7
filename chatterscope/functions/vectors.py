"""Vector arithmetic on one Arrow batch, for use inside Spark tasks.

A *space* defines how a column encodes vectors. A row's vector is its raw values times the space's ``scale``. For terms
the raw values are integer counts, so their sums are exact and a model does not depend on how rows were partitioned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Above this squared norm, the expanded distance formula loses the precision needed for tie-breaking.
_LARGE_NORM_THRESHOLD = 1e4


class TermRows:
    """Sparse TF-IDF vectors in coordinate (COO) format, with one entry per row and non-empty bucket."""

    def __init__(self, buckets: pa.ListArray, idf: np.ndarray):
        self.count, self.width = len(buckets), len(idf)
        row_indices = np.repeat(
            np.arange(self.count), buckets.value_lengths().to_numpy()
        )
        flat_indices, self.tf = np.unique(
            row_indices * self.width + buckets.flatten().to_numpy(), return_counts=True
        )
        self.row, self.bucket = np.divmod(flat_indices, self.width)
        self.value = self.tf * idf[self.bucket]
        self.sq_norms = np.bincount(self.row, self.value**2, self.count)

    def dense(self, row: int) -> np.ndarray:
        row_slice = slice(*np.searchsorted(self.row, [row, row + 1]))
        return np.bincount(self.bucket[row_slice], self.value[row_slice], self.width)

    def dots(self, centers: np.ndarray) -> np.ndarray:
        products = [
            np.bincount(self.row, self.value * center[self.bucket], self.count)
            for center in centers
        ]
        return np.reshape(products, (len(centers), self.count)).T

    def sq_distances(self, centers: np.ndarray) -> np.ndarray:
        distances = self.sq_norms[:, None] + (
            (centers**2).sum(axis=1) - 2 * self.dots(centers)
        )
        for row in np.flatnonzero(self.sq_norms > _LARGE_NORM_THRESHOLD):
            distances[row] = ((centers - self.dense(row)) ** 2).sum(axis=1)
        return np.maximum(distances, 0)

    def raw_totals(
        self, labels: np.ndarray, num_groups: int, row_weights: np.ndarray | None = None
    ) -> np.ndarray:
        weighted_tf = (
            self.tf if row_weights is None else self.tf * row_weights[self.row]
        )
        flat_indices = labels[self.row] * self.width + self.bucket
        return np.bincount(flat_indices, weighted_tf, num_groups * self.width).reshape(
            num_groups, self.width
        )


class DenseRows:
    """Dense vectors of equal length, with no nulls."""

    def __init__(self, features: pa.ListArray):
        self.matrix = (
            features.flatten().to_numpy().astype(float).reshape(len(features), -1)
        )

    def sq_distances(self, centers: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [((self.matrix - center) ** 2).sum(axis=1) for center in centers]
        )

    def raw_totals(self, labels: np.ndarray, num_groups: int) -> np.ndarray:
        return np.array(
            [self.matrix[labels == group].sum(axis=0) for group in range(num_groups)]
        )


class TermSpace:
    """Vector space over the ``buckets`` column, which holds each term's hash bucket. Counts are weighted by ``idf``."""

    column = "buckets"

    def __init__(self, idf: np.ndarray):
        self.scale = idf

    def rows(self, vectors: pa.ListArray) -> TermRows:
        return TermRows(vectors, self.scale)


class DenseSpace:
    """Vector space over the ``features`` column, which holds precomputed dense vectors."""

    column = "features"
    scale = 1.0

    def rows(self, vectors: pa.ListArray) -> DenseRows:
        return DenseRows(vectors)


Space = TermSpace | DenseSpace


def nearest(
    rows: TermRows | DenseRows, centers: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's nearest centre and squared distance. Ties within ``tolerance`` go to the lowest index."""
    distances = rows.sq_distances(centers)
    labels = (distances <= distances.min(axis=1, keepdims=True) + tolerance).argmax(
        axis=1
    )
    return labels, distances[np.arange(len(labels)), labels]
