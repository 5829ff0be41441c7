"""Train online k-means models over sliding windows. Shared by the streaming and batch jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, unix_seconds

from chatterscope.functions.vectors import TermSpace
from chatterscope.functions.windows import SlidingWindows
from chatterscope.models import (
    MAX_COORDINATES,
    ClusterModel,
    IdfModel,
    Update,
    UpdateRule,
)
from chatterscope.operators import kmeans
from chatterscope.operators.stretches import (
    MAX_STRETCH_WINDOWS,
    WindowChunk,
    iter_window_chunks,
)
from chatterscope.sources import schemas

MODEL_VERSION_SCHEMA = f"{schemas.CENTERS}, sq_shift double, split_from bigint"


@dataclass(frozen=True)
class WindowFit:
    """The IDF weights and per-model updates for one window."""

    space: TermSpace
    updates: Sequence[Update]


@dataclass(frozen=True)
class TrainedChunk(WindowChunk):
    """A chunk of windows after training, with one fit per non-empty window and one model per update rule."""

    rules: Sequence[UpdateRule]
    fits: Mapping[int, WindowFit]

    def nearest(self, model_index: int = 0, updated: bool = True) -> Column:
        """Find each row's nearest centroid from ``window_end`` and ``buckets``, after or before the window's update."""
        models = {
            window_end: (
                fit.space,
                (
                    fit.updates[model_index].after
                    if updated
                    else fit.updates[model_index].before
                ),
            )
            for window_end, fit in self.fits.items()
        }
        tolerance = self.rules[model_index].tie_tolerance
        return kmeans.find_nearest_cluster_by_key(
            unix_seconds("window_end"), col("buckets"), models, tolerance
        )

    def members(self, **extra_columns: Column) -> DataFrame:
        """Return one row per post and window, with ``cluster_id``, ``sq_dist`` and any extra post-level columns."""
        return kmeans.with_assignment(
            self.windows.expand(self.posts.withColumns(extra_columns)), self.nearest()
        )

    def versions(self) -> DataFrame:
        """Return each cluster's state after each window, with its squared centroid shift and split parent, if any."""
        rows = []
        for window_end, fit in self.fits.items():
            update = fit.updates[0]
            model = update.after
            sq_shifts = ((model.centers - update.before.centers) ** 2).sum(axis=1)
            for cluster_id, *state in zip(
                model.ids, model.weights, model.centers, sq_shifts
            ):
                rows.append(
                    (window_end, cluster_id, *state, update.split_from.get(cluster_id))
                )
        return self.per_window_table(rows, MODEL_VERSION_SCHEMA)


def train_online_models(
    posts: DataFrame,
    start: ClusterModel,
    windows: SlidingWindows = SlidingWindows(),
    rules: Sequence[UpdateRule] = (UpdateRule(),),
    idf: IdfModel | None = None,
) -> Iterator[TrainedChunk]:
    """Train one model per rule, each initialized from ``start``, on materialized ``prepare_windowed_posts`` output.

    If ``idf`` is omitted, the IDF weights are refitted for each window.
    """
    models = [start] * len(rules)
    max_windows_in_memory = max(1, MAX_COORDINATES // (start.centers.size * len(rules)))
    for chunk in iter_window_chunks(
        posts, windows, min(MAX_STRETCH_WINDOWS, max_windows_in_memory)
    ):
        weights = (
            dict.fromkeys(chunk.busy_ends, idf.weights)
            if idf
            else chunk.idf_weights(start.dimensions)
        )
        fits = {}
        for window_end, vectors in chunk.each_window():
            space = TermSpace(weights[window_end])
            fits[window_end] = WindowFit(
                space, kmeans.update_models(vectors, space, models, rules)
            )
            models = [update.after for update in fits[window_end].updates]
        yield TrainedChunk(windows, chunk.posts, chunk.sizes, rules, fits)
