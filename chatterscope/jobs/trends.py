"""The store of trending clusters, and the batch job that backfills it from stored messages."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import inline, unix_seconds

from chatterscope import files
from chatterscope.functions.windows import SlidingWindows
from chatterscope.models import ClusterModel, IdfModel, UpdateRule
from chatterscope.operators import topics
from chatterscope.operators.deliveries import get_first_deliveries
from chatterscope.operators.stretches import prepare_windowed_posts
from chatterscope.operators.tracking import (
    MODEL_VERSION_SCHEMA,
    TrainedChunk,
    train_online_models,
)
from chatterscope.sources.lexicons import Lexicon
from chatterscope.sources.messages import decode_posts
from chatterscope.sources.model_files import (
    clusters_from_table,
    load_clusters,
    save_clusters,
)
from chatterscope.sources.result_tables import ShardedTable, WindowTable
from chatterscope.workspace import cached, temporary_folder, write_table


@dataclass(frozen=True)
class TrendSettings:
    """Trend clustering settings, shared by the streaming job and backfills.

    If ``idf`` is set, its weights are used instead of being fitted per window. If ``publish_grace`` is set, windows
    use publish time instead of arrival time, deduplicate messages, and wait that many seconds for late posts.
    """

    lexicon: Lexicon
    start: ClusterModel
    windows: SlidingWindows = SlidingWindows()
    rule: UpdateRule = UpdateRule()
    idf: IdfModel | None = None
    publish_grace: int | None = None

    def __post_init__(self) -> None:
        if self.idf is not None:
            self.idf.require_buckets(self.start.dimensions)

    @property
    def by_publish_time(self) -> bool:
        return self.publish_grace is not None

    def span(self) -> dict[str, Column]:
        """Return column expressions for the range of windows that a post belongs to."""
        if self.by_publish_time:
            return self.windows.open_span(
                "published_at", "received_at", self.publish_grace
            )
        return self.windows.span("received_at")

    def windowed(self, posts: DataFrame) -> DataFrame:
        """Filter posts, hash their terms and assign them to windows."""
        return prepare_windowed_posts(
            posts, self.span(), self.lexicon, self.start.dimensions
        )


class TrendStore:
    """A folder that stores a snapshot and a model version per window, and optionally all cluster assignments.

    Set ``anonymous`` for posts that have no ids of their own; see ``topics.snapshots``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        per_window: int = 5,
        keep_members: bool = False,
        anonymous: bool = False,
    ):
        snapshot_schema = (
            f"matching_posts bigint, clusters {topics.representatives_type(anonymous)}"
        )
        assignment_schema = (
            "window_end timestamp, post_id bigint, cluster_id bigint, sq_dist double"
        )
        self.snapshots = WindowTable(spark, f"{folder}/snapshots", snapshot_schema)
        self.models = WindowTable(spark, f"{folder}/models", MODEL_VERSION_SCHEMA)
        self.members = ShardedTable(
            spark, f"{folder}/members", assignment_schema, unix_seconds("window_end")
        )
        self._anonymous = anonymous
        self._spark = spark
        self._start_path = f"{folder}/start_model"
        self._per_window = per_window
        self._keep_members = keep_members

    def write(self, chunk: TrainedChunk) -> None:
        """Write the results of a chunk, overwriting any existing data for its windows."""
        self.models.replace(chunk.versions(), chunk.fits)
        members = chunk.members().select(
            "window_end", "post_id", "cluster_id", "sq_dist", "text"
        )
        with cached(members) if self._keep_members else nullcontext():
            if self._keep_members:
                self.members.replace(members.drop("text"), regroup=True)
            snapshots_df = topics.snapshots(
                members, chunk.size_table(), self._per_window, self._anonymous
            )
            self.snapshots.replace(snapshots_df, chunk.sizes)

    def pin_start_model(self, model: ClusterModel) -> ClusterModel:
        """Save and return the initial model on the first run. Later runs ignore ``model`` and load the saved one."""
        if files.is_complete(self._spark, self._start_path):
            return load_clusters(self._spark, self._start_path)
        save_clusters(self._spark, model, self._start_path)
        return model

    def model_before(self, window_end: int) -> ClusterModel | None:
        """Return the latest model strictly before ``window_end``, so a replayed window is not trained on twice."""
        previous_version = self.models.read_last(before=window_end)
        return (
            clusters_from_table(previous_version)
            if previous_version.inputFiles()
            else None
        )

    def representatives(self) -> DataFrame:
        """Return the stored snapshots, exploded to one row per window and representative."""
        return self.snapshots.read().select("window_end", inline("clusters"))


def track_messages(
    messages: DataFrame, settings: TrendSettings, *extra_rules: UpdateRule
) -> Iterator[TrainedChunk]:
    """Train across all windows of stored messages. Each extra rule trains an additional model in the same passes."""
    posts = decode_posts(messages.drop("account"))
    if settings.by_publish_time:
        posts = get_first_deliveries(posts)
    with temporary_folder(messages.sparkSession, "posts") as folder:
        staged = write_table(settings.windowed(posts), folder, "hour")
        yield from train_online_models(
            staged,
            settings.start,
            settings.windows,
            [settings.rule, *extra_rules],
            settings.idf,
        )


def backfill(messages: DataFrame, store: TrendStore, settings: TrendSettings) -> None:
    """Write the results the streaming job would have produced for these messages. Reruns overwrite the same windows."""
    for chunk in track_messages(messages, settings):
        store.write(chunk)
