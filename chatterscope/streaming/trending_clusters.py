"""The main job: cluster the feed's security posts over sliding windows with one incrementally updated model."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import greatest, unix_seconds

from chatterscope.jobs.trends import TrendSettings, TrendStore
from chatterscope.operators.topics import format_report
from chatterscope.operators.tracking import TrainedChunk, train_online_models
from chatterscope.sources.messages import decode_posts
from chatterscope.streaming.closed_windows import ClosedWindowJob
from chatterscope.streaming.ledger import DeliveryLedger

log = logging.getLogger(__name__)

# Callback that receives a window's end time and representative posts: rows of cluster_id, post_id, text and sq_dist.
WindowHandler = Callable[[datetime, list[Row]], None]


class TrendingClusters(ClosedWindowJob):
    """Writes a snapshot and a model per window, logs a report and calls ``handler``.

    Each window is stored exactly once. The handler receives windows in chronological order after they are stored, and
    may receive some again after a crash.
    """

    partition_by = ("hour",)

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        settings: TrendSettings,
        handler: WindowHandler | None = None,
        store: TrendStore | None = None,
        wait_seconds: int | None = None,
    ):
        super().__init__(spark, job_dir, settings.windows, wait_seconds)
        self.wait_seconds += settings.publish_grace or 0
        self.store = store or TrendStore(spark, job_dir)
        self.time_column = "published_at" if settings.by_publish_time else "received_at"
        self._settings = replace(
            settings, start=self.store.pin_start_model(settings.start)
        )
        self._handler = handler
        self._ledger = DeliveryLedger(spark, f"{job_dir}/delivered")

    def first_joinable(self) -> Column:
        return greatest(super().first_joinable(), self._settings.span()["first_end"])

    def prepare(self, messages: DataFrame, batch_id: int) -> DataFrame:
        posts = decode_posts(messages.drop("account"))
        if self._settings.by_publish_time:
            posts = self._ledger.admit(posts, batch_id)
        return self._settings.windowed(posts)

    def emit(self, df: DataFrame, first_end: int) -> None:
        model = self.store.model_before(first_end) or self._settings.start
        for chunk in train_online_models(
            df, model, self.windows, [self._settings.rule], self._settings.idf
        ):
            if chunk.sizes:
                self.store.write(chunk)
                self._announce(chunk)

    def _announce(self, chunk: TrainedChunk) -> None:
        snapshots = self.store.snapshots.read(list(chunk.sizes))
        reports = snapshots.select(
            unix_seconds("window_end"), "clusters", format_report(self.windows.length)
        )
        for window_end, clusters, report in sorted(reports.collect()):
            log.info("\n%s", report)
            if self._handler:
                self._handler(
                    datetime.fromtimestamp(window_end, timezone.utc), clusters
                )
