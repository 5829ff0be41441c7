"""Base class for streaming jobs that process complete sliding windows in chronological order.

A Spark watermark would silently drop late rows, jump ahead on a single bad timestamp, and never emit the final windows
of a finite feed. Instead, each micro-batch is prepared once and buffered as Parquet. Once the feed's arrival time
passes a window's end, that window's buffered rows are emitted as a batch DataFrame.
"""

from __future__ import annotations

import json
import logging
import time
import uuid
from abc import abstractmethod
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    least,
    lit,
    percentile_approx,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter

from chatterscope import files
from chatterscope.functions.windows import SlidingWindows, clip_spans
from chatterscope.sources import schemas
from chatterscope.sources.result_tables import batch_table, with_batch_id
from chatterscope.streaming.job import StreamJob

log = logging.getLogger(__name__)

_MIN_EPOCH_SECONDS = -(2**53)

# Quantile of a micro-batch's arrival times used to advance the clock. Later timestamps are ignored.
_CLOCK_QUANTILE = 0.9


@dataclass(frozen=True)
class Progress:
    """A job's persisted progress, with times in epoch seconds.

    ``batch_id`` is the last ingested micro-batch and ``median`` its median arrival time. ``clock`` is the arrival time
    the feed has reached, and ``next_end`` the end of the earliest open window. ``parked`` maps each buffered
    micro-batch to the end of the last window that may need it.
    """

    length: int
    slide: int
    step: int = 0
    batch_id: int = -1
    median: int = _MIN_EPOCH_SECONDS
    clock: int = _MIN_EPOCH_SECONDS
    next_end: int = _MIN_EPOCH_SECONDS
    parked: dict[str, int] = field(default_factory=dict)
    schema: str = ""


class ClosedWindowJob(StreamJob):
    """Calls ``emit`` with the rows of closed windows. A window closes ``wait_seconds`` of arrival time after its end.

    The wait defaults to one slide interval. A post that arrives after one of its windows has closed is still included
    in those that remain open, and is written to ``late_posts`` with a ``missed_windows`` count.

    Progress is saved after ``emit``, so windows are emitted at least once across crashes; ``emit`` must be idempotent.
    """

    # The timestamp column used for windowing, and the partition columns of the buffered rows.
    time_column = "received_at"
    partition_by: tuple[str, ...] = ()

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        windows: SlidingWindows = SlidingWindows(),
        wait_seconds: int | None = None,
    ):
        super().__init__(spark, job_dir)
        self.windows = windows
        self.wait_seconds = windows.slide if wait_seconds is None else wait_seconds
        self.late_posts = batch_table(
            spark, f"{job_dir}/late_posts", f"{schemas.MESSAGES}, missed_windows int"
        )
        self._own = files.TempPathManager(spark)
        self._draining = False
        self._progress = self._load_progress()

    @abstractmethod
    def prepare(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows to buffer for a micro-batch, each with its window span."""

    @abstractmethod
    def emit(self, df: DataFrame, first_end: int) -> None:
        """Write the windows covered by the spans in ``df``. All windows before ``first_end`` are already written."""

    def first_joinable(self) -> Column:
        """Return the end of the earliest window that can still accept a message from the current micro-batch."""
        return lit(self._progress.next_end)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._on_batch)

    def drain(self, stream: DataFrame) -> None:
        """Process the remaining input and flush open windows too. They are recomputed if more input arrives."""
        self._draining = True
        try:
            self.catch_up(stream)
        finally:
            self._draining = False
        self._close(self._progress, include_open=True)

    def _on_batch(self, messages: DataFrame, batch_id: int) -> None:
        progress = self._progress
        if batch_id <= progress.batch_id:
            return
        span = self.windows.span(self.time_column)
        lateness = least(
            self.first_joinable() - span["first_end"], lit(self.windows.length)
        )
        is_late = col("payload").isNotNull() & (lateness > 0)
        stats = messages.agg(
            count("received_at").alias("stamped"),
            percentile_approx(
                unix_seconds("received_at"), [0.5, _CLOCK_QUANTILE]
            ).alias("stamps"),
            F.max(span["last_end"]).alias("reach"),
            count_if(is_late).alias("late"),
        ).first()
        if stats.late:
            late_df = messages.where(is_late).withColumn(
                "missed_windows", (lateness / self.windows.slide).cast("int")
            )
            self.late_posts.replace(with_batch_id(late_df, batch_id))
            log.warning(
                "%d posts of batch %d missed a window; see %s",
                stats.late,
                batch_id,
                self.late_posts.path,
            )
        if not stats.stamped or stats.reach is None:
            return
        # Each attempt writes to a unique directory, which is committed only once the saved progress references it.
        batch_dir = f"batch={batch_id}-{uuid.uuid4().hex}"
        prepared_df = self.prepare(messages, batch_id)
        prepared_df.write.partitionBy(*self.partition_by).parquet(
            self._own.claim(self._parked_path(batch_dir))
        )
        progress = replace(
            progress,
            batch_id=batch_id,
            median=stats.stamps[0],
            clock=self._advanced_clock(stats),
            parked={**progress.parked, batch_dir: stats.reach},
            schema=prepared_df.schema.toDDL(),
        )
        if self._draining:
            self._save_progress(progress)
        else:
            self._close(progress, include_open=False)

    def _advanced_clock(self, stats: Row) -> int:
        """Return the clock advanced to the batch's median arrival time, or to its upper quantile if that is plausible.

        The result is capped at wall-clock time. A single-message batch must be confirmed by the previous batch's
        median, so a row with a bad timestamp just stays buffered until its own windows close.
        """
        median, upper_quantile = stats.stamps
        confirmed = max(
            self._progress.clock,
            median if stats.stamped > 1 else min(median, self._progress.median),
        )
        is_plausible = (
            confirmed
            < upper_quantile
            <= confirmed + self.windows.length + self.wait_seconds
        )
        return min(upper_quantile if is_plausible else confirmed, int(time.time()))

    def _close(self, progress: Progress, include_open: bool) -> None:
        if not progress.parked:
            return
        slide = self.windows.slide
        last_closed_end = (progress.clock - self.wait_seconds) // slide * slide
        last_emit_end = (
            max(progress.parked.values()) if include_open else last_closed_end
        )
        if progress.next_end <= last_emit_end:
            reader = self.spark.read.schema(progress.schema).option(
                "basePath", self._parked_path("")
            )
            buffered_df = reader.parquet(*map(self._parked_path, progress.parked))
            self.emit(
                clip_spans(buffered_df, progress.next_end, last_emit_end),
                progress.next_end,
            )

        next_end = max(progress.next_end, last_closed_end + slide)
        retained = {
            batch_dir: last_end
            for batch_dir, last_end in progress.parked.items()
            if last_end >= next_end
        }
        self._save_progress(replace(progress, next_end=next_end, parked=retained))
        for batch_dir in progress.parked.keys() - retained.keys():
            self._own.discard(self._parked_path(batch_dir))

    def _parked_path(self, batch_dir: str) -> str:
        return f"{self.folder}/open_windows/{batch_dir}"

    def _progress_path(self, step: int) -> str:
        return f"{self.folder}/progress/step={step}"

    def _load_progress(self) -> Progress:
        steps = files.list_partition_values(
            self.spark, f"{self.folder}/progress", "step"
        )
        if not steps:
            return Progress(self.windows.length, self.windows.slide)
        progress = Progress(
            **json.loads(files.read_text(self.spark, self._progress_path(steps[-1])))
        )
        if SlidingWindows(progress.length, progress.slide) != self.windows:
            raise ValueError(
                f"{self.folder} holds windows of {progress.length} s every {progress.slide} s"
            )
        return progress

    def _save_progress(self, progress: Progress) -> None:
        saved = replace(progress, step=progress.step + 1)
        files.write_new_text(
            self.spark,
            self._own.claim(self._progress_path(saved.step)),
            json.dumps(asdict(saved)),
        )
        self._progress = saved
        self._own.discard(self._progress_path(progress.step))
