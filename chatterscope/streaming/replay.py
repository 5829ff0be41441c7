"""Replay stored messages to a streaming job, in order of arrival."""

from __future__ import annotations

import math
from collections import deque

from pyspark.sql import DataFrame

from chatterscope import files
from chatterscope.operators.deliveries import get_period_index, compute_time_boundaries
from chatterscope.sources.corpus_csv import RECORDS_PER_FILE, stream_csv, write_csv
from chatterscope.sources.messages import stream_messages
from chatterscope.streaming.job import StreamJob
from chatterscope.workspace import MIN_TASK_ROWS, temporary_folder

DEFAULT_SLICES = 2

# A table is split into more slices than requested if the average slice would exceed this row count.
MAX_SLICE_ROWS = 100_000_000


class Replay:
    """Replays a table into a streaming input directory, one time period of its ``order_by`` column at a time.

    The table is partitioned by period in a single write, then each partition is moved into the input directory as a
    unit. Each period is read as one micro-batch, so ordering does not depend on file modification times. Jobs that do
    not need ordered input read their table in place.
    """

    def __init__(
        self,
        df: DataFrame,
        replay_dir: str,
        slices: int = DEFAULT_SLICES,
        order_by: str = "received_at",
        records: str = "messages",
    ):
        self._spark = df.sparkSession
        self._folder = replay_dir
        row_count = df.count()
        slices = max(slices, math.ceil(row_count / MAX_SLICE_ROWS))
        rows_per_core = math.ceil(
            row_count / slices / self._spark.sparkContext.defaultParallelism
        )
        sliced = df.withColumn(
            "period",
            get_period_index(order_by, compute_time_boundaries(df, order_by, slices)),
        )
        sliced.write.option(
            "maxRecordsPerFile", max(rows_per_core, MIN_TASK_ROWS)
        ).parquet(f"{replay_dir}/waiting", partitionBy="period")
        files.make_directory(self._spark, f"{replay_dir}/inbox")
        self._stream = stream_messages(
            self._spark, f"{replay_dir}/inbox/*", records=records
        )
        self._pending = deque(
            files.list_partition_values(self._spark, f"{replay_dir}/waiting", "period")
        )

    def play_next(self, job: StreamJob) -> None:
        """Move the next period into the input directory and run the job from its checkpoint until it catches up."""
        if self._pending:
            period = self._pending.popleft()
            files.move(
                self._spark,
                f"{self._folder}/waiting/period={period}",
                f"{self._folder}/inbox/{period}",
            )
        if self._pending:
            job.catch_up(self._stream)
        else:
            job.drain(self._stream)

    def play_rest(self, job: StreamJob) -> None:
        self.play_next(job)
        while self._pending:
            self.play_next(job)


def replay(messages: DataFrame, job: StreamJob, slices: int = DEFAULT_SLICES) -> None:
    """Replay an entire table of messages through a streaming job."""
    with temporary_folder(job.spark, "replay") as replay_dir:
        Replay(messages, replay_dir, slices).play_rest(job)


def replay_as_csv(df: DataFrame, job: StreamJob, slices: int = DEFAULT_SLICES) -> None:
    """Replay a table through a job as a CSV file stream, in about ``slices`` micro-batches sized to use all cores."""
    rows_per_batch = math.ceil(df.count() / slices)
    files_per_batch = max(
        job.spark.sparkContext.defaultParallelism,
        math.ceil(rows_per_batch / RECORDS_PER_FILE),
    )
    with temporary_folder(job.spark, "inbox") as input_dir:
        write_csv(
            df,
            input_dir,
            records_per_file=max(1, math.ceil(rows_per_batch / files_per_batch)),
        )
        job.drain(stream_csv(job.spark, input_dir, df.schema.toDDL(), files_per_batch))
