"""Base classes for streaming jobs, providing a stable job directory and common run modes."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from chatterscope.session import overriding


class StreamJob(ABC):
    """A streaming query that checkpoints under ``job_dir`` and resumes from there on restart."""

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = job_dir

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return the stream writer, fully configured except for its trigger and checkpoint location."""

    def query_settings(self) -> dict[str, str]:
        """Return Spark config overrides for this query only. A query copies the session config when it starts."""
        return {}

    def follow(
        self, stream: DataFrame, every_seconds: int = 20, minutes: float = 0
    ) -> None:
        """Run with a trigger interval of ``every_seconds`` for the given ``minutes``, or indefinitely if 0."""
        if minutes < 0:
            raise ValueError("the running time must not be negative")
        self._run(
            self.writer(stream).trigger(processingTime=f"{every_seconds} seconds"),
            minutes * 60 or None,
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all currently available input, then stop."""
        self._run(self.writer(stream).trigger(availableNow=True), None)

    def drain(self, stream: DataFrame) -> None:
        """Run ``catch_up`` on a feed that has ended, flushing any buffered results."""
        self.catch_up(stream)

    def _run(self, writer: DataStreamWriter, timeout_seconds: float | None) -> None:
        with overriding(self.spark, self.query_settings()):
            query = writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()
        try:
            query.awaitTermination(timeout_seconds)
        finally:
            query.stop()


class AppendJob(StreamJob):
    """A stateless job that appends to a Parquet table. Spark's file sink writes every row exactly once."""

    schema: str
    partition_by: tuple[str, ...] = ()

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Return the rows to append. Accepts batch or streaming input."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = (
            self.transform(stream)
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/table")
        )
        return writer.partitionBy(*self.partition_by)

    def table(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/table")
