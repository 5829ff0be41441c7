"""Merge-on-read Parquet tables with one row per key.

Each load is written as a separate segment, so the cost of a merge depends on the load's size, not on its keys. Reads
merge the segments. Once several segments of similar size accumulate they are compacted, which keeps the segment count
logarithmic. Nothing is overwritten: a segment is committed when a new manifest references it, so each load is atomic
even if the job crashes. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from chatterscope import files

_COMPACTION_FAN_IN = 4


@dataclass(frozen=True)
class _Manifest:
    """Table metadata: each segment's size in bytes, oldest first, and the id of the last committed micro-batch."""

    version: int = 0
    batch_id: int = -1
    segments: dict[str, int] = field(default_factory=dict)


class MergeTable:
    """A merge-on-read table at ``path``. ``reduce`` must return one row per key and support partial aggregation."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        reduce: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._reduce = reduce
        self._own = files.TempPathManager(spark)

    def read(self) -> DataFrame:
        """Return the current merged rows, or an empty DataFrame if the table has never been written."""
        segments = self._manifest().segments
        return (
            self._reduce(self._scan(segments))
            if len(segments) > 1
            else self._scan(segments)
        )

    def read_segments(self) -> DataFrame:
        """Return the unmerged rows of all segments, which may contain duplicate keys."""
        return self._scan(self._manifest().segments)

    def merge(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Merge rows into the table, skipping already committed micro-batches for exactly-once semantics."""
        current = self._manifest()
        if batch_id is not None and batch_id <= current.batch_id:
            return
        segments = current.segments | self._store(df)
        names = list(segments)
        sizes = list(segments.values())
        candidates = next(
            (names[i:] for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            [],
        )
        to_compact = candidates if len(candidates) >= _COMPACTION_FAN_IN else []
        if to_compact:
            segments = {
                name: segments[name] for name in names[: -len(to_compact)]
            } | self._compact(to_compact)

        updated = _Manifest(
            current.version + 1,
            current.batch_id if batch_id is None else batch_id,
            segments,
        )
        files.write_new_text(
            self._spark,
            self._own.claim(self._manifest_path(updated.version)),
            json.dumps(asdict(updated)),
        )
        self._own.discard(self._manifest_path(current.version))
        for name in to_compact:
            self._own.discard(f"{self._path}/{name}")

    def _scan(self, segment_names: Iterable[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *(f"{self._path}/{name}" for name in segment_names)
        )

    def _store(self, df: DataFrame) -> dict[str, int]:
        return self._write(self._reduce(df))

    def _compact(self, segment_names: list[str]) -> dict[str, int]:
        return self._write(self._reduce(self._scan(segment_names)))

    def _write(self, df: DataFrame, prefix: str = "segment") -> dict[str, int]:
        name = f"{prefix}-{uuid.uuid4().hex}"
        df.write.parquet(self._own.claim(f"{self._path}/{name}"))
        return {name: files.size_in_bytes(self._spark, f"{self._path}/{name}")}

    def _manifest_path(self, version: int) -> str:
        return f"{self._path}/manifest={version}"

    def _manifest(self) -> _Manifest:
        versions = files.list_partition_values(self._spark, self._path, "manifest")
        if not versions:
            return _Manifest()
        return _Manifest(
            **json.loads(
                files.read_text(self._spark, self._manifest_path(versions[-1]))
            )
        )
