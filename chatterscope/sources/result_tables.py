"""Parquet tables for window and micro-batch results. Writes are idempotent: a rewrite replaces the earlier result.

A table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import nullcontext
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from chatterscope import files
from chatterscope.functions.windows import HOUR
from chatterscope.workspace import cached

_WINDOW_END_EXPR = "unix_seconds(window_end)"


def _window_end_in(window_ends: Iterable[int]) -> Column:
    return expr(f"{_WINDOW_END_EXPR} IN ({', '.join(map(str, window_ends)) or 'NULL'})")


class WindowTable:
    """A table with a few rows per ``window_end``, stored as one file per hourly partition. Window ends are epoch seconds.

    Each update writes a new partition version that is visible only once the write completes, so a crash loses no data.
    """

    def __init__(self, spark: SparkSession, path: str, columns: str):
        self._spark = spark
        self._path = path
        self._schema = f"window_end timestamp, {columns}"
        self._own = files.TempPathManager(spark)

    def read(self, window_ends: Iterable[int] | None = None) -> DataFrame:
        """Read the given windows, or all by default. Return an empty DataFrame if the table has never been written."""
        if window_ends is None:
            return self._scan(self._hours())
        return self._scan({end // HOUR for end in window_ends}).where(
            _window_end_in(window_ends)
        )

    def read_last(self, count: int = 1, before: int | None = None) -> DataFrame:
        """Read the latest ``count`` windows, optionally considering only those that end earlier than ``before``."""
        window_ends: list[int] = []
        for hour in self._hours_back(before):
            if self._versions(hour):
                stored_ends = (
                    self._scan([hour]).selectExpr(_WINDOW_END_EXPR).distinct().collect()
                )
                window_ends += sorted(
                    (end for (end,) in stored_ends if before is None or end < before),
                    reverse=True,
                )
            if len(window_ends) >= count:
                break
        return self.read(window_ends[:count])

    def replace(self, df: DataFrame, window_ends: Iterable[int] | None = None) -> None:
        """Overwrite whole windows with the rows in ``df``. Passing ``window_ends`` avoids a scan to find them."""
        if window_ends is None:
            with cached(df):
                self._replace_hours(
                    df,
                    [
                        end
                        for (end,) in df.selectExpr(_WINDOW_END_EXPR)
                        .distinct()
                        .collect()
                    ],
                )
        else:
            with (
                cached(df)
                if len({end // HOUR for end in window_ends}) > 1
                else nullcontext()
            ):
                self._replace_hours(df, window_ends)

    def _replace_hours(self, df: DataFrame, window_ends: Iterable[int]) -> None:
        for hour, ends_in_hour in groupby(
            sorted(window_ends), key=lambda end: end // HOUR
        ):
            is_replaced = _window_end_in(ends_in_hour)
            versions = self._versions(hour)
            partition_df = (
                self._scan([hour])
                .where(~is_replaced)
                .unionByName(df.where(is_replaced))
            )
            partition_df.repartition(1).write.parquet(
                self._own.claim(self._folder(hour, max(versions, default=0) + 1))
            )
            # Retain the previous version for in-flight readers.
            for version in versions[:-1]:
                self._own.discard(self._folder(hour, version))

    def _folder(self, hour: int, version: int) -> str:
        return f"{self._path}/hour={hour}/version={version}"

    def _hours(self) -> list[int]:
        return files.list_partition_values(self._spark, self._path, "hour")

    def _hours_back(self, before: int | None) -> Iterator[int]:
        """Yield hours, latest first. Partitions are listed only if the two hours up to ``before`` are not enough."""
        recent_hours = [] if before is None else [before // HOUR, before // HOUR - 1]
        yield from recent_hours
        yield from (
            hour
            for hour in reversed(self._hours())
            if not recent_hours or hour < recent_hours[-1]
        )

    def _versions(self, hour: int) -> list[int]:
        return files.list_partition_values(
            self._spark, f"{self._path}/hour={hour}", "version"
        )

    def _current(self, hour: int) -> str | None:
        version_paths = (
            self._folder(hour, version) for version in reversed(self._versions(hour))
        )
        return next(
            (path for path in version_paths if files.is_complete(self._spark, path)),
            None,
        )

    def _scan(self, hours: Iterable[int]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *filter(None, map(self._current, hours))
        )


@dataclass(frozen=True, eq=False)
class ShardedTable:
    """A table with one ``shard`` partition per window or micro-batch, each holding any number of rows.

    A partition is overwritten only when its job reprocesses uncommitted work.
    """

    spark: SparkSession
    path: str
    schema: str
    shard: Column

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if the table has never been written."""
        paths = [self.path] if files.exists(self.spark, self.path) else []
        return self.spark.read.schema(self.schema).parquet(*paths).drop("shard")

    def replace(self, df: DataFrame, regroup: bool = False) -> None:
        """Replace the shards present in ``df`` using dynamic partition overwrite.

        Set ``regroup`` if every task holds rows from many shards. It adds a shuffle but avoids writing many small files.
        """
        sharded_df = df.withColumn("shard", self.shard)
        writer = (
            sharded_df.hint("rebalance", "shard") if regroup else sharded_df
        ).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite", partitionBy="shard"
        )


def batch_table(spark: SparkSession, path: str, columns: str) -> ShardedTable:
    """Return a table with one shard per ``batch_id``."""
    return ShardedTable(spark, path, f"{columns}, batch_id bigint", col("batch_id"))


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", lit(batch_id).cast("bigint"))
