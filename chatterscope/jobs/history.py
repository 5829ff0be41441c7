"""Reports on a streaming job's output, built only from its stored snapshots and timed by their window ends."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, transform

from chatterscope.jobs.trends import TrendStore
from chatterscope.operators import snapshots
from chatterscope.sources.result_tables import WindowTable
from chatterscope.streaming.hashtags import hashtag_snapshots

# Supported reports for each kind of store.
REPORTS = {
    "clusters": ("recent", "gap", "lifetime"),
    "hashtags": ("recent", "gap", "streak"),
}

_COLUMNS = ("item", "first_window_end", "last_window_end", "window_count", "entries")


@dataclass(frozen=True)
class SnapshotHistory:
    """The snapshots that a trending job of the given ``kind`` writes to a folder every ``slide`` seconds."""

    spark: SparkSession
    folder: str
    kind: str
    slide: int = snapshots.SLIDE

    def report(self, name: str, count: int = 5) -> DataFrame:
        """Build a report of ``item``, ``first_window_end``, ``last_window_end``, ``window_count`` and ``entries``.

        ``recent`` lists the entries of the last ``count`` snapshots, and ``gap`` the periods with no snapshots.
        ``streak`` lists each run of consecutive windows containing a hashtag, and ``lifetime`` the windows in which a
        text represented a cluster.
        """
        if name not in REPORTS[self.kind]:
            raise ValueError(
                f"a store of {self.kind} offers these reports: {', '.join(REPORTS[self.kind])}"
            )
        empty_item = lit("")
        null_entries = lit(None).cast("array<string>")
        span_columns = (
            "first_window_end",
            "last_window_end",
            "snapshot_count",
            null_entries,
        )
        if name == "recent":
            one = lit(1).cast("bigint")
            df = (
                self._table()
                .read_last(count)
                .select(empty_item, "window_end", "window_end", one, self._entries())
            )
        elif name == "gap":
            gaps = snapshots.find_gaps(
                self._run().withColumnRenamed("window_end", "stored_at"), self.slide
            )
            df = gaps.select(
                empty_item, "last_before", "first_after", "missed_windows", null_entries
            )
        elif name == "streak":
            df = snapshots.find_streaks(self._run(), self.slide).select(
                "name", *span_columns
            )
        else:
            clusters = transform(
                "clusters", lambda entry: entry.withField("tweet", entry["text"])
            )
            df = snapshots.compute_lifetimes(
                self._run().withColumn("clusters", clusters)
            ).select("tweet", *span_columns)
        return df.toDF(*_COLUMNS)

    def _table(self) -> WindowTable:
        if self.kind == "clusters":
            return TrendStore(self.spark, self.folder).snapshots
        return hashtag_snapshots(self.spark, self.folder)

    def _entries(self) -> Column:
        return col("clusters.text" if self.kind == "clusters" else "hashtags.name")

    def _run(self) -> DataFrame:
        """Read all snapshots with a constant ``run_id``, since a store counts as one run across job restarts."""
        return self._table().read().withColumn("run_id", lit(self.kind))
