"""Streaming hashtag rankings and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chatterscope.functions.windows import SlidingWindows
from chatterscope.operators import hashtags
from chatterscope.sources import schemas
from chatterscope.sources.merge_table import MergeTable
from chatterscope.sources.messages import decode_posts
from chatterscope.sources.result_tables import WindowTable
from chatterscope.streaming.closed_windows import ClosedWindowJob
from chatterscope.streaming.job import StreamJob


def hashtag_snapshots(spark: SparkSession, job_dir: str) -> WindowTable:
    """Return the snapshot table in a ``TrendingHashtags`` job's directory."""
    return WindowTable(
        spark, f"{job_dir}/snapshots", f"hashtags {schemas.HASHTAG_LIST}"
    )


class TrendingHashtags(ClosedWindowJob):
    """Writes one snapshot per sliding window, with the top ``count`` hashtags ranked by frequency."""

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        windows: SlidingWindows = SlidingWindows(),
        wait_seconds: int | None = None,
        count: int = 10,
    ):
        super().__init__(spark, job_dir, windows, wait_seconds)
        self.table = hashtag_snapshots(spark, job_dir)
        self._count = count

    def prepare(self, messages: DataFrame, batch_id: int) -> DataFrame:
        return hashtags.count_per_span(decode_posts(messages), self.windows)

    def emit(self, df: DataFrame, first_end: int) -> None:
        self.table.replace(hashtags.get_top_hashtags(df, self.windows, self._count))


class HashtagTotals(StreamJob):
    """Maintains running totals per hashtag. The table is the only state, regardless of hashtag cardinality."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        schema = "name string, occurrences bigint, posts bigint, first_seen timestamp, last_seen timestamp"
        self.table = MergeTable(spark, f"{job_dir}/table", schema, self._add_up)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            decode_posts(stream)
            .select("received_at", "text")
            .writeStream.foreachBatch(self._on_batch)
        )

    def _on_batch(self, posts: DataFrame, batch_id: int) -> None:
        self.table.merge(hashtags.compute_totals(posts), batch_id)

    @staticmethod
    def _add_up(partial_totals: DataFrame) -> DataFrame:
        agg_funcs = {
            "occurrences": F.sum,
            "posts": F.sum,
            "first_seen": F.min,
            "last_seen": F.max,
        }
        return partial_totals.groupBy("name").agg(
            *(func(name).alias(name) for name, func in agg_funcs.items())
        )
