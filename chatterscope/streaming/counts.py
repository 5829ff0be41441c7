"""Streaming counts per window and per minute."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    lower,
    posexplode_outer,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from chatterscope.functions.entities import hashtag_names
from chatterscope.functions.matching import named_keywords, names_keyword
from chatterscope.functions.windows import SPAN_COLUMNS, SlidingWindows
from chatterscope.operators.deliveries import count_by_publish_minute
from chatterscope.sources.merge_table import MergeTable
from chatterscope.sources.messages import decode_posts
from chatterscope.sources.result_tables import WindowTable
from chatterscope.streaming.closed_windows import ClosedWindowJob
from chatterscope.streaming.job import StreamJob
from chatterscope.streaming.ledger import DeliveryLedger

# Log2 of the number of registers in a HyperLogLog sketch: 8 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


class PostCounts(ClosedWindowJob):
    """Counts total posts and security posts per sliding window."""

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        keywords: Sequence[str],
        windows: SlidingWindows = SlidingWindows(),
        wait_seconds: int | None = None,
    ):
        super().__init__(spark, job_dir, windows, wait_seconds)
        schema = "window_start timestamp, posts bigint, matching_posts bigint"
        self.table = WindowTable(spark, f"{job_dir}/table", schema)
        self._keywords = keywords

    def prepare(self, messages: DataFrame, batch_id: int) -> DataFrame:
        columns = {
            **self.windows.span("received_at"),
            "matching": names_keyword(col("text"), self._keywords),
        }
        per_span = decode_posts(messages).withColumns(columns).groupBy(*SPAN_COLUMNS)
        return per_span.agg(
            count("*").alias("posts"), count_if("matching").alias("matching_posts")
        )

    def emit(self, df: DataFrame, first_end: int) -> None:
        start = timestamp_seconds(unix_seconds("window_end") - self.windows.length)
        totals = [F.sum(name).alias(name) for name in ("posts", "matching_posts")]
        self.table.replace(
            self.windows.expand(df)
            .groupBy("window_end")
            .agg(start.alias("window_start"), *totals)
        )


class WindowReach(ClosedWindowJob):
    """Estimates distinct account and hashtag counts per sliding window using fixed-size HyperLogLog sketches."""

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        windows: SlidingWindows = SlidingWindows(),
        wait_seconds: int | None = None,
    ):
        super().__init__(spark, job_dir, windows, wait_seconds)
        self.table = WindowTable(
            spark, f"{job_dir}/table", "posts bigint, accounts bigint, hashtags bigint"
        )

    def prepare(self, messages: DataFrame, batch_id: int) -> DataFrame:
        def build_sketch(value: Column) -> Column:
            # Hash the values first because hll_sketch_agg ignores empty strings.
            return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)

        posts = decode_posts(messages).withColumns(self.windows.span("received_at"))
        exploded = posts.select(
            "*", posexplode_outer(hashtag_names(col("text"))).alias("position", "name")
        )
        is_first_row_of_post = coalesce("position", lit(0)) == 0
        return exploded.groupBy(*SPAN_COLUMNS).agg(
            count_if(is_first_row_of_post).alias("posts"),
            build_sketch(when(is_first_row_of_post, lower("account"))).alias(
                "accounts"
            ),
            build_sketch(col("name")).alias("hashtags"),
        )

    def emit(self, df: DataFrame, first_end: int) -> None:
        estimates = [
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in ("accounts", "hashtags")
        ]
        per_window = self.windows.expand(df).groupBy("window_end")
        self.table.replace(per_window.agg(F.sum("posts").alias("posts"), *estimates))


class KeywordCounts(ClosedWindowJob):
    """Computes the matching post count and exact distinct account count per sliding window and keyword."""

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        keywords: Sequence[str],
        windows: SlidingWindows = SlidingWindows(),
        wait_seconds: int | None = None,
    ):
        super().__init__(spark, job_dir, windows, wait_seconds)
        self.table = WindowTable(
            spark, f"{job_dir}/table", "keyword string, posts bigint, accounts bigint"
        )
        self._keywords = keywords

    def prepare(self, messages: DataFrame, batch_id: int) -> DataFrame:
        return (
            decode_posts(messages)
            .withColumns(
                {**self.windows.span("received_at"), "account": lower("account")}
            )
            .withColumn("keyword", explode(named_keywords(col("text"), self._keywords)))
            .groupBy(*SPAN_COLUMNS, "keyword", "account")
            .count()
        )

    def emit(self, df: DataFrame, first_end: int) -> None:
        per_keyword = self.windows.expand(df).groupBy("window_end", "keyword")
        counts = per_keyword.agg(
            F.sum("count").alias("posts"), count_distinct("account").alias("accounts")
        )
        self.table.replace(counts)


class PublishMinuteCounts(StreamJob):
    """Counts messages per publish minute. Redeliveries are dropped, and late messages update the stored counts."""

    _COUNTS = ("message_count", "matching_count", "late_count")

    def __init__(self, spark: SparkSession, job_dir: str, keywords: Sequence[str]):
        super().__init__(spark, job_dir)
        schema = f"minute_start timestamp, {', '.join(f'{name} bigint' for name in self._COUNTS)}"
        self.table = MergeTable(spark, f"{job_dir}/table", schema, self._add_up)
        self._keywords = keywords
        self._ledger = DeliveryLedger(spark, f"{job_dir}/delivered")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._on_batch)

    def _on_batch(self, messages: DataFrame, batch_id: int) -> None:
        posts = decode_posts(messages).withColumn(
            "matching", names_keyword(col("text"), self._keywords)
        )
        increments = count_by_publish_minute(
            self._ledger.admit(posts.drop("text", "account"), batch_id)
        )
        self.table.merge(increments, batch_id)

    def _add_up(self, increments: DataFrame) -> DataFrame:
        return increments.groupBy("minute_start").agg(
            *(F.sum(name).alias(name) for name in self._COUNTS)
        )
