"""Alerts for security posts from watchlisted accounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, when
from pyspark.sql.streaming import DataStreamWriter

from chatterscope.functions.matching import named_keywords, names_keyword
from chatterscope.operators.corpus import filter_by_watchlist
from chatterscope.sources.messages import decode_posts
from chatterscope.sources.result_tables import batch_table, with_batch_id
from chatterscope.streaming.job import StreamJob
from chatterscope.streaming.ledger import DeliveryLedger


class WatchlistAlerts(StreamJob):
    """Appends one alert per message whose first delivery matches a keyword and comes from a watchlisted account."""

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        keywords: Sequence[str],
        watchlist: DataFrame,
    ):
        super().__init__(spark, job_dir)
        schema = "message_id bigint, post_id bigint, received_at timestamp, account string, text string, found string"
        self.table = batch_table(spark, f"{job_dir}/table", schema)
        self._keywords = keywords
        self._watchlist = watchlist
        self._ledger = DeliveryLedger(spark, f"{job_dir}/delivered")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            decode_posts(stream)
            .drop("published_at")
            .writeStream.foreachBatch(self._on_batch)
        )

    def _on_batch(self, posts: DataFrame, batch_id: int) -> None:
        text = col("text")
        # Deduplication needs every post to find the first delivery, but only matching text needs to be shuffled.
        pruned = posts.withColumn(
            "text", when(names_keyword(text, self._keywords), text)
        )
        alerts = filter_by_watchlist(
            self._ledger.admit(pruned, batch_id).where(text.isNotNull()),
            self._watchlist,
        )
        matched_keywords = array_join(named_keywords(text, self._keywords), "|")
        self.table.replace(
            with_batch_id(alerts.withColumn("found", matched_keywords), batch_id)
        )
