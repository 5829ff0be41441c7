"""Streaming topic tracking that adapts the number of topics to the feed."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct

from chatterscope.functions.windows import MINUTE, SlidingWindows
from chatterscope.models import MAX_COORDINATES
from chatterscope.operators.adaptive import (
    UNASSIGNED,
    AdaptiveRule,
    Topic,
    describe_topics,
    update_topics,
    window_space,
)
from chatterscope.operators.stretches import (
    WindowChunk,
    iter_window_chunks,
    prepare_windowed_posts,
)
from chatterscope.sources.lexicons import Lexicon
from chatterscope.sources.messages import decode_posts
from chatterscope.sources.result_tables import WindowTable
from chatterscope.streaming.closed_windows import ClosedWindowJob

_STATE_SCHEMA = "topic_id bigint, status string, merged_into bigint, weight double, profile array<double>, next_id bigint"
_SUMMARY_SCHEMA = "members bigint, post_id bigint, text string, similarity double"


class AdaptiveTopics(ClosedWindowJob):
    """Writes each topic's status and most similar post for every window.

    Posts that match no topic, if any, are counted in an extra row with the status ``unassigned``.
    """

    partition_by = ("hour",)

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        lexicon: Lexicon,
        windows: SlidingWindows = SlidingWindows(MINUTE, MINUTE),
        wait_seconds: int | None = None,
        rule: AdaptiveRule = AdaptiveRule(),
    ):
        super().__init__(spark, job_dir, windows, wait_seconds)
        self._table = WindowTable(
            spark, f"{job_dir}/topics", f"{_STATE_SCHEMA}, {_SUMMARY_SCHEMA}"
        )
        self._lexicon = lexicon
        self._rule = rule

    def topics(self) -> DataFrame:
        return self._table.read().drop("profile", "next_id")

    def prepare(self, messages: DataFrame, batch_id: int) -> DataFrame:
        span = self.windows.span("received_at")
        posts = prepare_windowed_posts(
            decode_posts(messages), span, self._lexicon, self._rule.buckets
        )
        return posts.withColumn("buckets", array_distinct("buckets"))

    def emit(self, df: DataFrame, first_end: int) -> None:
        max_chunk_windows = max(
            1, int(MAX_COORDINATES * self._rule.retire_share / self._rule.buckets)
        )
        for chunk in iter_window_chunks(df, self.windows, max_chunk_windows):
            if chunk.busy_ends:
                self._learn(chunk)

    def _state_before(self, window_end: int) -> tuple[list[Topic], int]:
        rows = (
            self._table.read_last(before=window_end)
            .where("topic_id >= 0")
            .orderBy("topic_id")
            .collect()
        )
        topics = [
            Topic(
                row.topic_id,
                row.status,
                row.merged_into,
                row.weight,
                np.array(row.profile),
            )
            for row in rows
        ]
        return topics, rows[0].next_id if rows else 0

    def _learn(self, chunk: WindowChunk) -> None:
        topics, next_id = self._state_before(chunk.busy_ends[0])
        idf = chunk.idf_weights(self._rule.buckets)
        history, state_rows = {}, []
        for window_end, vectors in chunk.each_window():
            space = window_space(idf[window_end])
            topics = update_topics(vectors, space, topics, next_id, self._rule)
            next_id = max([next_id, *(topic.topic_id + 1 for topic in topics)])
            history[window_end] = (space, topics)
            state_rows += [
                (window_end, *vars(topic).values(), next_id) for topic in topics
            ]

        summaries = describe_topics(
            self.windows.expand(chunk.posts), history, self._rule
        )
        topics_df = chunk.per_window_table(state_rows, _STATE_SCHEMA).join(
            summaries, ["window_end", "topic_id"], "full"
        )
        self._table.replace(topics_df.fillna({"members": 0, "status": UNASSIGNED}))
