"""Deduplicate redelivered messages across micro-batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright

from chatterscope.operators.deliveries import get_first_deliveries
from chatterscope.sources.merge_table import MergeTable
from chatterscope.sources.result_tables import with_batch_id

# Numbers of low bits to drop when grouping ids into blocks. The last option yields at most _MAX_RANGES blocks.
_BLOCK_BITS = (20, 36, 48, 56)
_MAX_RANGES = 256


def _get_first_batch_per_message(ids: DataFrame) -> DataFrame:
    return (
        ids.groupBy("message_id")
        .agg(F.min("batch_id").alias("batch_id"))
        .sortWithinPartitions("message_id")
    )


def build_id_range_filter(posts: DataFrame) -> Column:
    """Build a predicate covering the message ids in ``posts``, with one min/max range per id block."""
    for bits in _BLOCK_BITS:
        blocks = posts.groupBy(shiftright("message_id", bits)).agg(
            F.min("message_id"), F.max("message_id")
        )
        ranges = blocks.take(_MAX_RANGES + 1)
        if len(ranges) <= _MAX_RANGES:
            break
    return expr(
        " OR ".join(
            f"message_id >= {low}L AND message_id <= {high}L" for _, low, high in ranges
        )
        or "false"
    )


class DeliveryLedger:
    """Tracks the message ids of all micro-batches to detect redeliveries, however late they arrive.

    ``dropDuplicates`` would keep an arbitrary delivery within a micro-batch rather than the earliest. Ledger files are
    sorted by id and each batch filters on its own id ranges, so Parquet skips the other pages. If ids increase over
    time, either globally or per broker partition, only recent history is scanned.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._ids = MergeTable(
            spark,
            path,
            "message_id bigint, batch_id bigint",
            _get_first_batch_per_message,
        )

    def admit(self, posts: DataFrame, batch_id: int) -> DataFrame:
        """Record a micro-batch's ids and return the first delivery of each message not seen in an earlier batch."""
        self._ids.merge(with_batch_id(posts.select("message_id"), batch_id), batch_id)
        seen_ids = (
            self._ids.read()
            .where(build_id_range_filter(posts))
            .where(col("batch_id") < batch_id)
        )
        return get_first_deliveries(posts).join(seen_ids, "message_id", "left_anti")
