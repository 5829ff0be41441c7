"""The message feed: one row per broker delivery, with the post's text as a binary payload."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftleft, xxhash64

from chatterscope.functions.text import decode_utf8
from chatterscope.sources import schemas

_OFFSET_BITS = 48

# File sources require an explicit schema. Connectors provide their own.
_FILE_FORMATS = ("parquet", "orc", "json", "csv", "avro")


def from_broker(records: DataFrame) -> DataFrame:
    """Convert one broker topic's records (``partition``, ``offset``, ``timestamp``, binary ``value``) to messages.

    These columns match Spark's Kafka source. Ids are derived from the partition and offset, so they are stable on
    replay and records with identical text remain distinct.
    """
    record_id = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col("offset")
    return records.select(
        record_id.alias("post_id"),
        record_id.alias("message_id"),
        col("timestamp").alias("published_at"),
        col("timestamp").alias("received_at"),
        lit(None).cast("string").alias("account"),
        col("value").alias("payload"),
    )


def from_bare(records: DataFrame) -> DataFrame:
    """Convert (``payload``, ``received_at``) records to messages. Duplicates share an id but remain separate posts."""
    surrogate_id = xxhash64("payload", "received_at")
    return records.select(
        surrogate_id.alias("post_id"),
        surrogate_id.alias("message_id"),
        col("received_at").alias("published_at"),
        "received_at",
        lit(None).cast("string").alias("account"),
        "payload",
    )


# Supported input record formats, each mapped to its schema and conversion function.
RECORD_FORMATS = {
    "messages": (schemas.MESSAGES, lambda messages: messages),
    "broker": (
        "partition int, offset bigint, timestamp timestamp, value binary",
        from_broker,
    ),
    "bare": ("payload binary, received_at timestamp", from_bare),
}


def stream_messages(
    spark: SparkSession,
    source: str,
    source_format: str = "parquet",
    options: Mapping[str, str | int] | None = None,
    records: str = "messages",
) -> DataFrame:
    """Read messages from any Spark streaming source. ``records`` names one of the ``RECORD_FORMATS``.

    ``source`` is a directory of files or, for Kafka, a topic.
    """
    schema, convert = RECORD_FORMATS[records]
    reader = spark.readStream.format(source_format).options(**(options or {}))
    if source_format == "kafka":
        return convert(reader.option("subscribe", source).load())
    return convert(
        (reader.schema(schema) if source_format in _FILE_FORMATS else reader).load(
            source
        )
    )


def decode_posts(messages: DataFrame) -> DataFrame:
    """Replace ``payload`` with its decoded ``text``, dropping null payloads. Each resulting row is a *post*."""
    payload = col("payload")
    return (
        messages.where(payload.isNotNull())
        .withColumn("text", decode_utf8(payload))
        .drop("payload")
    )
