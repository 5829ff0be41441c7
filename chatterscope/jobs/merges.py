"""Tables maintained by merging in incremental loads.

Every merge is a minimum, a maximum or a set union per key, so merges are idempotent and order-independent. Loads may
overlap or be replayed, and a failed merge is safe to retry.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, max_by, struct
from pyspark.sql.types import StructType

from chatterscope.functions.text import clean_corpus_text
from chatterscope.operators import corpus, snapshots
from chatterscope.operators.deliveries import get_first_deliveries
from chatterscope.session import half_size_tasks
from chatterscope.sources.merge_table import MergeTable
from chatterscope.sources.messages import decode_posts
from chatterscope.sources.statuses import parse_fetches

_CLUSTER_LIST_SCHEMA = "array<struct<cluster_id:bigint,tweet:string>>"

# Segment labels: a raw load, compacted rows with counts and receipts, and compacted rows with neither.
# The last is a legacy format that existing tables may still contain. Its receipts are in a separate table.
_LOAD = "load"
_COUNTED = "counted"
_UNCOUNTED = "segment"


def _segment_labels(segments: Iterable[str]) -> list[str]:
    return [name.partition("-")[0] for name in segments]


class CountedTable(MergeTable):
    """A merge table that also counts the distinct rows ever merged for each key.

    A load is written as is, in one pass without a shuffle. Compaction leaves one row per key with its count, so a
    fully compacted table is read with a plain scan. Merging counts is not idempotent, so the same write stores each
    row's identity as a *receipt*, used to recompute counts across segments. Receipts go to separate files, which
    Parquet skips when only data rows are read.

    ``identity_schema`` declares the key columns followed by the row id, and ``value_schema`` the other columns.
    ``count`` names the count column, which is returned second to last. ``reduce`` takes a DataFrame and any extra
    aggregates. It must never keep a row that holds only a key and a count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        identity_schema: str,
        value_schema: str,
        reduce: Callable[..., DataFrame],
        count: str,
    ):
        super().__init__(
            spark,
            f"{folder}/rows",
            f"{identity_schema}, {value_schema}, {count} bigint, receipt boolean",
            reduce,
        )
        self._older_receipts = MergeTable(
            spark, f"{folder}/receipts", identity_schema, lambda df: df.distinct()
        )
        self._identity = StructType.fromDDL(identity_schema).names
        self._count = count
        self._keys, self._columns = (
            self._identity[:-1],
            self._identity + StructType.fromDDL(value_schema).names,
        )

    def read(self) -> DataFrame:
        segments = list(self._manifest().segments)
        if _segment_labels(segments) == [_COUNTED]:
            df = (
                self._scan(segments)
                .where(col(self._count).isNotNull())
                .dropna(subset=self._keys)
            )
        else:
            df = self._reduce(self._rows(segments)).join(
                self._counts(self._identities(segments)), self._keys
            )
        return df.select(*self._columns[:-1], self._count, self._columns[-1])

    def read_segments(self) -> DataFrame:
        return self._rows(self._manifest().segments)

    def _store(self, load: DataFrame) -> dict[str, int]:
        return self._write(load.select(self._columns), _LOAD)

    def _compact(self, segments: list[str]) -> dict[str, int]:
        identities = self._identities(segments)
        count = col(self._count)
        # Carry counts above one through the row aggregation, because a join would increase task memory usage.
        df = self._rows(segments).unionByName(
            self._counts(identities).where(count > 1), allowMissingColumns=True
        )
        counted = self._reduce(df, coalesce(F.max(count), lit(1)).alias(self._count))
        receipts = identities.withColumn("receipt", lit(True))
        # Use smaller tasks, as identities take far more memory than their shuffle size suggests.
        with half_size_tasks(self._spark):
            return self._write(
                counted.unionByName(receipts, allowMissingColumns=True), _COUNTED
            )

    def _rows(self, segments: Iterable[str]) -> DataFrame:
        return self._scan(segments).where(col("receipt").isNull()).select(self._columns)

    def _identities(self, segments: list[str]) -> DataFrame:
        """Return the distinct row identities, read from raw loads and from the receipts of compacted rows."""
        df = (
            self._scan(segments).where(col(self._count).isNull()).select(self._identity)
        )
        if _UNCOUNTED in _segment_labels(segments):
            df = df.unionByName(
                self._older_receipts.read_segments().join(df, self._keys, "left_semi")
            )
        return df.distinct()

    def _counts(self, identities: DataFrame) -> DataFrame:
        return identities.groupBy(self._keys).agg(F.count("*").alias(self._count))


class MessageArchive:
    """Messages deduplicated to their first delivery, with a delivery count and the time of the latest delivery."""

    def __init__(self, spark: SparkSession, folder: str):
        def deduplicate(posts: DataFrame, *aggregates: Column) -> DataFrame:
            last_received_at = F.max("last_received_at").alias("last_received_at")
            # Exclude count-only rows: their text is null, while a post's never is.
            return get_first_deliveries(
                posts, *aggregates, last_received_at, among=col("text").isNotNull()
            )

        value_schema = "published_at timestamp, received_at timestamp, account string, text string, last_received_at timestamp"
        self.table = CountedTable(
            spark,
            folder,
            "message_id bigint, post_id bigint",
            value_schema,
            deduplicate,
            "deliveries",
        )

    def merge(self, messages: DataFrame) -> None:
        self.table.merge(
            decode_posts(messages).withColumn("last_received_at", col("received_at"))
        )


class RekeyedSnapshots:
    """One cluster snapshot per run and window, built from snapshots with wall-clock times and retry duplicates."""

    def __init__(self, spark: SparkSession, folder: str, slide: int = snapshots.SLIDE):
        def deduplicate(snapshots_df: DataFrame, *aggregates: Column) -> DataFrame:
            # Count-only rows have a null stored_at, so they are never selected as the latest write.
            return snapshots.deduplicate_snapshots(
                snapshots_df, "clusters", *aggregates
            )

        identity_schema = "run_id bigint, window_end timestamp, snapshot_id bigint"
        value_schema = f"stored_at timestamp, clusters {_CLUSTER_LIST_SCHEMA}"
        self.table = CountedTable(
            spark, folder, identity_schema, value_schema, deduplicate, "writes"
        )
        self._slide = slide

    def merge(self, snapshots_df: DataFrame) -> None:
        clusters = coalesce(col("clusters").cast(_CLUSTER_LIST_SCHEMA), array())
        self.table.merge(
            snapshots.with_window_end(snapshots_df, self._slide).withColumn(
                "clusters", clusters
            )
        )


class LabelledCorpus:
    """Cleaned and labelled statuses, deduplicated to the latest usable fetch of each."""

    def __init__(self, spark: SparkSession, folder: str, keywords: Sequence[str]):
        schema = (
            "status_id bigint, account string, retweet boolean, tweet string, contain_keywords boolean, "
            "first_fetched_at timestamp, last_fetched_at timestamp"
        )
        self.table = MergeTable(spark, folder, schema, self._latest)
        self._keywords = keywords

    def merge(self, fetches: DataFrame) -> None:
        cleaned = (
            parse_fetches(fetches)
            .where("usable")
            .select(
                "status_id",
                "account",
                "retweet",
                clean_corpus_text(col("tweet")).alias("tweet"),
                col("fetched_at").alias("first_fetched_at"),
                col("fetched_at").alias("last_fetched_at"),
            )
        )
        self.table.merge(corpus.add_keyword_label(cleaned, self._keywords))

    @staticmethod
    def _latest(versions: DataFrame) -> DataFrame:
        latest = max_by(
            struct("account", "retweet", "tweet", "contain_keywords"), "last_fetched_at"
        )
        merged = versions.groupBy("status_id").agg(
            latest.alias("latest"),
            F.min("first_fetched_at").alias("first_fetched_at"),
            F.max("last_fetched_at").alias("last_fetched_at"),
        )
        return merged.select(
            "status_id", "latest.*", "first_fetched_at", "last_fetched_at"
        )
