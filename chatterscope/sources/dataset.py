"""A directory of input tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chatterscope.models import ClusterModel
from chatterscope.sources import lexicons, schemas
from chatterscope.sources.messages import stream_messages
from chatterscope.sources.model_files import clusters_from_table

_MICRO_BATCH_BYTES = 16 * 2**30


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read Parquet files using the declared schema of the named input table."""
    return spark.read.schema(schemas.TABLES[name]).parquet(path)


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables, word lists and initial model in a dataset directory."""

    spark: SparkSession
    folder: str

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, name, self._path(name))

    def message_stream(self) -> DataFrame:
        """Stream the messages directly from their source files, with no ordering guarantee."""
        # A glob pattern lets the path refer to a single file as well as a directory.
        glob_pattern = f"{self.folder}/{{messages.parquet}}"
        return stream_messages(
            self.spark, glob_pattern, options={"maxBytesPerTrigger": _MICRO_BATCH_BYTES}
        )

    def keywords(self) -> tuple[str, ...]:
        return lexicons.collect_word_list(self.table("keywords"))

    def stopwords(self) -> tuple[str, ...]:
        return lexicons.collect_word_list(self.table("stopwords"))

    def lexicon(self) -> lexicons.Lexicon:
        return lexicons.Lexicon(self.keywords(), self.stopwords())

    def watchlist(self) -> DataFrame:
        return lexicons.stage_watched_accounts(self.table("watchlist"))

    def start_model(self) -> ClusterModel:
        return clusters_from_table(self.table("start_centers"))
