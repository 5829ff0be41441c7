"""Batch pipeline from raw crawls to the filtered corpus, runnable step by step or end to end.

Every job writes to a new directory and fails if it already exists.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from chatterscope.operators import corpus
from chatterscope.sources import schemas
from chatterscope.sources.corpus_csv import (
    validate_records,
    corpus_schema,
    read_csv,
    write_csv,
)
from chatterscope.sources.statuses import (
    get_latest_statuses,
    parse_fetches,
    get_invalid_fetches,
)
from chatterscope.workspace import stage, temporary_folder, write_table

log = logging.getLogger(__name__)


class RowCounts:
    """Collects row counts at named steps of a job, using observations to avoid extra scans."""

    def __init__(self) -> None:
        self._points: dict[str, Observation] = {}

    def at(self, name: str, df: DataFrame) -> DataFrame:
        self._points[name] = Observation()
        return df.observe(self._points[name], F.count("*").alias("rows"))

    def report(self) -> dict[str, int]:
        """Log and return the counts. Call this after the job's output is written."""
        counts = {
            name: observation.get["rows"] for name, observation in self._points.items()
        }
        log.info(
            "rows: %s", ", ".join(f"{count} {name}" for name, count in counts.items())
        )
        return counts


@contextmanager
def _parse_and_quarantine(fetches: DataFrame, output: str) -> Iterator[DataFrame]:
    with temporary_folder(fetches.sparkSession, "fetches") as temp_dir:
        parsed_df = write_table(parse_fetches(fetches), temp_dir, "usable")
        get_invalid_fetches(parsed_df).write.parquet(f"{output}/quarantine")
        yield get_latest_statuses(parsed_df)


def flatten_statuses(fetches: DataFrame, output: str) -> DataFrame:
    """Write typed statuses to ``<output>/statuses`` and invalid fetches to ``<output>/quarantine``."""
    with _parse_and_quarantine(fetches, output) as statuses_df:
        return write_table(statuses_df, f"{output}/statuses")


def collect_corpus(
    fetches: DataFrame,
    watchlist_df: DataFrame,
    output: str,
    per_account: int = corpus.TIMELINE_LIMIT,
) -> DataFrame:
    """Write the five-column raw corpus as CSV to ``<output>/corpus`` and return it with ``status_id`` included.

    Invalid fetches are written to ``<output>/quarantine``.
    """
    with _parse_and_quarantine(fetches, output) as statuses_df:
        collected_df = stage(
            corpus.collect(statuses_df, watchlist_df, per_account), "collected"
        )
    write_csv(collected_df.select(*schemas.CORPUS_COLUMNS), f"{output}/corpus")
    return collected_df


def clean_corpus(
    spark: SparkSession, source: str, output: str, id_column: str | None = None
) -> dict[str, int]:
    """Clean the raw corpus CSV and write it as CSV. ``id_column`` names a column before the five corpus columns."""
    counts = RowCounts()
    raw_df = counts.at("raw", read_csv(spark, source, corpus_schema(id_column)))
    write_csv(counts.at("cleaned", corpus.clean_rows(raw_df)), output)
    return counts.report()


def label_corpus(
    spark: SparkSession,
    source: str,
    keywords: Sequence[str],
    output: str,
    id_column: str | None = None,
) -> dict[str, int]:
    """Filter the processed corpus CSV to rows that contain a keyword and write them as CSV."""
    counts = RowCounts()
    processed_df = counts.at(
        "processed", read_csv(spark, source, corpus_schema(id_column))
    )
    write_csv(
        counts.at("labelled", corpus.filter_labelled(processed_df, keywords)), output
    )
    return counts.report()


def prepare_corpus(
    fetches: DataFrame,
    watchlist_df: DataFrame,
    keywords: Sequence[str],
    output: str,
    per_account: int = corpus.TIMELINE_LIMIT,
) -> dict[str, int]:
    """Collect, clean and label in one query plan, writing ``<output>/corpus`` (CSV) and ``<output>/quarantine``."""
    counts = RowCounts()
    with _parse_and_quarantine(fetches, output) as statuses_df:
        collected_df = counts.at(
            "collected", corpus.collect(statuses_df, watchlist_df, per_account)
        )
        cleaned_df = counts.at("cleaned", corpus.clean_rows(collected_df))
        labelled_df = counts.at(
            "labelled", corpus.filter_labelled(cleaned_df, keywords)
        )
        write_csv(labelled_df, f"{output}/corpus")
    return counts.report()


def load_exports(records_df: DataFrame, output: str) -> DataFrame:
    """Write valid CSV records to ``<output>/corpus`` and malformed ones to ``<output>/quarantine``.

    Returns every record with its validation outcome.
    """
    is_malformed = ~col("outcome").isin("ok", "header")
    validated_df = stage(
        validate_records(records_df).withColumn(
            "csv_text", when(is_malformed, col("csv_text"))
        ),
        "records",
    )
    validated_df.where(col("outcome") == "ok").drop(
        "outcome", "csv_text"
    ).write.parquet(f"{output}/corpus")
    quarantine_df = validated_df.where(is_malformed).select(
        "record_id", "file_name", "csv_text", col("outcome").alias("reason")
    )
    quarantine_df.write.parquet(f"{output}/quarantine")
    return validated_df.drop("csv_text")
