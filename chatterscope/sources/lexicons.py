"""Word lists with one entry per line: keywords, stop words and watched accounts.

The distinct keywords and stop words are embedded in the query plan as hash sets, so lookups take constant time
regardless of list size. The watchlist grows with the feed, so it always stays a DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower

from chatterscope.functions.text import trim_padding
from chatterscope.workspace import stage

# Lists embedded in a query plan need a size limit. Duplicate lines do not count towards it.
MAX_WORDS = 1_000_000

# Security keywords used when no list is provided.
DEFAULT_KEYWORDS = tuple("""
    alert alerts attack attacked attacks breach breached breaches cybersecurity exploited exploits expose exposed
    hacking malware password patch patches phishing privacy ransomware security theft vulnerabilities
    """.split())

# Words in Spark's English stop-word list that are excluded from our default list.
_STOPWORD_EXCEPTIONS = frozenset("can don just now s t will".split())


@dataclass(frozen=True)
class Lexicon:
    """Keywords used to filter posts, and stop words excluded from their feature vectors."""

    keywords: tuple[str, ...]
    stopwords: tuple[str, ...] = ()


def default_stopwords() -> tuple[str, ...]:
    """Return the default English stop words. Requires an active Spark session."""
    return tuple(
        word
        for word in StopWordsRemover.loadDefaultStopWords("english")
        if word not in _STOPWORD_EXCEPTIONS
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a DataFrame with a single ``line_text`` column."""
    return spark.read.text(path).toDF("line_text")


def parse_entries(lines: DataFrame) -> DataFrame:
    """Add each line's trimmed text as ``entry`` and drop blank lines."""
    return lines.withColumn("entry", trim_padding(col("line_text"))).where(
        col("entry") != ""
    )


def summarize_entries(lines: DataFrame, list_name: str) -> DataFrame:
    """Return one row per distinct entry, with its occurrence count and first line id."""
    return (
        parse_entries(lines)
        .groupBy(lit(list_name).alias("list_name"), "entry")
        .agg(
            lower("entry").alias("folded"),
            count("*").alias("line_count"),
            F.min("line_id").alias("first_line_id"),
        )
    )


def collect_word_list(lines: DataFrame, max_words: int = MAX_WORDS) -> tuple[str, ...]:
    """Collect the distinct entries in code point order. Raise rather than truncate if they exceed ``max_words``."""
    rows = parse_entries(lines).select("entry").distinct().take(max_words + 1)
    if len(rows) > max_words:
        raise ValueError(
            f"a keyword or stop-word list may hold at most {max_words} distinct entries"
        )
    return tuple(sorted({row.entry for row in rows}))


def read_lexicon(
    spark: SparkSession,
    keywords_path: str | None = None,
    stopwords_path: str | None = None,
) -> Lexicon:
    """Read a lexicon from text files, falling back to the default list for any omitted path."""
    return Lexicon(
        (
            collect_word_list(read_lines(spark, keywords_path))
            if keywords_path
            else DEFAULT_KEYWORDS
        ),
        (
            collect_word_list(read_lines(spark, stopwords_path))
            if stopwords_path
            else default_stopwords()
        ),
    )


def stage_watched_accounts(lines: DataFrame) -> DataFrame:
    """Stage the distinct lowercased watchlist entries in a ``watched`` column.

    They are materialized because Spark splits an account's skewed join partition only if the other side is a plain table.
    """
    return stage(
        parse_entries(lines).select(lower("entry").alias("watched")).distinct(),
        "watchlist",
    )
