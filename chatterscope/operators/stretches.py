"""Iterate over a feed's windows in time order, for models that are trained incrementally.

Only training is sequential, and each pass reads a single window's posts. Cleaning and hashing run once per post,
while IDF and scoring are batched across windows. Windows are processed in *chunks* of bounded size, so memory use
does not grow with the input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatterscope.functions.matching import names_keyword
from chatterscope.functions.text import tokenize_post, term_buckets
from chatterscope.functions.windows import (
    HOUR,
    SPAN_COLUMNS,
    SlidingWindows,
    clip_spans,
)
from chatterscope.operators.kmeans import VectorSet, cache_vectors
from chatterscope.operators.tfidf import (
    compute_idf_per_window,
    compute_term_frequencies,
)
from chatterscope.sources.lexicons import Lexicon
from chatterscope.workspace import checkpoint, new_staging_path

MAX_STRETCH_WINDOWS = 180


def prepare_windowed_posts(
    posts: DataFrame, span: Mapping[str, Column], lexicon: Lexicon, num_buckets: int
) -> DataFrame:
    """Prepare posts for training, with span columns, ``post_id``, ``text``, ``buckets`` and an ``hour`` partition key.

    Posts that match no keyword keep only their span. These rows cost very little in Parquet and identify the windows
    that had traffic without a second scan of the feed.
    """
    text = col("text")
    return (
        posts.withColumns(
            {**span, "text": when(names_keyword(text, lexicon.keywords), text)}
        )
        .where(col("first_end") <= col("last_end"))
        .select(
            *SPAN_COLUMNS,
            when(text.isNotNull(), col("post_id")).alias("post_id"),
            text,
            term_buckets(tokenize_post(text, lexicon.stopwords), num_buckets).alias(
                "buckets"
            ),
            floor(col("last_end") / HOUR).alias("hour"),
        )
    )


@dataclass(frozen=True)
class WindowChunk:
    """A chunk of successive windows with traffic. ``sizes`` maps each window end to its count of matching ``posts``."""

    windows: SlidingWindows
    posts: DataFrame
    sizes: Mapping[int, int]

    @property
    def busy_ends(self) -> Sequence[int]:
        """The sorted end times of the windows with posts that match a security keyword."""
        return sorted(end for end, size in self.sizes.items() if size)

    def idf_weights(self, num_buckets: int) -> dict[int, np.ndarray]:
        """Fit IDF weights for each window with matching posts, in one job. Buckets unused in a window get weight 0."""
        window_ends = self.busy_ends
        idf_df = compute_idf_per_window(self.posts, self.windows).select(
            unix_seconds("window_end"), "bucket", "idf"
        )
        end, bucket, idf = (column.to_numpy() for column in idf_df.toArrow().columns)
        weights = np.zeros((len(window_ends), num_buckets))
        weights[np.searchsorted(window_ends, end), bucket] = idf
        return dict(zip(window_ends, weights))

    def weighted_terms(self, num_buckets: int) -> DataFrame:
        """Compute ``tfidf`` per window, post and non-empty bucket. Broadcasts one IDF array per window to avoid a shuffle."""
        weights = broadcast(
            self.per_window_table(
                self.idf_weights(num_buckets).items(), "idf array<double>"
            )
        )
        term_frequencies = self.windows.expand(
            compute_term_frequencies(self.posts)
        ).join(weights, "window_end")
        tfidf = col("tf") * col("idf")[col("bucket")]
        return term_frequencies.select(
            "window_end", "post_id", "bucket", tfidf.alias("tfidf")
        )

    def each_window(self) -> Iterator[tuple[int, VectorSet]]:
        """Yield the end time and cached vectors of each window with matching posts. Each is spread over all partitions."""
        if not self.busy_ends:
            return
        # Use decimal bounds: codegen inlines integer literals, which would compile a new filter for every window.
        df = self.posts.select(
            *(col(name).cast("decimal(18,0)") for name in SPAN_COLUMNS), "buckets"
        )
        estimated_rows = sum(self.sizes.values()) // self.windows.per_post
        with cache_vectors(
            df, estimated_rows, max(self.sizes.values()), sort_by="last_end"
        ) as vectors:
            for end in self.busy_ends:
                yield end, vectors.where(f"{end}BD BETWEEN first_end AND last_end")

    def arrivals(self) -> DataFrame:
        """Return the posts whose first window falls in this chunk, with that ``window_end``."""
        new_posts = self.posts.where(col("first_end") == col("arrival_end"))
        return new_posts.withColumn("window_end", timestamp_seconds("first_end"))

    def size_table(self) -> DataFrame:
        """Return the ``matching_posts`` count for each ``window_end``."""
        return self.per_window_table(self.sizes.items(), "matching_posts bigint")

    def per_window_table(self, rows: Iterable[Sequence], columns_ddl: str) -> DataFrame:
        """Create a small DataFrame from rows whose first value is a window end in epoch seconds."""
        schema = to_arrow_schema(
            StructType.fromDDL(f"window_end bigint, {columns_ddl}")
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        df = self.posts.sparkSession.createDataFrame(table)
        return df.withColumn("window_end", timestamp_seconds("window_end"))


def _paginate_window_sizes(
    posts: DataFrame, windows: SlidingWindows, page_size: int
) -> Iterator[dict[int, int]]:
    span_counts = posts.groupBy(*SPAN_COLUMNS).agg(count("post_id").alias("size"))
    sizes = (
        windows.expand(span_counts)
        .groupBy(unix_seconds("window_end").alias("end"))
        .sum("size")
    )
    page = dict(sizes.orderBy("end").take(page_size))
    yield page
    if len(page) == page_size:
        sizes = checkpoint(sizes)
        while page := dict(
            sizes.where(col("end") > max(page)).orderBy("end").take(page_size)
        ):
            yield page


def iter_window_chunks(
    posts: DataFrame, windows: SlidingWindows, max_windows: int = MAX_STRETCH_WINDOWS
) -> Iterator[WindowChunk]:
    """Split materialised ``prepare_windowed_posts`` output into chunks. Always yields at least one, possibly empty."""
    matching = posts.where(col("post_id").isNotNull()).withColumn(
        "arrival_end", col("first_end")
    )
    for sizes in _paginate_window_sizes(posts, windows, max_windows):
        first_end = min(sizes, default=0)
        last_end = max(sizes, default=0)
        pruned = matching.where(
            col("hour").between(first_end // HOUR, (last_end + windows.length) // HOUR)
        )
        yield WindowChunk(windows, clip_spans(pruned, first_end, last_end), sizes)


AnyStretch = TypeVar("AnyStretch", bound=WindowChunk)


def union_chunks(
    chunks: Iterable[AnyStretch], transform: Callable[[AnyStretch], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to each chunk and union the results by appending them to a table in shared staging storage."""
    path = None
    for chunk in chunks:
        df = transform(chunk)
        path = path or new_staging_path(df.sparkSession, "windows")
        df.write.parquet(path, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(path)
