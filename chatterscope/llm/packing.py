"""Pack document pieces into as few training sequences as possible, without splitting them further.

Pieces are hash-partitioned into batches of a fixed target size, so each batch reflects the corpus's length
distribution. Each batch is packed by bin completion. Batching adds less than one sequence of overhead per batch.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from chatterscope.llm.bin_completion import complete_bins
from chatterscope.workspace import stage

_PIECE_COLUMNS = ("doc_id", "piece", "start", "length")

# Duplicate rows are salted in groups of at most this size, so a heavily duplicated row does not skew one batch.
_BUNDLE_ROWS = 64


def _pack_batch(batch: pa.Table, capacity: int, steps_per_piece: int) -> pa.Table:
    base_sequence_id = batch["batch"][0].as_py() << 32
    batch = batch.sort_by("lot")
    pieces = batch.take(np.repeat(np.arange(len(batch)), batch["copies"].to_numpy()))
    lengths = pieces["length"].to_pylist()
    rows_by_length = defaultdict(list)
    for row, length in enumerate(lengths):
        rows_by_length[length].append(row)
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for bin_index, bin_lengths in enumerate(
        complete_bins(lengths, capacity, steps_per_piece * max(len(lengths), 1024))
    ):
        for length, offset in zip(bin_lengths, accumulate(bin_lengths, initial=0)):
            row = rows_by_length[length].pop()
            sequence_ids[row], offsets[row] = base_sequence_id + bin_index, offset
    pieces = pieces.drop_columns(["copies", "lot", "batch"])
    return pieces.append_column("sequence_id", pa.array(sequence_ids)).append_column(
        "offset", pa.array(offsets)
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    carry: Sequence[str] = ("ids",),
    batch_pieces: int = 4096,
    steps_per_piece: int = 25,
) -> DataFrame:
    """Assign each row from ``tokenize_documents`` a ``sequence_id`` and a contiguous, zero-based ``offset`` within it.

    Input columns other than id, piece, start and length are dropped unless listed in ``carry``. Duplicate rows are
    all packed, ids may be null, and rows without tokens are dropped. Ties are broken by row hash, so the result does
    not depend on partitioning. ``steps_per_piece`` bounds the search; at the limit, the best packing found so far is
    used, which includes every piece and is never worse than best-fit decreasing.
    """
    columns = [*_PIECE_COLUMNS, *carry]
    piece_counts = stage(
        pieces.where("length > 0").groupBy(*columns).agg(count("*").alias("copies")),
        "pieces",
    )
    n_batches = max(
        1, math.ceil((piece_counts.agg(F.sum("copies")).first()[0] or 0) / batch_pieces)
    )
    salted = piece_counts.withColumn(
        "skipped", explode(sequence(lit(0), col("copies") - 1, lit(_BUNDLE_ROWS)))
    )
    batched = salted.select(
        *columns,
        least(col("copies") - col("skipped"), lit(_BUNDLE_ROWS)).alias("copies"),
        xxhash64(*columns, "skipped").alias("lot"),
    ).withColumn("batch", pmod("lot", lit(n_batches)))
    schema = (
        piece_counts.select(*columns)
        .schema.toNullable()
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return batched.groupBy("batch").applyInArrow(
        lambda batch: _pack_batch(batch, capacity, steps_per_piece), schema
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its ``ids`` as bytes and its ordered ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
