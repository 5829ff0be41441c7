"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

Each fingerprint's Hamming distances to a fixed set of pivots are precomputed. By the triangle inequality, the largest
difference between two fingerprints' pivot distances is a lower bound on the distance between them, so the table alone
prunes nearly all pairs. The remaining candidates are verified with the exact Hamming distance.

Pivot distances cannot serve as a join key, so fingerprints are first partitioned into overlapping tiles of bounded
size, such that every near-duplicate pair shares a tile. Each tile builds its own table and emits a spanning forest of
its matches. Exact duplicates share a fingerprint and are processed only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from chatterscope.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
    union_sets,
)
from chatterscope.llm.frames import (
    ROW_KEY,
    Materializer,
    lookup_documents,
    select_with_row_key,
    scratch,
)
from chatterscope.llm.tasks import make_arrow_udf, slices, to_utf8_bytes
from chatterscope.llm.words import WordSequence
from chatterscope.workspace import stage

FINGERPRINT_BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
NUM_PIVOTS = 32

# Upper limit on the expected number of unrelated fingerprints per cell (blocking bucket).
_CELL_ROWS = 128


def _fingerprint(text: bytes, shingle_words: int) -> int:
    sequence = WordSequence(text.lower())
    if not len(sequence):
        return 0
    hashes = sequence.hashes(min(shingle_words, len(sequence)))
    bit_counts = sum(
        np.unpackbits(chunk.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(0, np.int32)
        for chunk in slices(hashes, 2**16)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def simhash(column: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a signed long: the bits set in more than half of its shingle hashes.

    Only ASCII letters are lowercased. A text shorter than one shingle is a single shingle; a text with no words gives 0.
    """
    return make_arrow_udf(partial(_fingerprint, shingle_words=shingle_words), "long")(
        to_utf8_bytes(column)
    )


def build_blocking_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Build signed bit masks such that any two near-duplicate fingerprints are equal under at least one mask.

    The bits are split into blocks, and each mask omits ``max_distance`` blocks. More blocks produce more and wider
    masks, so this uses the fewest blocks that keep cells small.
    """
    num_blocks = max_distance + 1
    while num_blocks < FINGERPRINT_BITS and num_fingerprints > _CELL_ROWS * 2 ** (
        FINGERPRINT_BITS * (num_blocks - max_distance) / num_blocks
    ):
        num_blocks += 1
    masks = (
        sum(
            1 << bit
            for bit in range(FINGERPRINT_BITS)
            if bit % num_blocks not in omitted
        )
        for omitted in combinations(range(num_blocks), max_distance)
    )
    return np.fromiter(masks, np.uint64).view(np.int64).tolist()


def _build_tiles(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    part_rows: int,
    materialize: Materializer,
) -> DataFrame:
    """Group fingerprints into one tile per cell. Skewed cells are split into parts, with one tile per pair of parts."""
    masks = build_blocking_masks(distinct_fingerprints.count(), max_distance)
    blocking_keys = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    cells = distinct_fingerprints.select(
        "fingerprint", explode(array(*blocking_keys)).alias("cell")
    )
    skewed_cells = materialize(
        cells.groupBy("cell")
        .agg(ceil(count("*") / part_rows).alias("parts"))
        .where("parts > 1")
    )
    num_parts = coalesce("parts", lit(1))
    return (
        cells.join(skewed_cells, "cell", "left")
        .withColumn("own", pmod(xxhash64("fingerprint"), num_parts))
        .withColumn("other", explode(F.sequence(lit(0), num_parts - 1)))
        .groupBy("cell", least("own", "other"), greatest("own", "other"))
        .agg(collect_list("fingerprint").alias("members"))
        .where(size("members") > 1)
        .select("members")
    )


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return the Hamming distances to the pivots, with one row per unsigned fingerprint."""
    pivots = (np.uint64(xxh64_intdigest(b"pivot", seed)) for seed in range(NUM_PIVOTS))
    return np.stack(
        [np.bitwise_count(fingerprints ^ pivot) for pivot in pivots], axis=1
    ).view(np.int8)


def find_candidate_pairs(
    distances: np.ndarray, tile_ids: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row pairs that share a tile and whose pivot distances all differ by at most ``max_distance``.

    Rows are sorted by distance to the first pivot, so pairs pruned by that pivot are never generated.
    """
    sort_keys = tile_ids * 4 * FINGERPRINT_BITS + distances[:, 0]
    order = np.argsort(sort_keys, kind="stable")
    sort_keys = sort_keys[order]
    distances = distances[order]
    neighbor_counts = (
        np.searchsorted(sort_keys, sort_keys + max_distance, side="right")
        - np.arange(len(sort_keys))
        - 1
    )
    rows = np.arange(len(sort_keys))
    for offset in range(1, neighbor_counts.max(initial=0) + 1):
        rows = rows[neighbor_counts[rows] >= offset]
        candidates = rows[
            np.abs(distances[rows] - distances[rows + offset]).max(axis=1)
            <= max_distance
        ]
        yield order[candidates], order[candidates + offset]


def _link_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tiles in slices(batch["members"]):
            members = tiles.flatten().to_numpy()
            unsigned = members.view(np.uint64)
            roots = np.arange(len(members))
            tile_ids = tiles.value_parent_indices().to_numpy()
            for left, right in find_candidate_pairs(
                compute_pivot_distances(unsigned), tile_ids, max_distance
            ):
                is_match = (
                    np.bitwise_count(unsigned[left] ^ unsigned[right]) <= max_distance
                )
                union_sets(roots, left[is_match], right[is_match])
            yield build_star_edges(members, roots)


def group_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, part_rows: int = 1024
) -> DataFrame:
    """Add ``component``: the minimum ``fingerprint`` reachable over edges of Hamming distance at most ``max_distance``.

    ``part_rows`` is half the size of the largest tile and does not affect the result.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"the distance must be from 0 to {FINGERPRINT_BITS - 1} bits")
    with scratch(df.sparkSession, "simhash") as materialize:
        tiles = _build_tiles(
            materialize(df.select("fingerprint").distinct()),
            max_distance,
            part_rows,
            materialize,
        )
        edges = tiles.mapInArrow(
            partial(_link_tiles, max_distance=max_distance), EDGE_SCHEMA
        )
        components = connected_components(edges, materialize).withColumnRenamed(
            "node", "fingerprint"
        )
        grouped = df.join(components, "fingerprint", "left")
        return stage(
            grouped.withColumn("component", coalesce("component", "fingerprint")),
            "simhash-groups",
        )


def _fingerprint_and_group(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    with scratch(docs.sparkSession, "simhash") as materialize:
        fingerprints = select_with_row_key(
            docs, "doc_id", simhash("text", shingle_words).alias("fingerprint")
        )
        return group_fingerprints(materialize(fingerprints), max_distance)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Texts are hashed without truncation. Null and blank texts have fingerprint 0, which is matched like any other.
    Duplicate rows are preserved. Rows with null ids are matched too; ``component_id`` is null if a group has only null ids.
    """
    members = _fingerprint_and_group(
        docs.select("doc_id", "text"), shingle_words, max_distance
    )
    representatives = stage(
        members.groupBy("component").agg(F.min("doc_id").alias("component_id")),
        "simhash-leaders",
    )
    return members.join(representatives, "component").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by ``find_near_duplicate_groups``.

    The row with the minimum id is kept. Null ids sort last, and ties are broken by a hash of the row's content.
    """
    min_key = F.min(struct(col("doc_id").isNull().alias("unnamed"), *ROW_KEY)).alias(
        "first"
    )
    representatives = (
        _fingerprint_and_group(docs, shingle_words, max_distance)
        .groupBy("component")
        .agg(min_key)
    )
    return lookup_documents(
        docs,
        representatives.select(*(col("first")[name].alias(name) for name in ROW_KEY)),
    )
