import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from chatterscope.llm import simhash
from chatterscope.llm.components import EDGE_SCHEMA, connected_components
from chatterscope.llm.frames import scratch
from chatterscope.llm.queries import near_duplicates
from tests.llm.support import (
    corpus,
    make_document,
    make_edge_case_documents,
    sort_tuples,
    random_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import records, collect_sorted_tuples


def signed(value):
    return (value ^ 2**63) - 2**63


def fingerprint(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, min(len(words), 1)))
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in starts], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(fingerprints, max_distance=4):
    """Map each fingerprint to its connected component by checking the Hamming distance of every pair."""
    components = {value: {value} for value in fingerprints}
    for left, right in combinations(components, 2):
        if (left ^ right).bit_count() <= max_distance and components[
            left
        ] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def expected_components(rows):
    fingerprints = [fingerprint(row["text"]) for row in rows]
    components = find_connected_components(fingerprints)
    doc_fingerprints = [
        (row["doc_id"], value)
        for row, value in zip(rows, fingerprints)
        if row["doc_id"] is not None
    ]
    for row, value in zip(rows, fingerprints):
        yield row["doc_id"], value, min(
            (
                doc_id
                for doc_id, other in doc_fingerprints
                if other in components[value]
            ),
            default=None,
        )


def flip_bits(rng, value, n_flips, among=64):
    return value ^ sum(1 << bit for bit in rng.sample(range(among), n_flips))


@pytest.mark.parametrize("count", [1, 10**6, 10**9, 10**11])
def test_similar_fingerprints_share_blocking_key_at_any_corpus_size(count):
    rng = random.Random(count)
    masks = simhash.build_blocking_masks(count, 4)
    assert len(masks) <= 70
    assert all(
        any(not diff_bits & mask for mask in masks)
        for diff_bits in (flip_bits(rng, 0, 4) for _ in range(2000))
    )


def test_pivot_filter_prunes_most_distant_pairs_without_false_negatives():
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    fingerprints += [flip_bits(rng, value, 4) for value in fingerprints]
    candidates = simhash.find_candidate_pairs(
        simhash.compute_pivot_distances(np.array(fingerprints, np.uint64)),
        np.zeros(600, np.int64),
        4,
    )
    pairs = {
        frozenset(pair)
        for left, right in candidates
        for pair in zip(left.tolist(), right.tolist())
    }
    assert pairs >= {frozenset((i, i + 300)) for i in range(300)} and len(pairs) < 310


def test_grouping_matches_brute_force_on_chains_and_dense_clusters(spark, distributed):
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64)]
    for _ in range(200):
        fingerprints.append(
            flip_bits(rng, fingerprints[-1], rng.choice([3, 4, 4, 4, 4, 4, 5]))
        )
    fingerprints += [
        flip_bits(rng, fingerprints[0], rng.randint(0, 12), among=24)
        for _ in range(400)
    ]
    df = spark.createDataFrame(
        [(signed(value),) for value in fingerprints], "fingerprint long"
    )
    components = find_connected_components(fingerprints)
    expected = sorted(
        (signed(value), min(map(signed, components[value]))) for value in fingerprints
    )
    assert (
        collect_sorted_tuples(simhash.group_fingerprints(df, part_rows=8)) == expected
    )


def test_long_path_forms_single_component(spark, distributed):
    nodes = random.Random(2).sample(range(3000), 3000)
    edges = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (-1, -2), (-2, -1), (-2, -2)], EDGE_SCHEMA
    )
    with scratch(spark, "test") as materialize:
        assert collect_sorted_tuples(connected_components(edges, materialize)) == [
            (-2, -2),
            (-1, -2),
            *((node, 0) for node in range(3000)),
        ]


def test_query_matches_brute_force(spark, medium_dir):
    rows = read_parquet_rows(medium_dir, "documents")
    expected = [
        (doc_id, f"{value:016x}", min_doc_id)
        for doc_id, value, min_doc_id in expected_components(rows)
    ]
    assert collect_sorted_tuples(near_duplicates(spark, medium_dir)) == sort_tuples(
        expected
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    near_duplicate_rows = [
        make_document(4, random_text("long", 30_000).upper() + " more"),
        make_document(None, random_text("reused id", 45)),
    ]
    rows = make_edge_case_documents() + near_duplicate_rows
    docs = with_conflicting_columns(corpus(spark, rows))
    expected = [
        (doc_id, signed(value), min_doc_id)
        for doc_id, value, min_doc_id in expected_components(rows)
    ]
    assert collect_sorted_tuples(
        simhash.find_near_duplicate_groups(docs)
    ) == sort_tuples(expected)
    representatives = {
        (row["doc_id"], row["text"])
        for row, (doc_id, _, min_doc_id) in zip(rows, expected)
        if doc_id == min_doc_id
    }
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and collect_sorted_tuples(
        deduplicated, "doc_id", "text"
    ) == sort_tuples(representatives)


def test_empty_table(spark):
    assert records(simhash.find_near_duplicate_groups(corpus(spark, []))) == []
