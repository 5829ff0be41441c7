import os
import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import chain, cycle
from string import punctuation

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chatterscope.llm import tokens
from chatterscope.llm.bin_completion import (
    best_fit_decreasing,
    complete_bins,
    lower_bound,
)
from chatterscope.llm.packing import assemble_sequences, pack_pieces
from chatterscope.llm.queries import VOCABULARY, packed_sequences, sequence_layout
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


def get_tokenizer_path(name=VOCABULARY):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name=VOCABULARY):
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def word_encoder():
    return tokens.WordEncoder(tokenizer().to_str())


def encode_text(text, name=VOCABULARY):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def min_bin_count(lengths, capacity):
    """Compute the optimal bin count by dynamic programming over subsets, tracking (bins used, last bin load)."""
    best = [(0, capacity)]
    for subset in range(1, 2 ** len(lengths)):
        transitions = (
            (*best[subset ^ 1 << i], length)
            for i, length in enumerate(lengths)
            if subset >> i & 1
        )
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for n, load, size in transitions
            )
        )
    return best[-1][0]


def assert_layout(layout, rows):
    expected = []
    for row in rows:
        token_ids = np.array([*encode_text(row["text"]), 1], "<u4")
        for piece, start in enumerate(range(0, len(token_ids), 4096)):
            chunk = token_ids[start : start + 4096]
            expected.append(
                (row["doc_id"], piece, start, len(chunk), zlib.crc32(chunk.tobytes()))
            )
    actual = collect_sorted_tuples(
        layout,
        "sequence_id",
        "offset",
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
    )
    assert sort_tuples(row[2:] for row in actual) == sort_tuples(expected)
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, *_, length, _ in actual:
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= 4096
    assert len(sequence_lengths) == lower_bound([piece[3] for piece in expected], 4096)


def test_bin_completion_is_optimal_and_improves_on_best_fit():
    rng, n_improved = random.Random(0), 0
    for _ in range(300):
        lengths = [
            rng.randint(*rng.choice([(1, 30), (6, 15)]))
            for _ in range(rng.randint(0, 10))
        ]
        bins = complete_bins(lengths, 30, steps=10**6)
        assert sorted(chain(*bins)) == sorted(lengths) and all(
            sum(items) <= 30 for items in bins
        )
        assert lower_bound(lengths, 30) <= len(bins) == min_bin_count(lengths, 30)
        n_improved += len(bins) < len(best_fit_decreasing(lengths, 30))
    assert n_improved > 0


@pytest.mark.parametrize("steps", [0, 50, 5_000, 50_000])
def test_packs_all_items_when_step_limit_is_reached(steps):
    rng = random.Random(1)
    lengths = [rng.randint(700, 1700) for _ in range(2000)]
    bins = complete_bins(lengths, 4096, steps)
    baseline = len(best_fit_decreasing(lengths, 4096))
    assert sorted(chain(*bins)) == sorted(lengths) and max(map(sum, bins)) <= 4096
    assert len(bins) <= (0.98 * baseline if steps >= 50_000 else baseline)


FRAGMENTS = [
    "A",
    "J",
    "ab",
    "é",
    "Σ",
    "İ",
    "\u030c",
    ",",
    ".",
    ")",
    "'s",
    "'",
    "1",
    " ",
    "\n",
    "\u00a0",
    "\x1c",
    "😀",
]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>", "<|ENDOFTEXT|>"])).map(
        "".join
    )
    | st.text()
)
def test_word_encoder_matches_tokenizer(text):
    assert np.frombuffer(
        word_encoder().encode(text.encode()), "<u4"
    ).tolist() == encode_text(text)


def test_word_encoder_matches_tokenizer_on_letters_and_trailing_punctuation():
    pairs = zip(map(chr, range(0x21, 0x600)), cycle(punctuation))
    text = " ".join(
        f"{char} {char}{char}{punct} wa{char}ng{punct}{punct}. é{punct}{char}"
        for char, punct in pairs
    )
    for word in text.split(" "):
        assert np.frombuffer(
            word_encoder().encode(word.encode()), "<u4"
        ).tolist() == encode_text(word)


@pytest.mark.parametrize("added", ["ell", "!?", "o!"])
def test_matches_added_token_inside_word(added):
    extended_tokenizer = Tokenizer.from_str(tokenizer().to_str())
    extended_tokenizer.add_special_tokens([added])
    actual = tokens.WordEncoder(extended_tokenizer.to_str()).encode(b"hello!?")
    assert (
        np.frombuffer(actual, "<u4").tolist()
        == extended_tokenizer.encode("hello!?", add_special_tokens=False).ids
    )


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 1000)
    assert np.frombuffer(
        word_encoder().encode(random_text(0, 200).encode()), "<u4"
    ).tolist() == encode_text(random_text(0, 200))


def test_query_packs_every_document(spark, small_dir):
    assert_layout(
        packed_sequences(spark, small_dir), read_parquet_rows(small_dir, "documents")
    )


def test_packs_all_edge_case_rows(spark):
    rows = (
        make_edge_case_documents()
        + [make_document(5, "same")] * 200
        + [make_document(6, "a " * 4095), make_document(7, "a " * 4096)]
    )
    assert_layout(sequence_layout(with_conflicting_columns(corpus(spark, rows))), rows)


def test_document_tokens_round_trip_through_assembled_sequences(spark, distributed):
    name = "byte_bpe_50k.json"
    rows = [make_document(i, random_text(i, i % 9)) for i in range(60)]
    pieces = tokens.tokenize_documents(
        corpus(spark, rows), get_tokenizer_path(name), capacity=64, end_id=50256
    )
    restored = {}
    for sequence in records(
        assemble_sequences(pack_pieces(pieces, 64, batch_pieces=16))
    ):
        chunks = np.split(
            np.frombuffer(sequence["ids"], "<u4"), sequence["offsets"][1:]
        )
        assert sum(map(len, chunks)) <= 64
        restored |= {
            doc_id: chunk.tolist() for doc_id, chunk in zip(sequence["doc_ids"], chunks)
        }
    assert restored == {
        row["doc_id"]: [*encode_text(row["text"], name), 50256] for row in rows
    }


def test_empty_table(spark):
    assert records(sequence_layout(corpus(spark, []))) == []
