"""Word tokenization and n-gram hashing, as column expressions and for use in executor tasks.

A word is a run of characters other than the six ASCII whitespace characters.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Matches the seed of Spark's built-in xxhash64.
HASH_SEED = 42


def split_words(text: Column | str) -> Column:
    """Split text into words, returning an empty array for null."""
    return array_remove(split(coalesce(text, lit("")), WHITESPACE_PATTERN), "")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it per element."""
    return transform(array(value), lambda x: func(x))[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 to ``count`` (exclusive)."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def window_hashes(tokens: Column, width: int) -> Column:
    """Return a 64-bit hash of each sliding window of ``width`` tokens, in order."""
    return evaluate_once(
        transform(tokens, lambda token: xxhash64(token)),
        lambda hashes: transform(
            index_range(size(hashes) - width + 1),
            lambda start: xxhash64(
                *(hashes[start + offset] for offset in range(width))
            ),
        ),
    )


class WordSequence:
    """A tokenized UTF-8 text that supports slicing and hashing ranges of words joined by single spaces."""

    def __init__(self, text: bytes):
        self._joined = b" ".join([*text.split(), b""])
        self._ends = np.flatnonzero(np.frombuffer(self._joined, np.uint8) == ord(" "))
        self._starts = np.concatenate(([0], self._ends + 1))

    def __len__(self) -> int:
        return len(self._ends)

    def between(self, start: int, stop: int) -> bytes:
        return self._joined[self._starts[start] : self._ends[stop - 1]]

    def hashes(self, width: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return signed XXH64 hashes of the ``width``-word windows starting at positions ``start`` to ``stop - 1``."""
        ends = self._ends[width - 1 :][start:stop]
        windows = map(
            self._joined.__getitem__, map(slice, self._starts[start:].data, ends.data)
        )
        return np.fromiter(
            map(xxh64_intdigest, windows, repeat(HASH_SEED)), np.uint64, len(ends)
        ).view(np.int64)
