"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from chatterscope.llm.tasks import cache_per_worker, slices, to_utf8_bytes

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)

# Approximate cache size limit per worker, and the estimated Python overhead per cached word.
_CACHE_BYTES = 160 * 2**20
_ENTRY_BYTES = 120

# UTF-8 lead bytes of combining diacritical marks. How a mark composes with the preceding letter depends on case.
_COMBINING_MARK_BYTES = (b"\xcc", b"\xcd")

# Lowercase letters of the Latin, Greek and Cyrillic blocks. None of them composes with an adjacent letter.
_LOWERCASE_LETTERS = [
    letter for letter in map(chr, range(0x530)) if unicodedata.category(letter) == "Ll"
]


class TextEncoder:
    """Encodes the full text in one call. Works with any tokenizer."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, text: bytes) -> bytes:
        ids = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids
        return np.array(ids, ID_TYPE).tobytes()


class _WordCache(dict):
    """Caches token ids by word. All entries are evicted once the size limit is exceeded."""

    def __init__(self, encode: Callable[[bytes], bytes]):
        super().__init__()
        self._encode, self._held_bytes = encode, 0

    def __missing__(self, word: bytes) -> bytes:
        if self._held_bytes > _CACHE_BYTES:
            self.clear()
            self._held_bytes = 0
        ids = self[word] = self._encode(word)
        self._held_bytes += len(word) + len(ids) + _ENTRY_BYTES
        return ids


def _compile_word_pattern(
    letters: str, punct_chars: str, special_tokens: list[str]
) -> re.Pattern | None:
    """Compile a regex for letters with trailing punctuation, or return None if a match could contain a special token."""
    if not letters or not punct_chars:
        return None
    pattern = re.compile(f"([{letters}]+)([{re.escape(punct_chars)}]*)")
    return (
        None
        if any(pattern.fullmatch(letters[0] + token) for token in special_tokens)
        else pattern
    )


class WordEncoder(TextEncoder):
    """Encodes each distinct word once. Matches ``TextEncoder`` if the tokenizer splits on whitespace and discards it.

    If the tokenizer lowercases text or splits a letter from a following comma or period, that step is applied up front,
    which halves the number of distinct words. A run of letters that the pre-tokenizer would not split is passed
    directly to the subword model, which takes a quarter of the time.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._known = _WordCache(self._encode_word)
        self._subwords = self._tokenizer.model.tokenize
        self._folds_case = self._parts("A") == ["a"]
        split_punctuation = "".join(
            char for char in punctuation if self._parts(f"a{char}") == ["a", char]
        )
        self._marks = [
            (re.compile(rf"[{char}](?<=[a-z][{char}])".encode()), f" {char}".encode())
            for char in ",."
            if char in split_punctuation
        ]
        special_tokens = [
            token.content.lower()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._delicate = [*map(str.encode, special_tokens), *_COMBINING_MARK_BYTES]
        self._spellings = dict(self._letter_spellings())
        self._plain_word = _compile_word_pattern(
            "".join(map(chr, self._spellings)), split_punctuation, special_tokens
        )

    def _parts(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text, returning the inputs to the subword model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _letter_spellings(self) -> Iterator[tuple[int, str]]:
        """Yield the code point and normalized form of each lowercase letter that does not split a word."""
        for letter in _LOWERCASE_LETTERS:
            parts = self._parts(letter)
            if len(parts) == 1 and self._parts(f"a{letter}a") == [f"a{parts[0]}a"]:
                yield ord(letter), parts[0]

    def _encode_word(self, word: bytes) -> bytes:
        word_match = self._plain_word and self._plain_word.fullmatch(
            word.decode(errors="replace")
        )
        if not word_match:
            return super().encode(word)
        letters, punct_chars = word_match.groups()
        if punct_chars:
            return self._known[letters.encode()] + self._known[punct_chars.encode()]
        subwords = self._subwords(letters.translate(self._spellings))
        return b"".join(
            [subword.id.to_bytes(ID_TYPE.itemsize, "little") for subword in subwords]
        )

    def _simplified(self, text: bytes) -> bytes:
        lowercased = text.lower()
        if any(substring in lowercased for substring in self._delicate):
            return text
        text = lowercased if self._folds_case else text
        for pattern, replacement in self._marks:
            text = pattern.sub(replacement, text)
        return text

    def encode(self, text: bytes) -> bytes:
        words = self._simplified(text).split()
        return b"".join(
            b"".join(map(self._known.__getitem__, chunk))
            for chunk in slices(words, 2**14)
        )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    encoder: Callable[[], TextEncoder],
    capacity: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    encode = encoder().encode
    end_bytes = np.array(end_id, ID_TYPE).tobytes()
    bytes_per_id = ID_TYPE.itemsize
    for batch in batches:
        for chunk in slices(batch):
            pieces = [
                (
                    doc_id,
                    piece_index,
                    piece_index * capacity,
                    len(ids) // bytes_per_id,
                    ids,
                )
                for doc_id, text in zip(
                    chunk["doc_id"].to_pylist(), chunk["text"].to_pylist()
                )
                for piece_index, ids in enumerate(
                    slices(encode(text) + end_bytes, capacity * bytes_per_id)
                )
            ]
            yield pa.record_batch(list(zip(*pieces)), schema=_PIECE_SCHEMA)


def tokenize_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize documents into pieces with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (``ID_TYPE`` bytes).

    ``end_id`` is appended to each document, so a null or empty document yields only that id. Only documents with more
    than ``capacity`` ids are split, into full pieces and a remainder. Duplicate rows and rows with null ids each
    produce their own pieces. Other columns are dropped.

    ``tokenizer_file`` is a ``tokenizers`` JSON file and only needs to exist on the driver. ``word_by_word``
    is several times faster, but requires a tokenizer that splits on whitespace and discards it.
    """
    if capacity < 1:
        raise ValueError("a sequence needs room for at least one token")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(
        docs.sparkSession,
        partial(WordEncoder if word_by_word else TextEncoder, tokenizer_json),
    )
    return docs.select(col("doc_id").cast("long"), to_utf8_bytes("text")).mapInArrow(
        partial(
            _tokenize_batches, encoder=get_encoder, capacity=capacity, end_id=end_id
        ),
        "doc_id long, piece int, start long, length long, ids binary",
    )
