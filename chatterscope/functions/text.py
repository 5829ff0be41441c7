"""Text decoding, cleaning and term hashing.

The *live* cleaner prepares posts for clustering. The *corpus* cleaner prepares the offline corpus: it keeps stop words
and slashes, and removes entire URLs.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    btrim,
    lit,
    lower,
    make_valid_utf8,
    pmod,
    replace,
    split,
    transform,
    when,
)

DEFAULT_BUCKETS = 500

# Characters that each cleaner removes or replaces, and the marker both use to detect URLs.
PUNCTUATION = "@#.,!?:"
LIVE_REPLACEMENTS = {"\n": " ", "%": " percent", "/": " slash ", "-": " hyphen "}
CORPUS_REPLACEMENTS = {"\n": " ", "%": " percent ", "-": " hyphen "}
URL_MARKER = "https"

# ASCII whitespace, U+0000 to U+0020, and the characters with Unicode's White_Space property.
ASCII_WHITE_SPACE = "\t\n\v\f\r "
PADDING = "".join(map(chr, range(0x21)))
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid byte or truncated sequence with U+FFFD."""
    return make_valid_utf8(payload.cast("string"))


def trim_padding(text: Column) -> Column:
    """Trim leading and trailing spaces and control characters."""
    return btrim(text, lit(PADDING))


def is_one_of(column: Column, values: Iterable[str]) -> Column:
    """Test membership like ``isin``, avoiding its several Py4J calls per element on long lists."""
    return Column(column._jc.isInCollection(list(values)))


def _replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    # ``replace`` operates on bytes, so chaining it is cheaper than one ``translate`` or regular expression.
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def _normalise_and_split(text: Column, replacements: Mapping[str, str]) -> Column:
    return split(
        lower(_replace_all(text, {**dict.fromkeys(PUNCTUATION, ""), **replacements})),
        " ",
    )


def _trim_tokens(tokens: Column, trim_chars: str, text: Column) -> Column:
    """Trim the space-delimited tokens of ``text``. Trimming is expensive, so skip it for printable ASCII text."""
    trimmed = transform(tokens, lambda token: btrim(token, lit(trim_chars)))
    return when(text.rlike(r"\A[ -~]*+\z"), tokens).otherwise(trimmed)


def clean_post(text: Column, stopwords: Sequence[str]) -> Column:
    """Apply the live cleaner: normalise characters, then remove URL prefixes and stop words."""
    tokens = _trim_tokens(_normalise_and_split(text, LIVE_REPLACEMENTS), PADDING, text)
    filtered_tokens = F.filter(
        tokens,
        lambda token: ~is_one_of(token, ["", *stopwords])
        & ~token.startswith(URL_MARKER),
    )
    return array_join(filtered_tokens, " ")


def split_at_white_space(text: Column) -> Column:
    """Split on each ASCII whitespace character, keeping empty tokens."""
    return split(text, r"\s")


def tokenize_post(text: Column, stopwords: Sequence[str]) -> Column:
    """Clean a post and split it into terms. Empty text yields a single empty term."""
    return split_at_white_space(clean_post(text, stopwords))


def distinct_words(terms: Column) -> Column:
    """Return the distinct non-empty terms."""
    return array_remove(array_distinct(terms), "")


def term_bucket(term: Column, num_buckets: int = DEFAULT_BUCKETS) -> Column:
    """Hash a term to a bucket using Murmur3 with seed 42, as in MLlib's RDD-based ``HashingTF`` on the JVM."""
    if num_buckets < 1:
        raise ValueError("there must be at least one hash bucket")
    return pmod(F.hash(term), lit(num_buckets))


def term_buckets(terms: Column, num_buckets: int = DEFAULT_BUCKETS) -> Column:
    """Hash each term to a bucket, keeping duplicates. The result is a sparse form of a post's term counts."""
    return transform(terms, lambda term: term_bucket(term, num_buckets))


def clean_corpus_text(text: Column) -> Column:
    """Apply the corpus cleaner: remove tokens that contain a URL, then normalise characters."""
    tokens = F.filter(split(text, " "), lambda token: ~token.contains(URL_MARKER))
    stripped = array_join(_trim_tokens(tokens, WHITE_SPACE, text), " ")
    return array_join(
        array_remove(_normalise_and_split(stripped, CORPUS_REPLACEMENTS), ""), " "
    )
