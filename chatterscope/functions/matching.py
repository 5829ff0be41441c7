"""Strict and lenient keyword matching. Keywords are matched literally, and null text never matches.

*Strict* matching is case-sensitive: the keyword must be delimited by ASCII whitespace or the ends of the raw text.
*Lenient* matching is a substring search for the lower-cased keyword in the output of the corpus cleaner.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    concat,
    exists,
    from_json,
    greatest,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    when,
)

from chatterscope.functions.text import (
    ASCII_WHITE_SPACE,
    is_one_of,
    split_at_white_space,
)

# With up to this many phrases, a substring search for each one is a cheap pre-filter.
_PHRASE_LOOKUP_THRESHOLD = 32


def _array_literal(values: Iterable[str]) -> Column:
    # Use a single JSON string that Spark constant-folds, instead of one expression per element.
    return from_json(lit(json.dumps(list(values))), "array<string>")


def _match_phrases(text: Column, keywords: Sequence[str]) -> Column:
    """Find multi-word keywords by looking up the text's n-grams of each phrase length in a hash set."""
    phrases = sorted(
        {
            keyword
            for keyword in keywords
            if not set(keyword).isdisjoint(ASCII_WHITE_SPACE)
        }
    )
    if not phrases:
        return _array_literal([])
    separator_counts = sorted(
        {len(re.findall(r"\s+", phrase, re.ASCII)) for phrase in phrases}
    )
    ngrams = [
        regexp_extract_all(text, lit(rf"(?<!\S)(?=(\S++(?:\s++\S++){{{count}}}))"), 1)
        for count in separator_counts
    ]
    matches = F.filter(concat(*ngrams), lambda ngram: is_one_of(ngram, phrases))
    if len(phrases) > _PHRASE_LOOKUP_THRESHOLD:
        return matches
    return when(greatest(lit(False), *map(text.contains, phrases)), matches).otherwise(
        _array_literal([])
    )


def names_keyword(text: Column, keywords: Sequence[str]) -> Column:
    """Return whether the text has a strict match for any keyword."""
    has_word_match = exists(
        split_at_white_space(text), lambda word: is_one_of(word, keywords)
    )
    # On booleans, ``greatest`` acts as an OR that treats null as false.
    return greatest(
        lit(False), has_word_match, size(_match_phrases(text, keywords)) > 0
    )


def named_keywords(text: Column, keywords: Sequence[str]) -> Column:
    """Return the distinct keywords with a strict match, sorted by code point. Each is matched independently."""
    word_matches = F.filter(
        split_at_white_space(text), lambda word: is_one_of(word, keywords)
    )
    return sort_array(array_union(word_matches, _match_phrases(text, keywords)))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``func`` references it once per keyword."""
    return transform(array(value), func)[0]


def contained_keywords(clean_text: Column, keywords: Sequence[str]) -> Column:
    """Return the keywords with a lenient match, in their original case and sorted by code point."""
    distinct_keywords = sorted(set(keywords))
    originals = _array_literal(distinct_keywords)
    lowercased = _array_literal(map(str.lower, distinct_keywords))
    return _evaluate_once(
        clean_text,
        lambda text: F.filter(originals, lambda _, i: text.contains(lowercased[i])),
    )


def contains_keyword(clean_text: Column, keywords: Sequence[str]) -> Column:
    """Return whether the text has a lenient match for any keyword."""
    lowercased = _array_literal(sorted({keyword.lower() for keyword in keywords}))
    return _evaluate_once(
        clean_text,
        lambda text: text.isNotNull()
        & exists(lowercased, lambda keyword: text.contains(keyword)),
    )
