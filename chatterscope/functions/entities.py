"""Extract hashtags from text, and parse and format hashtag and mention lists serialised as ``['a', 'B']``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    when,
)

# Matches a "#" followed by letters, numbers or underscores and not preceded by one. The non-BMP letter makes Java's
# lookbehind step by code point instead of by UTF-16 code unit, so surrogate pairs are not split.
_HASHTAG = "#(?<![\\p{L}\\p{N}_\U00010000]#)([\\p{L}\\p{N}_]++)"

_QUOTED_NAME = r"""'([^'"\\]++)'"""
_NAME_LIST = rf"\A\[(?:{_QUOTED_NAME}(?:, {_QUOTED_NAME})*+)?\]\z"


def hashtag_names(text: Column) -> Column:
    """Extract lower-cased hashtags from text, preserving order and duplicates."""
    return transform(regexp_extract_all(text, lit(_HASHTAG), 1), lower)


def parse_name_list(serialised: Column) -> Column:
    """Parse a serialised list into an array of names, or null if it is malformed."""
    return when(
        serialised.rlike(_NAME_LIST),
        regexp_extract_all(serialised, lit(_QUOTED_NAME), 1),
    )


def format_name_list(names: Column) -> Column:
    """Serialise an array of names, preserving case, order and duplicates."""
    quoted = concat(lit("['"), array_join(names, "', '"), lit("']"))
    return when(size(names) > 0, quoted).otherwise("[]")


def normalise_name_list(serialised: Column) -> Column:
    """Return the distinct names in a serialised list, sorted by code point and joined with ``|``."""
    return array_join(sort_array(array_distinct(parse_name_list(serialised))), "|")


def parse_lowercase_names(serialised: Column) -> Column:
    """Return the distinct lower-cased names in a serialised list, or null if it is malformed."""
    return array_distinct(transform(parse_name_list(serialised), lower))
