"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chatterscope.plans import (
    accounts,
    corpus,
    corpus_topics,
    feed,
    hashtags,
    snapshots,
    terms,
    trending,
    window_topics,
)

_MODULES = (
    trending,
    window_topics,
    corpus_topics,
    feed,
    terms,
    hashtags,
    corpus,
    accounts,
    snapshots,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}
