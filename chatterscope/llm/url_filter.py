"""Allow or block URLs using explicit rules, falling back to boosted trees over lexical features."""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    length,
    lit,
    log1p,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
)

from chatterscope.llm.boosting import BoostedTrees, fit_trees
from chatterscope.llm.frames import (
    left_join_on_key,
    unique_column_name,
    with_struct_fields,
)
from chatterscope.llm.words import evaluate_once
from chatterscope.workspace import stage

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Pseudo-count that smooths each suffix's block rate towards 0.5, so that rare suffixes have little influence.
_SUFFIX_PRIOR = 20


class Rule(NamedTuple):
    """A verdict for the paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees and a lookup table of per-``suffix`` ``statistics`` from the labelled URLs."""

    trees: BoostedTrees
    suffixes: DataFrame


def _url() -> Column:
    return coalesce("url", lit(""))


def _host() -> Column:
    return translate(
        regexp_extract(_url(), _URL_PARTS_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def _path() -> Column:
    return regexp_extract(_url(), _URL_PARTS_PATTERN, 2)


def _suffix() -> Column:
    """Return the last label of the host, without the port."""
    return substring_index(substring_index(_host(), ".", -1), ":", 1)


def _count(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return acc + evaluate_once(probability, lambda p: -p * log2(p))

    return aggregate(
        array_remove(array_distinct(split(text, "")), ""), lit(0.0), add_entropy_term
    )


def lexical_features() -> dict[str, Column]:
    """Return feature expressions derived only from the ``url`` string."""
    url = _url()
    host = _host()
    path = _path()
    query = regexp_extract(_url(), _URL_PARTS_PATTERN, 3)
    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": _count(host, r"[^.]+"),
        "path_depth": _count(path, r"[^/]+"),
        "digit_ratio": _count(url, "[0-9]") / greatest(length(url), lit(1)),
        "host_digit_ratio": _count(host, "[0-9]") / greatest(length(host), lit(1)),
        "host_hyphens": _count(host, "-"),
        "escapes": _count(url, "[%@]"),
        "entropy": evaluate_once(url, _entropy),
        "host_entropy": evaluate_once(host, _entropy),
        "parameters": _count(query, "[^&;]+"),
        "suffix_length": length(_suffix()),
        "extension_length": length(regexp_extract(path, r"\.([^./]*)\z", 1)),
    }


def _feature_vector(statistics: Column) -> Column:
    url_count, blocked_count = (
        coalesce(statistics[name], lit(0)) for name in ("urls", "blocked")
    )
    suffix_features = log1p(url_count), (blocked_count + _SUFFIX_PRIOR / 2) / (
        url_count + _SUFFIX_PRIOR
    )
    return array(
        *(
            feature.cast("double")
            for feature in (*lexical_features().values(), *suffix_features)
        )
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def train_url_model(labelled: DataFrame, max_examples: int = 50_000) -> UrlModel:
    """Train on rows of ``url`` and a boolean ``blocked``, dropping duplicates and rows with nulls.

    Suffix statistics cover all rows. The trees are fitted on at most ``max_examples`` of them, sampled by hash.
    """
    examples = (
        labelled.select("url", col("blocked").cast("boolean")).dropna().distinct()
    )
    statistics = struct(
        count("*").alias("urls"), count_if("blocked").alias("blocked")
    ).alias("statistics")
    suffixes = stage(
        examples.groupBy(_suffix().alias("suffix")).agg(statistics), "url-suffixes"
    )
    sampled = examples.orderBy(xxhash64("url"), "url", "blocked").limit(max_examples)
    train = (
        left_join_on_key(sampled.repartition("url"), suffixes, {"suffix": _suffix()})
        .select(
            xxhash64("url", "blocked").alias("lot"),
            _feature_vector(col("statistics")).alias("x"),
            "blocked",
        )
        .toArrow()
        .sort_by("lot")
    )
    return UrlModel(
        fit_trees(_to_matrix(train["x"].combine_chunks()), train["blocked"].to_numpy()),
        suffixes,
    )


def score_urls(pages: DataFrame, model: UrlModel) -> DataFrame:
    """Add ``block_score``, the model's probability that the ``url`` should be blocked."""
    trees = model.trees
    features_col = unique_column_name(pages, "features")

    @arrow_udf("double")
    def predict(vectors: pa.Array) -> pa.Array:
        return pa.array(trees.predict(_to_matrix(vectors)))

    enriched = left_join_on_key(
        pages,
        model.suffixes.withColumnRenamed("statistics", features_col),
        {"suffix": _suffix()},
    )
    # Spark cannot pass nested lambdas to a Python UDF. Exploding a one-element array keeps them in a separate plan node.
    enriched = enriched.withColumn(
        features_col, explode(array(_feature_vector(col(features_col))))
    )
    return enriched.withColumn("block_score", predict(features_col)).drop(features_col)


def apply_rules(pages: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` and its ``verdict``; the last two are null if none matches.

    A null URL, or one without ``://``, has an empty host and path. Ties in rule length go to the first rule listed.
    """
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    no_match = lit(None).cast("struct<rule string, verdict string>")
    return with_struct_fields(
        pages.withColumns({"host": _host(), "path": _path()}),
        coalesce(*rule_matches, no_match),
    )


def classify_urls(
    pages: DataFrame, rules: Iterable[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add the columns of ``apply_rules`` and ``score_urls``, blocking unmatched URLs that score above ``threshold``.

    Each row is classified independently by its full URL, and null is scored as the empty string. A score equal to the
    threshold is allowed, so a model trained on an empty dataset blocks nothing.
    """
    model_verdict = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return apply_rules(score_urls(pages, model), rules).withColumn(
        "verdict", coalesce("verdict", model_verdict)
    )
