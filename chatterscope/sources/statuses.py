"""Parse and deduplicate crawled statuses: JSON documents that may be malformed or fetched more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    max_by,
    sha1,
    struct,
    when,
)

STATUS_FIELDS = (
    "account",
    "created_at",
    "retweet",
    "hash_tags",
    "user_mentions",
    "tweet",
)

_SENTINEL = "chatterscope_seal"
# Any JSON value can be read as a string, so this schema fails only on invalid syntax or a non-object body.
_ENVELOPE_SCHEMA = f"""
    syntax_error string,
    documents array<struct<full_text: string, retweeted_status: string, entities: string, {_SENTINEL}: string>>"""
_RETWEETED_STATUS_SCHEMA = "full_text string"
_ENTITIES_SCHEMA = "hashtags array<struct<text: string>>, user_mentions array<struct<screen_name: string>>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "syntax_error",
}


def parse_fetches(fetches: DataFrame) -> DataFrame:
    """Add ``usable``, ``retweet``, ``hash_tags``, ``user_mentions`` and ``tweet`` to every fetch.

    A fetch is usable if its body is exactly one JSON object with status text. A retweet uses the original's text but
    keeps its own entities. A retweeted status or entity list of the wrong type is treated as missing. ``body`` is
    retained only for unusable fetches.
    """
    # from_json stops after the first value, so wrap the body between two sentinels. They hold its hash, which the
    # body cannot contain. If both are parsed with one object between them, that object was the entire body.
    digest = sha1("body")
    sentinel = concat(lit(f'{{"{_SENTINEL}":"'), digest, lit('"}'))
    wrapped = concat(
        lit('{"documents":['), sentinel, lit(","), "body", lit(","), sentinel, lit("]}")
    )
    leading, status, trailing = (get("envelope.documents", i) for i in range(3))
    original = from_json(status["retweeted_status"], _RETWEETED_STATUS_SCHEMA)[
        "full_text"
    ]
    entities = from_json(status["entities"], _ENTITIES_SCHEMA)
    tweet = coalesce(original, status["full_text"])
    sentinels_match = leading[_SENTINEL].eqNullSafe(trailing[_SENTINEL]) & trailing[
        _SENTINEL
    ].eqNullSafe(digest)
    usable = (
        col("envelope.syntax_error").isNull()
        & sentinels_match
        & coalesce(status["full_text"], original).isNotNull()
    )
    empty_array = array().cast("array<string>")
    columns = {
        "usable": usable,
        "retweet": original.isNotNull(),
        "hash_tags": array_compact(coalesce(entities["hashtags"]["text"], empty_array)),
        "user_mentions": array_compact(
            coalesce(entities["user_mentions"]["screen_name"], empty_array)
        ),
        "tweet": tweet,
        "body": when(~usable, col("body")),
    }
    # Parsing inside a generator prevents the optimiser from inlining from_json into every downstream filter.
    parsed = fetches.withColumn(
        "envelope",
        explode(array(from_json(wrapped, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS))),
    )
    return parsed.withColumns(columns).drop("envelope")


def get_invalid_fetches(parsed: DataFrame) -> DataFrame:
    """Return the unusable fetches in their raw form, for quarantine."""
    return parsed.where(~col("usable")).select(
        "status_id", "account", "created_at", "fetched_at", "body"
    )


def get_latest_statuses(
    parsed: DataFrame, fields: Sequence[str] = STATUS_FIELDS
) -> DataFrame:
    """Return one row per status, taken from its latest usable fetch."""
    latest = max_by(struct(*fields), "fetched_at")
    return (
        parsed.where("usable")
        .groupBy("status_id")
        .agg(latest.alias("latest"))
        .select("status_id", "latest.*")
    )
