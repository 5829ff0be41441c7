"""Collection, cleaning, labelling and reporting for the offline corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    desc,
    explode,
    inline,
    lit,
    lower,
    struct,
    try_divide,
    when,
)

from chatterscope.functions.entities import (
    parse_lowercase_names,
    normalise_name_list,
    format_name_list,
)
from chatterscope.functions.matching import (
    contained_keywords,
    contains_keyword,
    named_keywords,
    names_keyword,
)
from chatterscope.functions.text import clean_corpus_text
from chatterscope.operators.ranking import get_top_n_per_group, get_top_n

TIMELINE_LIMIT = 1_000


def filter_by_watchlist(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the rows whose ``account`` is on the watchlist, ignoring case."""
    return df.join(watchlist, lower("account") == col("watched"), "left_semi")


def collect(
    statuses: DataFrame, watchlist: DataFrame, per_account: int = TIMELINE_LIMIT
) -> DataFrame:
    """Return the latest statuses of each watchlist account, as ``status_id`` and the five raw corpus columns.

    The per-account limit is applied in each task before the shuffle, so no task receives a busy account's full timeline.
    """
    latest = get_top_n_per_group(
        statuses,
        [lower("account")],
        [desc("created_at"), desc("status_id")],
        per_account,
    )
    entity_cols = [
        format_name_list(col(name)).alias(name)
        for name in ("hash_tags", "user_mentions")
    ]
    return filter_by_watchlist(latest, watchlist).select(
        "status_id", "account", "retweet", *entity_cols, "tweet"
    )


def clean_rows(raw: DataFrame) -> DataFrame:
    """Clean the tweet text and normalise entity lists to distinct, ``|``-delimited names."""
    entity_cols = {
        name: normalise_name_list(col(name)) for name in ("hash_tags", "user_mentions")
    }
    return raw.withColumns({**entity_cols, "tweet": clean_corpus_text(col("tweet"))})


def add_keyword_label(processed: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Add ``contain_keywords`` to the processed corpus."""
    return processed.withColumn(
        "contain_keywords", contains_keyword(col("tweet"), keywords)
    )


def filter_labelled(processed: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return the processed rows that contain a keyword, with the ``contain_keywords`` label added."""
    return processed.where(contains_keyword(col("tweet"), keywords)).withColumn(
        "contain_keywords", lit(True)
    )


def is_labelled(keywords: Sequence[str]) -> Column:
    """Return a predicate for raw corpus rows that contain a keyword after cleaning."""
    return contains_keyword(clean_corpus_text(col("tweet")), keywords)


def as_posts(raw: DataFrame) -> DataFrame:
    """Project corpus rows to ``row_id`` and raw ``text``, the schema the live job's operators expect."""
    return raw.select("row_id", col("tweet").alias("text"))


def count_stages(raw: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return one summary row counting raw, cleaned and labelled rows, null or empty tweets, and invalid entity lists."""
    return add_keyword_label(clean_rows(raw), keywords).agg(
        count("*").alias("raw_rows"),
        count("contain_keywords").alias("cleaned_rows"),
        count_if(col("tweet").isNull()).alias("null_tweets"),
        count_if(col("tweet") == "").alias("empty_tweets"),
        count_if(col("hash_tags").isNull() | col("user_mentions").isNull()).alias(
            "bad_list_rows"
        ),
        count_if("contain_keywords").alias("labelled_rows"),
    )


def preview(raw: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Return the raw and cleaned text of the rows at the given zero-based positions in ``row_id`` order."""
    head = get_top_n(
        raw.select("row_id", "account", "tweet"), ["row_id"], max(positions) + 1
    )
    indexed = head.select(
        (col("place") - 1).alias("row_index"), "row_id", "account", "tweet"
    )
    selected = indexed.where(col("row_index").isin(*positions))
    return selected.withColumn("clean_tweet", clean_corpus_text(col("tweet")))


def count_entities(raw: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Count rows, labelled rows and distinct accounts for each hashtag and mention."""
    entities_by_kind = create_map(
        lit("hashtag"),
        parse_lowercase_names(col("hash_tags")),
        lit("mention"),
        parse_lowercase_names(col("user_mentions")),
    )
    return (
        raw.withColumns(
            {"account": lower("account"), "labelled": is_labelled(keywords)}
        )
        .select("account", "labelled", explode(entities_by_kind).alias("kind", "names"))
        .select("account", "labelled", "kind", explode("names").alias("name"))
        .groupBy("kind", "name")
        .agg(
            count("*").alias("row_count"),
            count_if("labelled").alias("labelled_rows"),
            count_distinct("account").alias("accounts"),
        )
    )


def most_retweeted(
    raw: DataFrame, keywords: Sequence[str], limit: int = 100
) -> DataFrame:
    """Return the labelled tweets retweeted by the most accounts, cleaning and labelling each distinct text only once."""
    retweet_counts = (
        raw.where("retweet")
        .groupBy("tweet")
        .agg(
            count_distinct(lower("account")).alias("accounts"),
            count("*").alias("retweets"),
        )
    )
    # Referencing an aggregate stops the optimiser from pushing this predicate below the aggregation.
    labelled = retweet_counts.where(when(is_labelled(keywords), col("retweets")) > 0)
    top_tweets = get_top_n(
        labelled, [desc("accounts"), desc("retweets"), "tweet"], limit
    )
    return top_tweets.select("place", "tweet", "accounts", "retweets")


def compare_matchers(raw: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """For each keyword, count the rows matched by both matchers, only the strict one and only the lenient one."""
    tweet = col("tweet")
    strict, lenient = (
        array_contains(name, col("keyword")) for name in ("strict", "lenient")
    )
    match_counts = (
        raw.select(
            named_keywords(tweet, keywords).alias("strict"),
            contained_keywords(clean_corpus_text(tweet), keywords).alias("lenient"),
        )
        .withColumn("keyword", explode(array_union("strict", "lenient")))
        .groupBy("keyword")
        .agg(
            count_if(strict & lenient).alias("both_rows"),
            count_if(strict & ~lenient).alias("strict_only"),
            count_if(lenient & ~strict).alias("lenient_only"),
        )
    )
    all_keywords = raw.sparkSession.range(1).select(
        explode(lit(list(keywords)).cast("array<string>")).alias("keyword")
    )
    return all_keywords.join(match_counts, "keyword", "left").fillna(0)


def evaluate_matchers(
    raw: DataFrame, ground_truth: DataFrame, keywords: Sequence[str]
) -> DataFrame:
    """Compute each matcher's confusion matrix, precision and recall against hand-annotated ``relevant`` labels."""
    relevant = col("relevant")
    predictions = raw.join(ground_truth.where(relevant.isNotNull()), "row_id").select(
        relevant,
        names_keyword(col("tweet"), keywords).alias("strict"),
        is_labelled(keywords).alias("lenient"),
    )

    def build_metrics(matcher: str) -> Column:
        predicted = col(matcher)
        true_positives = count_if(predicted & relevant)
        return struct(
            lit(matcher).alias("matcher"),
            true_positives.alias("true_pos"),
            count_if(predicted & ~relevant).alias("false_pos"),
            count_if(~predicted & relevant).alias("false_neg"),
            count_if(~predicted & ~relevant).alias("true_neg"),
            try_divide(true_positives, count_if(predicted)).alias("precision_rate"),
            try_divide(true_positives, count_if(relevant)).alias("recall_rate"),
        )

    return predictions.agg(
        array(build_metrics("strict"), build_metrics("lenient")).alias("matrices")
    ).select(inline("matrices"))
