"""DataFrame helpers for the corpus operators: row keys, joins that avoid column name collisions, and scratch tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct, xxhash64

from chatterscope.session import overriding
from chatterscope.workspace import temporary_folder, write_table

ROW_KEY = ("doc_key", "row_hash")

# Materializes a DataFrame and returns a scan of the result.
Materializer = Callable[[DataFrame], DataFrame]


def row_key(*hash_columns: str) -> dict[str, Column]:
    """Return a composite key that distinguishes documents even when ids are null or duplicated.

    The key combines ``doc_id`` with a hash of the text's byte length and ``hash_columns`` (all columns by default).
    """
    return {
        "doc_key": coalesce(col("doc_id").cast("long"), lit(0)),
        "row_hash": xxhash64(
            struct(*(hash_columns or ["*"])).cast("string"), octet_length("text")
        ),
    }


def select_with_row_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select each document's row key and the given columns."""
    return docs.select(*(key.alias(name) for name, key in row_key().items()), *columns)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    prefix = "_"
    while any(column.startswith(prefix) for column in df.columns):
        prefix += "_"
    return prefix + name


def left_join_on_key(
    df: DataFrame, lookup_df: DataFrame, on: Mapping[str, Column]
) -> DataFrame:
    """Left join the non-key columns of ``lookup_df``. ``on`` maps its join key columns to expressions over ``df``."""
    left_aliases = {name: unique_column_name(df, f"own_{name}") for name in on}
    right_aliases = {
        name: unique_column_name(df, f"other_{name}") for name in lookup_df.columns
    }
    # Compute the join keys first, so columns needed only to derive them are not shuffled.
    joined = df.select(
        "*", *(key.alias(left_aliases[name]) for name, key in on.items())
    ).join(
        lookup_df.toDF(*right_aliases.values()),
        [col(left_aliases[name]) == col(right_aliases[name]) for name in on],
        "left",
    )
    value_columns = {
        name: col(right_aliases[name]) for name in lookup_df.columns if name not in on
    }
    return joined.withColumns(value_columns).drop(
        *left_aliases.values(), *right_aliases.values()
    )


def lookup_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by row key and inner join them to ``keys_df``, adding its non-key columns."""
    key_aliases = {name: unique_column_name(docs, name) for name in ROW_KEY}
    value_aliases = {
        name: unique_column_name(docs, name)
        for name in keys_df.columns
        if name not in ROW_KEY
    }
    deduped = docs.select(
        "*", *(column.alias(key_aliases[name]) for name, column in row_key().items())
    ).dropDuplicates(list(key_aliases.values()))
    joined = deduped.join(
        keys_df.withColumnsRenamed(key_aliases | value_aliases),
        list(key_aliases.values()),
    )
    return joined.withColumns(
        {name: col(alias) for name, alias in value_aliases.items()}
    ).drop(*(key_aliases | value_aliases).values())


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Compute a struct once per row and add its fields as columns."""
    alias = unique_column_name(df, "record")
    df = df.select("*", struct_column.alias(alias))
    return df.withColumns(
        {name: col(alias)[name] for name in df.schema[alias].dataType.names}
    ).drop(alias)


@contextmanager
def scratch(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames as tables in the shared folder, deleted when the block exits.

    A written table survives executor loss, so its upstream shuffle files are released immediately. It also lets
    Spark split a skewed join key across tasks, which it cannot do when one side of the join ends in an aggregate.
    """
    shuffle_cleanup_conf = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
    }
    with overriding(spark, shuffle_cleanup_conf), ExitStack() as stack:
        yield lambda df: write_table(
            df, stack.enter_context(temporary_folder(spark, label))
        )
