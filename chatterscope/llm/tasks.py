"""Helpers for running Python functions on full texts inside Spark tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

T = TypeVar("T")

# Number of rows converted to Python objects at a time. The rest of the batch stays in Arrow's compact format.
_SLICE_ROWS = 256


def slices(rows: T, length: int = _SLICE_ROWS) -> Iterator[T]:
    """Split a batch, array or list into consecutive chunks of at most ``length`` items."""
    return (rows[start : start + length] for start in range(0, len(rows), length))


def to_utf8_bytes(column: str) -> Column:
    """Cast a string column to binary so that even invalid UTF-8 can be passed to Python. Nulls become empty bytes."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary").alias(column)


def make_arrow_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a per-row Python function in a UDF that processes Arrow batches."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            pa.array(
                list(map(func, *(chunk.to_pylist() for chunk in chunks))), arrow_type
            )
            for chunks in zip(*map(slices, columns))
        ]
        return pa.concat_arrays(results) if results else pa.array([], arrow_type)

    # Marked nondeterministic only to stop Spark from evaluating the UDF again for a filter on its result.
    return arrow_udf(apply, spark_type).asNondeterministic()


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for an object that is built once per Python worker and reused, with its caches, across tasks."""
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["build"])()
        return cache["built"]

    return get_or_create
