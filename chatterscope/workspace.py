"""Stage intermediate results in the cluster's shared directory so that they survive executor loss."""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from chatterscope.files import TempPathManager

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Minimum rows per pass to justify a task's overhead, and the approximate maximum rows per task.
MIN_TASK_ROWS = 10_000
MAX_TASK_ROWS = 2_000_000


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="chatterscope-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_staging_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return (
        f"{get_shared_root(spark).rstrip('/')}/chatterscope/{label}-{uuid.uuid4().hex}"
    )


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique path in the shared directory and delete it on exit."""
    temp_paths = TempPathManager(spark)
    path = temp_paths.claim(new_staging_path(spark, label))
    try:
        yield path
    finally:
        temp_paths.discard(path)


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and return a DataFrame that reads from it."""
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialise ``rows`` as a staging table for reuse.

    Spark knows the actual size of the written table, so it broadcasts the table in a join only if it is small.
    """
    return write_table(rows, new_staging_path(rows.sparkSession, label))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` with a reliable checkpoint."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def estimate_num_partitions(
    spark: SparkSession, rows: int, rows_per_pass: int | None = None
) -> int:
    """Estimate the partition count for cached data, where each pass reads all ``rows`` or ``rows_per_pass`` of them."""
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil((rows_per_pass or rows) / MIN_TASK_ROWS),
    )
    return max(1, parallelism, math.ceil(rows / MAX_TASK_ROWS))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` on the executors and unpersist on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
