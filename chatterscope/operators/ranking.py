"""Skew-resistant top-N, ranking and lag operators that avoid shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from chatterscope.functions.windows import HOUR, floor_seconds
from chatterscope.workspace import MAX_TASK_ROWS, stage

SortOrder = Sequence[Column | str]

_SALT_BUCKETS = 256

# monotonically_increasing_id() stores the row number in this many low bits and the partition id above them.
_ROW_NUMBER_BITS = 33


def get_top_n(
    df: DataFrame, order_by: SortOrder, count: int, place: str = "place"
) -> DataFrame:
    """Return the top ``count`` rows, ranked from 1. Each task emits only its local top rows."""
    return (
        df.orderBy(*order_by)
        .limit(count)
        .withColumn(place, F.row_number().over(Window.orderBy(*order_by)))
    )


def get_top_n_per_group(
    df: DataFrame,
    keys: SortOrder,
    order_by: SortOrder,
    count: int,
    place: str = "place",
) -> DataFrame:
    """Return the top ``count`` rows of each group, ranked from 1.

    Up to ``windowGroupLimitThreshold``, Spark applies the group limit in each task before the shuffle. Above it, or
    when a single task could still receive too many rows, a partial top-N over salted groups runs first.
    """

    def limit_per_group(input_df: DataFrame, partition_keys: SortOrder) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order_by)
        )
        return input_df.withColumn(place, row_number).where(col(place) <= count)

    conf = df.sparkSession.conf
    uses_group_limit = count <= int(
        conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if (
        not uses_group_limit
        or count * int(conf.get("spark.sql.shuffle.partitions")) > MAX_TASK_ROWS
    ):
        df = limit_per_group(
            df, [*keys, pmod(xxhash64(*df.columns), lit(_SALT_BUCKETS))]
        )
    return limit_per_group(df, keys)


def rank_in_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], rank_col: str
) -> DataFrame:
    """Number all rows of each group from 1, for groups of any size. Keys must not be null.

    A range sort splits large groups across partitions. A row's rank is its offset within the group in its partition
    plus the group's row count in earlier partitions. The sort reads its input twice, so pass a materialised DataFrame.
    """
    ordered = df.orderBy(*keys, *order_by).withColumn(
        "_position", monotonically_increasing_id()
    )
    ordered = stage(ordered, "ordered").withColumn(
        "_piece", shiftright("_position", _ROW_NUMBER_BITS)
    )
    partition_stats = ordered.groupBy(*keys, "_piece").agg(
        F.count("*").alias("size"), F.max("_position").alias("last")
    )
    running_count = F.sum("size").over(Window.partitionBy(*keys).orderBy("_piece"))
    offsets = stage(
        partition_stats.select(
            *keys, "_piece", (running_count - col("last")).alias("_shift")
        ),
        "shifts",
    )
    return ordered.join(offsets, [*keys, "_piece"]).select(
        *df.columns, (col("_position") + col("_shift")).alias(rank_col)
    )


def with_previous_value(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the lag of ``value_col`` within each group, ordered by ``time_col``, regardless of the time gap.

    Groups are partitioned by hour. Each hour's last row is carried forward to the next non-empty hour.
    """
    hourly = df.withColumn("_hour", floor_seconds(time_col, HOUR))
    next_hour = lead("_hour").over(Window.partitionBy(*keys).orderBy("_hour"))
    carryover_rows = (
        hourly.groupBy(*keys, "_hour")
        .agg(max_by(struct(*df.columns), time_col).alias("last"))
        .select("last.*", next_hour.alias("_hour"), lit(True).alias("_lent"))
        .where(col("_hour").isNotNull())
    )
    return (
        hourly.withColumn("_lent", lit(False))
        .unionByName(carryover_rows)
        .withColumn(
            output_col,
            lag(value_col).over(Window.partitionBy(*keys, "_hour").orderBy(time_col)),
        )
        .where(~col("_lent"))
        .drop("_hour", "_lent")
    )
