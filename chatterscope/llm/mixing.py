"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents in shuffled order, repeated for every allowed epoch. A document's virtual
finish time is its queue's cumulative word count, including itself, divided by the source's share. All documents are
sorted by finish time and truncated at the budget. Every prefix of the mix therefore also has the target proportions,
and no document repeats until every document in its source has appeared once.

A long document that crosses a source's target would block its queue and leave the source undersampled. To avoid this,
the epoch containing the target is reordered from that document onward, prioritising documents that fit the gap.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    log,
    monotonically_increasing_id,
    sequence,
    size,
    try_divide,
    when,
    xxhash64,
)

from chatterscope.llm.frames import (
    ROW_KEY,
    Materializer,
    lookup_documents,
    select_with_row_key,
    scratch,
)
from chatterscope.llm.words import split_words
from chatterscope.operators.ranking import rank_in_groups
from chatterscope.workspace import stage

# A mapping from source name to weight, or a function from source rank to a weight expression.
Weights = Mapping[str | None, float] | Callable[[Column], Column]

# Number of size buckets for documents that fit the remaining gap to a source's target.
_GAP_BUCKETS = 4


@dataclass(frozen=True)
class MixResult:
    """The result of ``mix_sources``. ``queue`` has one row per document and epoch, whether or not it was sampled."""

    docs: DataFrame
    queue: DataFrame

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words) and ``source`` per input row."""
        report_cols = ("doc_id", "size", "source_size", "target")
        sampled_words = F.sum(when(col("drawn"), col("size")).otherwise(0)).alias(
            "taken"
        )
        return (
            self.queue.groupBy("entry", "source", *report_cols)
            .agg(sampled_words)
            .select(*report_cols, "taken", "source")
        )

    def documents(self) -> DataFrame:
        """Return each input row once per time it is sampled, with ``epoch`` and ``position`` (its word offset)."""
        return lookup_documents(
            self.docs, self.queue.where("drawn").select(*ROW_KEY, "epoch", "position")
        )


def _weighted_sources(
    doc_sizes: DataFrame, weights: Weights, materialize: Materializer
) -> DataFrame:
    """Return each ``source`` with its ``source_size``, ``weight`` and ``lane`` (zero-based rank)."""
    totals = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    ranked = rank_in_groups(
        totals.withColumn("unnamed", col("source").isNull()),
        [],
        ["unnamed", "source"],
        "lane",
    )
    sources = ranked.withColumn("lane", col("lane") - 1)
    if callable(weights):
        sources = sources.withColumn("weight", weights(col("lane")).cast("double"))
    else:
        weight_data = {
            "name": pa.array(list(weights), pa.string()),
            "weight": pa.array(weights.values(), pa.float64()),
        }
        sources = sources.join(
            doc_sizes.sparkSession.createDataFrame(pa.table(weight_data)),
            _source_matches_name(),
            "left",
        )
    return materialize(
        sources.select(
            "source",
            "source_size",
            "lane",
            coalesce("weight", lit(0.0)).alias("weight"),
        )
    )


def _source_matches_name() -> Column:
    return col("source").eqNullSafe(col("name"))


def with_source_targets(sources: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Add ``target``, each source's share of the budget, to a materialized table of ``source_size`` and ``weight``.

    Each source is capped at ``max_epochs`` times its size. Each pass over the table redistributes the remaining budget
    among the uncapped sources, until no additional source reaches its cap.
    """
    weight = col("weight")
    cap = max_epochs * col("source_size")
    if not sources.where(~weight.between(0, sys.float_info.max)).isEmpty():
        raise ValueError("weights must be finite and not negative")
    allocation, prev_n_capped = lit(0.0), -1
    while True:
        is_capped = cap <= allocation
        n_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            # Sum as decimals so the result does not depend on row order.
            F.sum(when(~is_capped, weight.cast("decimal(38,18)"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(allocation, cap))
        allocation = (
            float(budget - (capped_words or 0)) * weight / float(uncapped_weight)
        )
        prev_n_capped = n_capped


def _with_cumulative_size(
    df: DataFrame,
    group_cols: list[str],
    range_id: Column,
    order_cols: list[str],
    materialize: Materializer,
) -> DataFrame:
    """Add ``before``, the total size of a group's preceding rows. ``range_id`` must be non-decreasing in sort order.

    Each range is sorted independently, and only the range totals are accumulated sequentially.
    """
    df = df.withColumn("range", range_id)
    keys = [*group_cols, "range"]

    def sum_preceding(partition_by: list[str], order_by: list[str]) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("size").over(window) - col("size")

    totals = df.groupBy(*keys).agg(F.sum("size").alias("size"))
    offsets = materialize(
        totals.select(*keys, sum_preceding(group_cols, ["range"]).alias("offset"))
    )
    return (
        df.join(offsets, keys)
        .withColumn("before", col("offset") + sum_preceding(keys, order_cols))
        .drop("range", "offset")
    )


def _with_delay(queued: DataFrame, materialize: Materializer) -> DataFrame:
    """Add ``delay``: 0 for documents that end within the target, otherwise a size bucket relative to the gap."""
    last_epoch_budget = col("target") % col("source_size")
    exceeds_target = col("before") + col("size") > last_epoch_budget
    boundary_docs = queued.where(exceeds_target & (col("before") <= last_epoch_budget))
    gaps = materialize(
        boundary_docs.select("lane", (last_epoch_budget - col("before")).alias("gap"))
    )
    size_bucket = ceil(
        least(try_divide(_GAP_BUCKETS * col("size"), "gap"), lit(_GAP_BUCKETS + 1))
    )
    return (
        queued.join(gaps, "lane")
        .withColumn("delay", when(exceeds_target, size_bucket).otherwise(0))
        .drop("gap")
    )


def _sort_by_finish_time(
    entries: DataFrame,
    n_rows: int,
    max_epochs: int,
    seed: int,
    materialize: Materializer,
) -> DataFrame:
    """Repeat entries for each ``epoch`` and add ``position``, their word offset in virtual finish time order."""
    resolution = max(1024, math.isqrt(n_rows))
    shuffled = entries.withColumn("lot", xxhash64(lit(seed), "doc_key", "content"))
    hash_range_id = floor(col("lot") / 2.0**64 * resolution)
    queued = materialize(
        _with_cumulative_size(
            shuffled, ["lane"], hash_range_id, ["lot", *ROW_KEY], materialize
        )
    )

    delayed = _with_delay(queued, materialize).withColumnRenamed(
        "before", "shuffled_before"
    )
    delay_range_id = col("delay") * 2 * resolution + hash_range_id
    requeued = materialize(
        _with_cumulative_size(
            delayed, ["lane"], delay_range_id, ["shuffled_before"], materialize
        )
    )

    is_target_epoch = col("epoch") == floor(col("target") / col("source_size"))
    preceding_words = when(is_target_epoch, col("before")).otherwise(
        col("shuffled_before")
    )
    cumulative_words = col("epoch") * col("source_size") + preceding_words + col("size")
    scheduled = requeued.withColumn(
        "epoch", explode(sequence(lit(0), lit(max_epochs - 1)))
    )
    scheduled = scheduled.withColumn("finish", cumulative_words / col("target")).drop(
        "delay", "shuffled_before", "content", "lot"
    )
    # The number of active queues never grows, so each log-spaced range holds at most 1 / resolution of all words.
    time_range_id = floor(log("finish") * resolution)
    return _with_cumulative_size(
        scheduled, [], time_range_id, ["finish", "lane"], materialize
    ).withColumnRenamed("before", "position")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixResult:
    """Sample whole documents, up to ``budget`` words, so that each ``source`` approximates its weighted share.

    The budget defaults to the total word count. ``weights`` may be a column function of a source's zero-based rank
    (code point order, nulls last), which may also reference ``source`` and ``source_size``. Sources are never
    collected to the driver, so there may be any number of them.

    Null is treated as its own source, and sources without a weight are not sampled. Null and blank texts have size 0
    and are never sampled; long texts are never truncated. Duplicate rows and rows with null ids count as separate
    documents, and empty input produces an empty mix. Finish time ties are broken by source rank. The result is
    deterministic for a given seed, regardless of partitioning.
    """
    if max_epochs < 1 or (budget or 0) < 0:
        raise ValueError(
            "a mix needs at least one epoch and a budget that is not negative"
        )
    spark = docs.sparkSession
    with scratch(spark, "mixing") as materialize:
        stat_cols = xxhash64("text").alias("content"), size(split_words("text")).cast(
            "long"
        ).alias("size")
        doc_stats = select_with_row_key(
            docs, "doc_id", col("source").cast("string"), *stat_cols
        )
        doc_sizes = materialize(
            doc_stats.withColumn("entry", monotonically_increasing_id())
        )
        n_rows, total_words = doc_sizes.agg(count("*"), F.sum("size")).first()
        budget = (total_words or 0) if budget is None else budget
        targets = with_source_targets(
            _weighted_sources(doc_sizes, weights, materialize), budget, max_epochs
        )
        entries = doc_sizes.join(
            targets.withColumnRenamed("source", "name"), _source_matches_name()
        ).drop("name", "weight")
        is_eligible = (col("size") > 0) & (col("target") > 0)
        ordered = _sort_by_finish_time(
            entries.where(is_eligible), n_rows, max_epochs, seed, materialize
        )
        queue = ordered.unionByName(
            entries.where(~is_eligible), allowMissingColumns=True
        )
        is_sampled = coalesce(col("position") + col("size") <= budget, lit(False))
        return MixResult(
            docs,
            stage(queue.withColumn("drawn", is_sampled).drop("content", "lane"), "mix"),
        )
