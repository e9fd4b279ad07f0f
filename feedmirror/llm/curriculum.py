"""Mix data sources with weights that vary over training, using only built-in Spark functions.

Training progress is a position from 0 to 1. A source's *schedule* lists its weight at evenly spaced
positions, linearly interpolated in between. The integral of the schedule determines the source's share of
all words. The integral up to a position, its cumulative demand, gives how many should be sampled by then.

Each source's documents are sampled in a seeded order, over multiple epochs if needed, until its target is
met. Inverting the cumulative demand at a sample's midpoint gives that sample's position, and sorting by
position produces the mix.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmirror.functions.columns import bind_once, with_column_evaluated_once
from feedmirror.llm.documents import (
    DOCUMENT,
    pack_columns,
    get_shuffle_partitions,
    unpack_columns,
    normalise_text,
)
from feedmirror.operators.keyed import lookup
from feedmirror.operators.ordered import (
    RunningAggregate,
    with_running_aggregates,
    with_row_number,
)
from feedmirror.storage import stage, stage_counting

_BLOCKS_PER_TASK = 4
# Hashing keeps blocks small. A block above this size is skewed by many duplicates of a single row.
_MOST_BLOCK_BYTES = 1 << 30
_ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class Curriculum:
    """Configuration for mixing sources.

    ``schedules`` is either a DataFrame of ``source`` and ``schedule`` (an array of weights), where unlisted
    sources are not sampled, or a list of schedules assigned round-robin to the sources in code point order,
    nulls last. The mix contains ``budget`` times the corpus word count. Each source is capped at ``max_epochs``
    times its own word count; any shortfall is redistributed among the other sources by weight.
    """

    schedules: DataFrame | Sequence[Sequence[float]]
    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs <= 0:
            raise ValueError(
                "budget must not be negative, and max_epochs must be positive"
            )


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(normalise_text(), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def plan_mix(documents: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Compute the sampling plan for each row, range-sorted by first position, without shuffling any text.

    Returns ``doc_id``, ``size`` (word count), ``source_size``, ``target`` (the source's target word count),
    ``taken`` (words contributed to the mix), ``source`` and ``positions`` (one per sample). Documents are
    sampled whole, so a source misses its target by at most half a document. The result does not depend on
    partitioning.

    A null source is treated as a separate source. Documents with no words are never sampled. Duplicate rows
    and null ids are treated like any other row. Other columns are ignored. Empty input returns no rows.
    """
    sampled_words = (F.col("size") * F.size("positions")).alias("taken")
    sorted_df = _sample_documents(documents, curriculum).orderBy(
        F.get("positions", 0).asc_nulls_last(), "turn"
    )
    return sorted_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "positions"
    )


def mix(
    documents: DataFrame,
    curriculum: Curriculum,
    position_column: str | None = "position",
) -> DataFrame:
    """Return one row per sample in ``plan_mix``, with all document columns, range-sorted by position.

    Unless ``position_column`` is None, the position is added under that name, replacing any existing column.
    """
    samples = _sample_documents(documents, curriculum, pack_columns(documents))
    samples = samples.select(DOCUMENT, "turn", F.explode("positions").alias("position"))
    sorted_df = samples.orderBy("position", "turn").drop("turn")
    if position_column is None:
        return unpack_columns(sorted_df)
    return unpack_columns(
        sorted_df.withColumnRenamed("position", position_column), position_column
    )


def _sample_documents(
    documents: DataFrame, curriculum: Curriculum, *passthrough_cols: Column
) -> DataFrame:
    """Return each row with its sample positions and ``passthrough_cols``.

    Each source is bucketed into blocks by the leading bits of the document hash (``turn``), so the cumulative
    sum of a large source is spread across tasks. Block offsets come from a table with one row per block.
    """
    block_bits = (get_shuffle_partitions(documents) * _BLOCKS_PER_TASK).bit_length()
    sort_hash = F.xxhash64(F.lit(curriculum.seed), "doc_id", normalise_text()).alias(
        "turn"
    )
    row_bytes = (
        F.octet_length(normalise_text()).cast("bigint") + _ROW_OVERHEAD_BYTES
    ).alias("bytes")
    rows = documents.select(
        *passthrough_cols,
        "doc_id",
        "source",
        sort_hash,
        word_count().alias("size"),
        row_bytes,
    )
    rows = rows.withColumn(
        "block",
        F.struct("source", F.shiftright("turn", 64 - block_bits).alias("number")),
    )

    source_window = Window.partitionBy("block.source").orderBy("block.number")
    blocks = rows.groupBy("block").agg(
        F.sum("size").alias("words"), F.sum("bytes").alias("bytes")
    )
    blocks = blocks.withColumn(
        "block_start", F.sum("words").over(source_window) - F.col("words")
    )
    blocks, num_oversized_blocks = stage_counting(
        blocks, F.col("bytes") > _MOST_BLOCK_BYTES
    )
    source_sizes = blocks.groupBy(F.col("block.source").alias("source")).agg(
        F.sum("words").alias("source_size")
    )
    sources = _with_targets(
        _with_schedules(source_sizes, curriculum.schedules), curriculum
    )
    blocks = blocks.join(
        sources, F.col("block.source").eqNullSafe(F.col("source"))
    ).drop("source", "words", "bytes")

    cumulative_df = (_cumulative_sum_by_range if num_oversized_blocks else _summed)(
        rows, stage(blocks)
    )
    cumulative_df = cumulative_df.withColumn(
        "middle", F.col("block_start") + F.col("so_far") - F.col("size") / 2
    )

    def compute_position(epoch: Column) -> Column:
        target_fraction = (F.col("middle") + epoch * F.col("source_size")) / F.col(
            "target"
        )
        return _invert_cumulative_demand(
            F.col("schedule"), F.col("demand"), target_fraction * F.col("weight")
        )

    epochs = F.when(
        F.col("size") > 0,
        F.ceil((F.col("target") - F.col("middle")) / F.col("source_size")),
    ).otherwise(0)
    samples = F.array_repeat(F.lit(0), epochs.cast("int"))
    return cumulative_df.withColumn(
        "positions", F.transform(samples, lambda _, epoch: compute_position(epoch))
    )


def _summed(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join each row to its block and add the block's running word count, ``so_far``, in a single shuffle."""
    block_window = (
        Window.partitionBy("block")
        .orderBy("turn", "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.join(blocks, "block").withColumn(
        "so_far", F.sum("size").over(block_window)
    )


def _cumulative_sum_by_range(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the same rows as ``_summed``, using extra shuffles to handle blocks too large for one task."""
    # The input partition id lets a range boundary split duplicate rows, and is stable across retries.
    rows = rows.withColumn("split", F.spark_partition_id())
    cumulative_df = with_running_aggregates(
        rows,
        ["block"],
        ["turn", "doc_id", "split"],
        so_far=RunningAggregate(F.sum, F.col("size")),
    )
    return lookup(cumulative_df, blocks, ["block"])


def _with_schedules(
    source_sizes: DataFrame, schedules: DataFrame | Sequence[Sequence[float]]
) -> DataFrame:
    """Add each source's ``schedule``, its integral up to each knot (``demand``) and its total integral (``weight``)."""
    if isinstance(schedules, DataFrame):
        if not schedules.groupBy("source").count().filter("count > 1").isEmpty():
            raise ValueError("a source has more than one schedule")
        schedules_df = schedules.select(
            F.col("source").alias("scheduled"), F.col("schedule").cast("array<double>")
        )
        sources = source_sizes.join(
            schedules_df, F.col("source").eqNullSafe(F.col("scheduled")), "left"
        ).drop("scheduled")
    else:
        schedule_array = F.array(
            *(
                F.lit(list(map(float, schedule))).cast("array<double>")
                for schedule in schedules
            )
        )
        assigned_schedule = F.get(
            schedule_array, ((F.col("number") - 1) % len(schedules)).cast("int")
        )
        sources = with_row_number(
            source_sizes, [], [F.asc_nulls_last("source")], "number"
        )
        sources = sources.withColumn("schedule", assigned_schedule).drop("number")

    knots = F.coalesce("schedule", F.array(F.lit(0.0)))
    sources = with_column_evaluated_once(
        sources,
        "schedule",
        F.when(F.size(knots) == 1, F.concat(knots, knots)).otherwise(knots),
    )
    schedule = F.col("schedule")
    num_segments = F.greatest(F.size("schedule") - 1, F.lit(1))

    def accumulate_demand(demand: Column, knot: Column) -> Column:
        area = (F.get(schedule, knot - 1) + F.get(schedule, knot)) / (2 * num_segments)
        return F.array_append(demand, F.element_at(demand, -1) + area)

    sources = sources.withColumn(
        "demand",
        F.aggregate(
            F.sequence(F.lit(1), num_segments), F.array(F.lit(0.0)), accumulate_demand
        ),
    )
    return stage(sources.withColumn("weight", F.element_at("demand", -1)))


def _with_targets(sources: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Add ``target``: the source's weight times a common rate, capped at its word limit.

    The rate is found by water-filling. Sources are ordered by how soon they reach their limit. For each source,
    assuming all earlier ones are capped, the remaining budget divided by the remaining weight gives a
    candidate rate. The common rate is the largest candidate.
    """
    word_limit = F.col("source_size") * float(curriculum.max_epochs)
    has_weight = F.col("weight") > 0
    has_valid_weights = F.forall(
        "schedule",
        lambda weight: ((weight >= 0) & (weight < math.inf)).eqNullSafe(True),
    )
    total_words, total_limit, num_invalid = sources.agg(
        F.sum("source_size"),
        F.sum(F.when(has_weight, word_limit)),
        F.count_if(~has_valid_weights | (F.size("schedule") == 0)),
    ).first()
    if num_invalid:
        raise ValueError(
            "a schedule needs one or more weights, all finite and not negative"
        )

    running_totals = with_running_aggregates(
        sources.filter(has_weight),
        [],
        [(word_limit / F.col("weight")).desc(), "source"],
        open_weight=RunningAggregate(F.sum, F.col("weight")),
        open_limit=RunningAggregate(F.sum, word_limit),
    )
    remaining_budget = (
        curriculum.budget * (total_words or 0)
        - (total_limit or 0.0)
        + F.col("open_limit")
    )
    (rate,) = running_totals.agg(F.max(remaining_budget / F.col("open_weight"))).first()
    return sources.withColumn(
        "target", F.least(word_limit, F.col("weight") * max(rate or 0.0, 0.0))
    )


def _invert_cumulative_demand(
    schedule: Column, demand: Column, target_demand: Column
) -> Column:
    """Return the position where the integral of ``schedule`` reaches ``target_demand``, which must be positive."""
    num_segments = F.size(schedule) - 1

    def solve_in_segment(segment: Column) -> Column:
        left = schedule[segment]
        right = schedule[segment + 1]
        area = (target_demand - demand[segment]) * num_segments
        # Solve left * x + (right - left) * x^2 / 2 = area, in a form that also works for a flat segment.
        sqrt_discriminant = F.sqrt(
            F.greatest(left * left + 2 * (right - left) * area, F.lit(0.0))
        )
        return (
            segment
            + F.least(F.try_divide(2 * area, left + sqrt_discriminant), F.lit(1.0))
        ) / num_segments

    return bind_once(
        F.least(F.size(F.filter(demand, lambda x: x < target_demand)), num_segments)
        - 1,
        solve_in_segment,
    )
