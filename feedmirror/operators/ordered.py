"""Row numbers and running aggregates over ordered groups of any size.

A window function processes each group in a single task. These operators first range-partition the rows
into partitions of similar size, so a large group spans many. Partitions are processed in parallel, and
only one summary row per partition goes through the group-wide window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmirror.functions.columns import ColumnOrName
from feedmirror.storage import checkpointed

_PARTITION_ID = "_block"
_ROW_INDEX = "_place"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative ``aggregate(value)`` up to the current row, which is excluded if ``inclusive=False``.

    The aggregate must be able to merge its own partial results and ignore nulls, as ``sum``, ``max`` and
    ``hll_union_agg`` do. To emulate ``lag``, take the exclusive ``max`` of a struct starting with the order column.
    """

    aggregate: Callable[[ColumnOrName], Column]
    value: Column
    inclusive: bool = True


def with_running_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[ColumnOrName],
    /,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, ordered by ``order_by``, which must be unique within a group.

    When a group continues from an earlier partition, a carry row with the aggregates so far is prepended.
    """
    inputs = {f"_input_{name}": spec for name, spec in aggregates.items()}
    partitioned = _range_partition_and_sort(rows, [*group, *order_by]).drop(_ROW_INDEX)
    partitioned = partitioned.withColumns(
        {column: spec.value for column, spec in inputs.items()}
    )

    prior_partitions_window = (
        Window.partitionBy(*group)
        .orderBy(_PARTITION_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_rows = (
        partitioned.groupBy(*group, _PARTITION_ID)
        .agg(*(spec.aggregate(column).alias(column) for column, spec in inputs.items()))
        .withColumns(
            {
                "_carried": F.count("*").over(prior_partitions_window) > 0,
                **{
                    column: spec.aggregate(column).over(prior_partitions_window)
                    for column, spec in inputs.items()
                },
            }
        )
        .filter("_carried")
    )

    partition_window = Window.partitionBy(*group, _PARTITION_ID).orderBy(
        F.isnull("_carried"), *order_by
    )
    results = {
        name: spec.aggregate(f"_input_{name}").over(
            partition_window.rowsBetween(
                Window.unboundedPreceding, Window.currentRow if spec.inclusive else -1
            )
        )
        for name, spec in aggregates.items()
    }
    combined = partitioned.unionByName(carry_rows, allowMissingColumns=True)
    return (
        combined.withColumns(results)
        .filter(F.isnull("_carried"))
        .drop(_PARTITION_ID, "_carried", *inputs)
    )


def with_row_number(
    rows: DataFrame, group: Sequence[str], order_by: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a bigint column ``name`` with the 1-based row number within each group, ordered by ``order_by``."""
    partitioned = _range_partition_and_sort(rows, [*group, *order_by])
    cumulative_window = Window.partitionBy(*group).orderBy(_PARTITION_ID)
    join_key = F.struct(*group, _PARTITION_ID)
    offsets = (
        partitioned.groupBy(*group, _PARTITION_ID)
        .agg(F.count("*").alias("_rows"), F.max(_ROW_INDEX).alias("_last_place"))
        .select(
            join_key.alias("_span"),
            (F.sum("_rows").over(cumulative_window) - F.col("_last_place")).alias(
                "_shift"
            ),
        )
    )
    if not group:
        # Safe to broadcast: one row per shuffle partition, regardless of data size.
        offsets = F.broadcast(offsets)
    numbered = partitioned.join(offsets, join_key == F.col("_span"), "left").withColumn(
        name, F.col(_ROW_INDEX) + F.col("_shift")
    )
    return numbered.drop(_PARTITION_ID, _ROW_INDEX, "_span", "_shift")


def _range_partition_and_sort(
    rows: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition and sort the rows, adding a partition ID and an index that is consecutive per partition.

    Range boundaries are sampled, so the result is checkpointed to keep it stable across task retries.
    """
    sorted_rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpointed(
        sorted_rows.withColumns(
            {
                _PARTITION_ID: F.spark_partition_id(),
                _ROW_INDEX: F.monotonically_increasing_id(),
            }
        )
    )
