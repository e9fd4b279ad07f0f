"""Exact and approximate table profiling: null counts, distinct counts and numeric summaries."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from feedmirror.functions.columns import named, all_not_null
from feedmirror.operators.keyed import lookup
from feedmirror.operators.ordered import RunningAggregate, with_running_aggregates
from feedmirror.operators.pieces import (
    RUN_FILE_KEY,
    find_changed_run_files,
    filter_by_run_files,
)
from feedmirror.storage import checkpointed
from feedmirror.storage.files import count_input_files

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# 2^14 HyperLogLog registers give a standard error of 0.8% in about 8 kB.
SKETCH_BITS = 14

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` as decimal(5,2) with exact half-even rounding, or null if ``total`` is 0."""
    divisor = F.nullif(total, F.lit(0))
    scaled = part * 10_000
    quotient = F.call_function("div", scaled, divisor)
    should_round_up = 2 * (scaled % divisor) + quotient % 2 > divisor
    return ((quotient + should_round_up.cast("int")).cast("decimal(5,0)") / 100).cast(
        "decimal(5,2)"
    )


def _nan_to_null(field: StructField) -> Column:
    """Replace NaN with null, since both represent a missing value."""
    value = named(field.name)
    return (
        F.when(~F.isnan(value), value)
        if isinstance(field.dataType, DoubleType | FloatType)
        else value
    )


def _build_value_count_queries(df: DataFrame) -> Iterator[str]:
    """Yield one SQL query per data type, returning each distinct value's column ordinal, null flag and frequency.

    Grouping columns by type preserves their native types, whereas several ``count(distinct)`` in one aggregate
    would copy the full row per column. Parquet is columnar, so tables with few files are scanned
    column by column to use all cores. The queries expect columns named ``c1``, ``c2`` and so on.
    """

    def build_stack_query(stack_args: tuple[str, ...]) -> str:
        return f"SELECT stack({len(stack_args)}, {', '.join(stack_args)}) AS (ordinal, value) FROM {{rows}}"

    columns_by_type = defaultdict(list)
    for ordinal, field in enumerate(df.schema, 1):
        value = (
            f"nanvl(c{ordinal}, NULL)"
            if isinstance(field.dataType, DoubleType | FloatType)
            else f"c{ordinal}"
        )
        columns_by_type[field.dataType].append(f"{ordinal}, {value}")
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_scans = 2 * num_cores if 0 < count_input_files(df) < num_cores else 1
    for columns in columns_by_type.values():
        unpivot_sql = " UNION ALL ".join(
            map(
                build_stack_query,
                batched(columns, math.ceil(len(df.columns) / num_scans)),
            )
        )
        yield f"SELECT ordinal, value IS NULL, count(*) FROM ({unpivot_sql}) GROUP BY ordinal, value"


def _column_ordinals(df: DataFrame) -> DataFrame:
    return df.sparkSession.range(1, len(df.columns) + 1, numPartitions=1).selectExpr(
        "int(id) AS ordinal"
    )


def _column_metadata(df: DataFrame) -> list[Column]:
    """Return ``column_name``, ``ordinal`` and ``data_type`` expressions for the column at position ``ordinal``."""
    column = F.from_json(F.lit(json.dumps(df.dtypes)), "array<array<string>>")[
        F.col("ordinal") - 1
    ]
    return [
        column[0].alias("column_name"),
        F.col("ordinal"),
        column[1].alias("data_type"),
    ]


def describe_schema(df: DataFrame) -> DataFrame:
    """Return one row per column with its ``column_name``, 1-based ``ordinal`` and ``data_type``."""
    return _column_ordinals(df).select(*_column_metadata(df))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, type and exact null and distinct counts, along with the table's dimensions."""
    # Use one SQL statement: building the same plan with DataFrame calls takes a quarter of a small profile's runtime.
    ordinals = range(1, len(df.columns) + 1)
    zero_counts_sql = f"SELECT int(id) AS ordinal, true AS is_null, 0 AS uses FROM range(1, {ordinals.stop}, 1, 1)"
    column_stats = df.sparkSession.sql(
        f"""SELECT ordinal, sum(uses) AS total_rows, sum(if(is_null, uses, 0)) AS null_count,
                   count_if(NOT is_null) AS distinct_values
            FROM ({" UNION ALL ".join([zero_counts_sql, *_build_value_count_queries(df)])})
            GROUP BY ordinal""",
        rows=df.toDF(*(f"c{ordinal}" for ordinal in ordinals)),
    )
    return column_stats.select(
        *_column_metadata(df),
        "total_rows",
        F.lit(len(df.columns)).alias("column_count"),
        "null_count",
        percent(F.col("null_count"), F.col("total_rows")).alias("null_pct"),
        "distinct_values",
    )


def _distinct_count_sketch(is_present: Column, *values: Column) -> Column:
    """Build a HyperLogLog sketch. Hashing first supports any type, and empty strings, which the sketch would skip."""
    return F.hll_sketch_agg(F.when(is_present, F.xxhash64(*values)), SKETCH_BITS)


def profile_columns_approx(df: DataFrame) -> DataFrame:
    """Return exact row and null counts and an estimated distinct count per column, in one pass with no large shuffle."""

    def build_column_stats(field: StructField) -> Column:
        value = _nan_to_null(field)
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("total_rows"),
            F.count_if(value.isNull()).alias("null_count"),
            F.hll_sketch_estimate(
                _distinct_count_sketch(value.isNotNull(), value)
            ).alias("distinct_estimate"),
        )

    return df.agg(F.array(*map(build_column_stats, df.schema)).alias("columns")).select(
        F.inline("columns")
    )


def summarise_numeric_columns(df: DataFrame) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact quartiles of each numeric column's finite values.

    Spark's exact ``percentile`` collects all distinct values in one task. This instead ranks the distinct
    values with a distributed cumulative count and interpolates each quartile between adjacent ranks.
    """
    numeric_df = df.select(
        *(
            named(f.name).cast("double").alias(f.name)
            for f in df.schema
            if isinstance(f.dataType, NumericType)
        )
    )
    if not numeric_df.columns:
        raise ValueError("the table has no numeric column")
    value = F.col("value")
    frequency = F.col("uses")
    total = F.col("value_count")
    finite_values = numeric_df.unpivot([], None, "column_name", "value").filter(
        F.abs(value) < math.inf
    )
    value_counts = checkpointed(
        finite_values.groupBy("column_name", "value").agg(F.count("*").alias("uses"))
    )
    ranked = with_running_aggregates(
        value_counts,
        ["column_name"],
        ["value"],
        upto=RunningAggregate(F.sum, frequency),
    )
    moments = value_counts.groupBy("column_name").agg(
        F.sum(frequency).alias("value_count"),
        (F.sum(value * frequency) / F.sum(frequency)).alias("mean_value"),
    )

    def get_value_at(position: Column) -> Column:
        return F.min(F.when(F.col("upto") > position, value))

    def interpolate_quantile(probability: float) -> Column:
        position = (total - 1) * probability
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    sum_squared_deviations = F.sum(frequency * F.pow(value - F.col("mean_value"), 2))
    summary = (
        # Safe to broadcast: one row per column, regardless of data size.
        ranked.join(F.broadcast(moments), "column_name")
        .groupBy("column_name", "value_count", "mean_value")
        .agg(
            F.sqrt(F.try_divide(sum_squared_deviations, total - 1)).alias("std_value"),
            F.min(value).alias("min_value"),
            *(
                interpolate_quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            F.max(value).alias("max_value"),
        )
    )
    return (
        describe_schema(numeric_df)
        .select("column_name")
        .join(summary, "column_name", "left")
        .fillna(0, "value_count")
    )


def summarise_numeric_columns_approx(
    df: DataFrame, columns: Sequence[str], group_by: str = "audit_id"
) -> DataFrame:
    """Return the exact count, min and max and approximate quartiles per group and column, ignoring nulls and NaN."""

    def summarise_column(name: str) -> Column:
        value = named(name)
        quartiles = F.percentile_approx(
            value, list(QUARTILES.values()), QUANTILE_ACCURACY
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("value_count"),
            F.min(value).alias("min_value"),
            *(
                F.get(quartiles, index).alias(label)
                for index, label in enumerate(QUARTILES)
            ),
            F.max(value).alias("max_value"),
        )

    numeric_df = df.select(
        group_by,
        *(
            F.nanvl(named(name).cast("double"), F.lit(None)).alias(name)
            for name in columns
        ),
    )
    summaries = numeric_df.groupBy(group_by).agg(
        F.array(*map(summarise_column, columns)).alias("columns")
    )
    return summaries.select(group_by, F.inline("columns"))


def key_sketches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a ``row_count`` and ``key_sketch`` of non-null keys per ``RUN_FILE_KEY``, small enough to keep forever."""
    sketch = _distinct_count_sketch(all_not_null(keys), *map(named, keys))
    return df.groupBy(*RUN_FILE_KEY).agg(
        F.count("*").alias("row_count"), sketch.alias("key_sketch")
    )


def upsert_key_sketches(
    sketches: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``key_sketches`` for new or changed run files in ``df``, leaving the others unchanged."""
    changed_files = find_changed_run_files(df, sketches)
    return lookup(sketches, changed_files, RUN_FILE_KEY, "left_anti").unionByName(
        key_sketches(filter_by_run_files(df, changed_files), keys)
    )


def estimate_distinct_keys_by_run(sketches: DataFrame) -> DataFrame:
    """Estimate per-run and cumulative distinct key counts using only the stored ``key_sketches``."""
    sketches = sketches.groupBy("audit_id").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_union_agg("key_sketch").alias("key_sketch"),
    )
    cumulative_sketches = with_running_aggregates(
        sketches,
        [],
        ["audit_id"],
        so_far=RunningAggregate(F.hll_union_agg, F.col("key_sketch")),
    )
    return cumulative_sketches.select(
        "audit_id",
        "row_count",
        F.hll_sketch_estimate("key_sketch").alias("run_keys"),
        F.hll_sketch_estimate("so_far").alias("keys_so_far"),
    )
