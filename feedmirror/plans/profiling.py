"""Jobs that profile landing and replica tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmirror.operators import profile
from feedmirror.operators.casting import cast_edm_columns
from feedmirror.operators.fields import profile_fields
from feedmirror.operators.pieces import with_source_file
from feedmirror.plans.feeds import STOCK_KEY, STOCK_TYPES
from feedmirror.plans.job_tables import JobTables
from feedmirror.sources.tables import table_path


def profile_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "lineitem",
) -> DataFrame:
    """Profile a workspace or input table using its file schema: data types, null counts and distinct counts."""
    stored_table = JobTables(spark, data_dir, output_dir).table(table)
    df = (
        stored_table.read()
        if stored_table.exists()
        else spark.read.parquet(table_path(data_dir, table))
    )
    return profile.profile_columns(df)


def profile_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the inspection landing table and publish the result."""
    column_stats = profile_table(spark, data_dir, output_dir, "inspection_landing")
    return JobTables(spark, data_dir, output_dir).publish(
        "landing_profile", column_stats
    )


def profile_replica(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute null and distinct counts for the typed stock replica, treating NaN as null."""
    column_stats = profile.profile_columns(
        JobTables(spark, data_dir, output_dir).read("stock_replica")
    )
    return column_stats.drop("ordinal", "data_type", "column_count")


def profile_all_entities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the fields of all entities in a single job, even though their schemas differ."""
    return profile_fields(JobTables(spark, data_dir, output_dir).read("response_pages"))


def profile_distinct_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the landed stock changes, using approximate distinct counts to reduce cost."""
    return profile.profile_columns_approx(
        JobTables(spark, data_dir, output_dir).read("stock_landing")
    )


def numeric_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise each numeric column of the stock replica, with exact quartiles."""
    return profile.summarise_numeric_columns(
        JobTables(spark, data_dir, output_dir).read("stock_replica")
    )


def numeric_summary_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise the stock measures of each landed run, with approximate quartiles."""
    measure_types = {
        name: STOCK_TYPES[name] for name in ("quantity", "pallets", "weight_kg")
    }
    df = JobTables(spark, data_dir, output_dir).read("stock_landing")
    return profile.summarise_numeric_columns_approx(
        cast_edm_columns(df, measure_types), list(measure_types)
    )


def distinct_keys_by_run_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate per-run and cumulative distinct stock key counts from a stored sketch per run and file.

    Sketches are computed only for new or changed data, so files from older runs need not be retained.
    """
    tables = JobTables(spark, data_dir, output_dir)
    sketch_table = tables.table("key_sketches")
    df = with_source_file(tables.read("stock_landing"), "stock_landing")
    if sketch_table.exists():
        return profile.estimate_distinct_keys_by_run(
            sketch_table.publish(
                profile.upsert_key_sketches(sketch_table.read(), df, STOCK_KEY)
            )
        )
    return profile.estimate_distinct_keys_by_run(
        sketch_table.publish(profile.key_sketches(df, STOCK_KEY))
    )
