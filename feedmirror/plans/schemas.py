"""Schema jobs across all entities: field name cleanup, type casting, drift detection and metadata validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmirror.operators import fields
from feedmirror.operators.definitions import check_merge_readiness
from feedmirror.plans.job_tables import JobTables
from feedmirror.sources.metadata import parse_declared_properties, parse_declared_types


def field_name_cleanup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each source field to a warehouse-safe column name and detect name collisions."""
    return fields.sanitize_field_names(
        JobTables(spark, data_dir, output_dir).read("response_pages")
    )


def conform_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Conform each extract to the schema of its first record, and report extracts whose types change."""
    tables = JobTables(spark, data_dir, output_dir)
    accepted, rejected = fields.conform_to_first_record(tables.read("response_pages"))
    tables.publish("rejected_extracts", rejected)
    return accepted


def schema_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report fields added or removed between an entity's consecutive loads."""
    return fields.detect_field_drift(
        JobTables(spark, data_dir, output_dir).read("response_pages")
    )


def metadata_mismatch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find source fields with no type in the service metadata, and declared properties missing from the data."""
    responses, metadata = JobTables(spark, data_dir, output_dir).read_all(
        "response_pages", "service_metadata"
    )
    return fields.find_metadata_mismatches(
        responses, parse_declared_properties(metadata)
    )


def typed_fields(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast the landed fields of all entities to the types declared in each entity's service metadata."""
    responses, metadata = JobTables(spark, data_dir, output_dir).read_all(
        "response_pages", "service_metadata"
    )
    return fields.cast_field_values(responses, parse_declared_types(metadata))


def not_null_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count records that violate the NOT NULL constraints declared in each entity's service metadata."""
    responses, metadata = JobTables(spark, data_dir, output_dir).read_all(
        "response_pages", "service_metadata"
    )
    return fields.find_required_field_violations(
        responses, parse_declared_types(metadata, only_required=True)
    )


def merge_preflight(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check that each keyed entity's landed data includes its merge key, change mode and counter fields."""
    return check_merge_readiness(
        *JobTables(spark, data_dir, output_dir).read_all(
            "response_pages", "control_rows"
        )
    )
