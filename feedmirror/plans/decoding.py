"""Jobs that decode responses and service metadata, processing each document independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmirror.functions.names import METADATA_FIELD
from feedmirror.operators.extract_audit import find_malformed_responses
from feedmirror.plans.job_tables import JobTables
from feedmirror.sources.metadata import parse_declared_properties
from feedmirror.sources.responses import (
    DecodeLevel,
    decode_responses,
    explode_fields,
    explode_records,
    with_absolute_links,
)
from feedmirror.sources.wire import ATOM, JSON_V2, JSON_V2_DELTA, JSON_V4


def _decode_fields(
    tables: JobTables, formats: list[str], without_fields: str | None
) -> DataFrame:
    responses = tables.read("response_pages").select(
        "page_id", "response_format", "http_status", "body"
    )
    matching_responses = responses.filter(
        F.col("response_format").isin(formats) & (F.col("http_status") == 200)
    )
    pages = decode_responses(matching_responses, without_fields=without_fields).select(
        "page_id", "records"
    )
    return explode_fields(explode_records(pages))


def decode_atom(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode valid Atom XML responses into one row per record and field."""
    return _decode_fields(
        JobTables(spark, data_dir, output_dir), [ATOM], without_fields=None
    )


def decode_odata_v2(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode valid OData v2 JSON responses, with or without a delta token, into one row per record and field."""
    return _decode_fields(
        JobTables(spark, data_dir, output_dir),
        [JSON_V2, JSON_V2_DELTA],
        without_fields=METADATA_FIELD,
    )


def decode_odata_v4(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode valid OData v4 JSON responses into one row per record and field, with nested values as strings."""
    return _decode_fields(
        JobTables(spark, data_dir, output_dir), [JSON_V4], without_fields=METADATA_FIELD
    )


def decode_edmx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the service metadata documents into column definitions for each entity."""
    return parse_declared_properties(
        JobTables(spark, data_dir, output_dir).read("service_metadata")
    )


def page_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the record count, absolute next link and delta token of each valid response."""
    decoded = decode_responses(
        JobTables(spark, data_dir, output_dir).read("response_pages"),
        DecodeLevel.COUNTS,
    )
    valid_pages = with_absolute_links(decoded.filter(F.isnull("problem")))
    return valid_pages.select("page_id", "record_count", "next_link", "delta_token")


def response_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine undecodable responses with their raw bodies, and report the reason and whether a retry succeeded."""
    tables = JobTables(spark, data_dir, output_dir)
    quarantined = tables.publish(
        "quarantined_responses", find_malformed_responses(tables.read("response_pages"))
    )
    return quarantined.select(
        "page_id", "audit_id", "entity_id", "page_no", "reason", "recovered"
    )
