"""Jobs that audit pagination: extract status and the continuity of offsets, next links and delta tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmirror.operators import extract_audit
from feedmirror.operators.extracts import EXTRACT_KEY, Extracts
from feedmirror.operators.keyed import with_keys_in
from feedmirror.plans.job_tables import JobTables
from feedmirror.sources.wire import JSON_V2_DELTA


def _read_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    return JobTables(spark, data_dir, output_dir).read("response_pages")


def _filter_delta_entities(responses: DataFrame) -> DataFrame:
    """Return all responses for entities with at least one response in the delta format."""
    return with_keys_in(
        responses,
        responses.filter(F.col("response_format") == JSON_V2_DELTA),
        ["entity_id"],
    )


def extract_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each extract's final status according to its pagination rule."""
    summary = Extracts.counted(_read_responses(spark, data_dir, output_dir)).summary()
    return summary.select(
        *EXTRACT_KEY,
        "ending",
        "last_page_no",
        "failed",
        "records_read",
        "pages_ignored",
    )


def running_batch_total(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each successful extract's progress: the records per page and the running total."""
    return extract_audit.compute_batch_progress(
        Extracts.counted(_read_responses(spark, data_dir, output_dir))
    )


def last_watermark(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the token each delta entity should resume from, and count discarded tokens."""
    return extract_audit.compute_watermarks(
        Extracts.counted(
            _filter_delta_entities(_read_responses(spark, data_dir, output_dir))
        )
    )


def offset_chain_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check that offset-paginated extracts requested every row exactly once."""
    return extract_audit.check_offset_continuity(
        _read_responses(spark, data_dir, output_dir)
    )


def follow_next_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Follow the next links of each link-paginated extract to detect broken links and cycles."""
    return extract_audit.trace_next_links(_read_responses(spark, data_dir, output_dir))


def delta_token_lineage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trace each delta extract's token lineage back to its initial load."""
    return extract_audit.build_token_lineage(
        _filter_delta_entities(_read_responses(spark, data_dir, output_dir))
    )
