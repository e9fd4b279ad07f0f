"""Parse and validate the manually maintained control table: flags, task order, tasks and first requests."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmirror.functions.columns import first_matching_label, matching_labels
from feedmirror.functions.documents import (
    JsonField,
    build_variant_schema,
    with_json_columns,
)
from feedmirror.functions.names import qualified_name
from feedmirror.functions.text import (
    cleaned,
    is_blank,
    split_keys,
    to_flag,
    to_long,
    trimmed,
)
from feedmirror.functions.urls import (
    first_segment,
    metadata_url,
    apply_selection_filter,
)
from feedmirror.operators.keyed import lookup
from feedmirror.sources.task_files import DEFAULT_PARQUET_PATH
from feedmirror.sources.wire import ATOM, FORMATS, SINGLE_RESPONSE, SOURCE_TYPES

# Values of status_id.
ACTIVE = 1
STATUS_ONBOARDING = 5

# Values of running_status.
IDLE = 0
CLAIMED = 1
FAILED = 2

# Default for each flag when it is null.
FLAG_DEFAULTS = {
    "add_audit_id": True,
    "add_entity_id": True,
    "add_extracted_at_utc": True,
    "archive_overwrite": True,
    "archive_enabled": False,
    "archive_delete_source_after": False,
    "delete_local_file": False,
}

SELECTION_SCHEMA = {
    "start_date": JsonField("start_date"),
    "selection_filter": JsonField("filter"),
}
DESTINATION = ("destination_database", "destination_schema", "destination_table")


def flag(name: str) -> Column:
    """Parse a flag column as a non-null boolean."""
    return to_flag(name, FLAG_DEFAULTS[name])


def is_ready(*status_ids: int, source_instance: str | None = None) -> Column:
    """Check whether a row is idle, has one of ``status_ids`` and matches ``source_instance`` if given. Never null."""
    condition = F.col("status_id").isin(*status_ids) & (F.col("running_status") == IDLE)
    if source_instance is not None:
        condition &= F.col("source_instance") == source_instance
    return condition.eqNullSafe(True)


def has_no_url() -> Column:
    """Check whether a row has neither a delta token nor an initial URL."""
    return is_blank("source_url_init") & is_blank("source_delta_url")


def task_order() -> list[Column]:
    """Return the sort keys for task execution. A missing or invalid pool or order defaults to 1."""
    return [
        to_long("pool_id", 1).alias("pool_id"),
        to_long("order_id", 1).alias("order_id"),
        F.col("entity_id"),
    ]


def replica_name() -> Column:
    """Return the sanitised three-part name of a row's target table, or null if any part is invalid."""
    return qualified_name(*DESTINATION)


def with_claiming_run(control: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the claimed rows with the claiming run's ``audit_id``, which is null if the run is unknown."""
    audit_ids_by_guid = runs.groupBy(F.col("run_guid").alias("last_run_id")).agg(
        F.max("audit_id").alias("audit_id")
    )
    return lookup(
        control.filter(F.col("running_status") == CLAIMED),
        audit_ids_by_guid,
        ["last_run_id"],
        "left",
    )


def _rejection_conditions() -> dict[str, Column]:
    """Return the conditions that prevent a row from becoming a task, keyed by rejection reason."""
    return {
        "bad_entity_id": F.col("entity_id") <= 0,
        "no_instance": is_blank("source_instance"),
        "no_entity": is_blank("source_entity"),
        "no_connection": is_blank("source_connection_details"),
    }


def _source_settings() -> list[Column]:
    return [
        cleaned("source_connection_details").alias("credential"),
        cleaned("source_type", SINGLE_RESPONSE).alias("source_type"),
        cleaned("response_format", ATOM).alias("response_format"),
    ]


def _with_parsed_selection(control: DataFrame) -> DataFrame:
    parsed = with_json_columns(
        control,
        "selection_json",
        selection=("$", build_variant_schema(SELECTION_SCHEMA.values())),
    )
    return parsed.withColumns(
        {name: field.read_from("selection") for name, field in SELECTION_SCHEMA.items()}
    )


def _with_first_request(control: DataFrame) -> DataFrame:
    start_urls = {
        "delta": cleaned("source_delta_url"),
        "init": cleaned("source_url_init"),
    }
    base_url = F.coalesce(*start_urls.values())
    return _with_parsed_selection(control).withColumns(
        {
            "start_from": first_matching_label(
                {name: url.isNotNull() for name, url in start_urls.items()}
            ),
            "request_url": apply_selection_filter(
                base_url, F.col("selection_filter"), F.col("start_date")
            ),
        }
    )


def get_rejected_rows(control: DataFrame) -> DataFrame:
    """Return the ``entity_id`` and first rejection ``reason`` of each row that ``build_tasks`` excludes."""
    return control.select(
        "entity_id", first_matching_label(_rejection_conditions()).alias("reason")
    ).filter(F.isnotnull("reason"))


def build_tasks(control: DataFrame) -> DataFrame:
    """Convert valid rows into trimmed, typed tasks with all defaults applied."""
    return _with_parsed_selection(
        control.filter(first_matching_label(_rejection_conditions()).isNull())
    ).select(
        "entity_id",
        cleaned("source_instance").alias("source_instance"),
        cleaned("source_entity").alias("entity_name"),
        *_source_settings(),
        cleaned("local_parquet_path", DEFAULT_PARQUET_PATH).alias("local_parquet_path"),
        F.coalesce("status_id", F.lit(ACTIVE)).alias("status_id"),
        F.coalesce("running_status", F.lit(IDLE)).alias("running_status"),
        *task_order()[:2],
        to_long("delta_indicator", 0).alias("delta_indicator"),
        split_keys("key_columns").alias("business_keys"),
        *SELECTION_SCHEMA,
        *(
            flag(name).alias(name)
            for name in ("add_audit_id", "archive_enabled", "delete_local_file")
        ),
    )


def find_config_problems(control: DataFrame) -> DataFrame:
    """Return one row per entity and ``problem`` that would fail its task before or after the extract."""
    problem_conditions = {
        **_rejection_conditions(),
        "no_url": has_no_url(),
        "unknown_source_type": ~cleaned("source_type").isin(*SOURCE_TYPES),
        "unknown_format": ~cleaned("response_format").isin(*FORMATS),
        "bad_selection": ~is_blank("selection_json") & F.isnull("document"),
        "landing_incomplete": ~is_blank("stage_connection")
        & (is_blank("stage_container") | is_blank("parquet_filename")),
        "archive_incomplete": flag("archive_enabled")
        & (is_blank("archive_connection") | is_blank("archive_container")),
    }
    parsed = with_json_columns(
        control, trimmed("selection_json"), document=("$", "variant")
    )
    return parsed.select(
        "entity_id", F.explode(matching_labels(problem_conditions)).alias("problem")
    )


def build_first_requests(control: DataFrame) -> DataFrame:
    """Return each entity's first ``request_url`` and its ``start_from`` mode (delta token or initial URL).

    The selection filter, with ``{start_date}`` substituted, is merged into the URL's query string.
    """
    return _with_first_request(control).select("entity_id", "start_from", "request_url")


def build_fetch_tasks(claims: DataFrame) -> DataFrame:
    """Build fetch tasks from control rows that include their run's ``audit_id``.

    Invalid rows and rows without a run or URL are dropped.
    """
    requests = _with_first_request(
        claims.filter(first_matching_label(_rejection_conditions()).isNull())
    )
    initial_url = cleaned("source_url_init", "").alias("initial_url")
    return requests.select(
        "audit_id", "entity_id", *_source_settings(), "request_url", initial_url
    ).dropna()


def resolve_endpoints(control: DataFrame) -> DataFrame:
    """Return each entity's service root and metadata URL, deriving the latter from the data URL if not configured."""
    data_url = cleaned("source_url_init")
    derived_url = metadata_url(data_url)
    return control.select(
        "entity_id",
        derived_url.alias("derived_metadata_url"),
        F.coalesce(cleaned("source_metadata_service_url"), derived_url).alias(
            "metadata_url"
        ),
        first_segment(data_url).alias("service_root"),
    )


def find_destination_collisions(control: DataFrame) -> DataFrame:
    """Find target tables that multiple distinct destination names resolve to after sanitising, ignoring case."""
    return (
        control.groupBy(*DESTINATION)
        .agg(F.count("*").alias("entities"), F.min("entity_id").alias("entity_id"))
        .groupBy(
            F.translate(replica_name(), ascii_lowercase, ascii_uppercase).alias(
                "replica_name"
            )
        )
        .agg(
            F.count("*").alias("spellings"),
            F.sum("entities").alias("entity_count"),
            F.min("entity_id").alias("first_entity_id"),
        )
        .filter(F.isnotnull("replica_name") & (F.col("spellings") > 1))
    )
