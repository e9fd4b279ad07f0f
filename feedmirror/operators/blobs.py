"""Plan object storage maintenance by joining against the blob listing.

These functions do not modify storage. They compute what to copy and delete, and the resulting listing; the
storage service's own bulk operations execute the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmirror.functions.columns import first_matching_label
from feedmirror.functions.paths import blob_path, enclosing_folders, join_path, rendered
from feedmirror.functions.text import cleaned, is_blank
from feedmirror.operators.control import ACTIVE, flag, is_ready, task_order
from feedmirror.operators.extracts import EXTRACT_KEY
from feedmirror.operators.keyed import first_per_key, lookup, without_keys_in
from feedmirror.sources.task_files import DEFAULT_PARQUET_PATH

LANDING_CONTAINER = "raw"
DEFAULT_LOG_NAME = "run_{audit_id}.jsonl"

# Placeholder for the entity's landing folder in an archive directory template.
LANDING_DIRECTORY = "{directory}"


def _render_run_template(template_col: str, default: str | None = None) -> Column:
    return rendered(
        cleaned(template_col, default), F.col("audit_id"), F.col("run_guid")
    )


def _landed_file_path(container_col: str, directory: str = LANDING_DIRECTORY) -> Column:
    landing_folder = F.btrim(cleaned("stage_directory", ""), F.lit("/"))
    resolved_directory = F.replace(
        F.lit(directory), F.lit(LANDING_DIRECTORY), landing_folder
    )
    folder = "stage_directory" if directory == LANDING_DIRECTORY else resolved_directory
    return blob_path(container_col, folder, _render_run_template("parquet_filename"))


def _join_control_and_runs(
    extracts: DataFrame, control: DataFrame, runs: DataFrame
) -> DataFrame:
    """Join each distinct extract to its control row and run GUID."""
    extract_keys = extracts.select(*EXTRACT_KEY).distinct()
    return lookup(
        lookup(extract_keys, control, ["entity_id"]),
        runs.select("audit_id", "run_guid"),
        ["audit_id"],
    )


def _get_latest_per_path(files: DataFrame, path_col: str) -> DataFrame:
    return first_per_key(files, [path_col], [F.desc(name) for name in EXTRACT_KEY])


def resolve_file_locations(
    extracts: DataFrame, control: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return each extract's ``local_path`` and ``landing_path``, and whether a later extract overwrites the latter."""
    files = _join_control_and_runs(extracts, control, runs).select(
        *EXTRACT_KEY,
        _render_run_template("local_parquet_path", DEFAULT_PARQUET_PATH).alias(
            "local_path"
        ),
        _landed_file_path("stage_container").alias("landing_path"),
    )
    latest_extracts = _get_latest_per_path(files, "landing_path").select(
        *EXTRACT_KEY, F.lit(True).alias("survives")
    )
    is_overwritten = F.isnotnull("landing_path") & F.isnull("survives")
    return files.join(latest_extracts, EXTRACT_KEY, "left").select(
        *files.columns, is_overwritten.alias("overwritten")
    )


def _build_archive_pairs(
    outcomes: DataFrame,
    control: DataFrame,
    runs: DataFrame,
    blobs: DataFrame,
    directory: str,
) -> DataFrame:
    """Return the ``source`` and ``archive`` paths and any listed blobs per successful task with archiving enabled."""
    archive_entities = control.filter(
        flag("archive_enabled") & ~is_blank("archive_connection")
    )
    pairs = _join_control_and_runs(
        outcomes.filter("succeeded"), archive_entities, runs
    ).select(
        *EXTRACT_KEY,
        _landed_file_path("stage_container").alias("source_path"),
        _landed_file_path("archive_container", directory).alias("archive_path"),
        flag("archive_delete_source_after").alias("releases"),
    )
    for side in ("source", "archive"):
        blob_sizes = blobs.select(
            F.col("blob_path").alias(f"{side}_path"), F.struct("size_bytes").alias(side)
        )
        pairs = lookup(
            pairs.filter(F.isnotnull(f"{side}_path")),
            blob_sizes,
            [f"{side}_path"],
            "left",
        )
    return pairs


def archive_plan(
    outcomes: DataFrame,
    control: DataFrame,
    runs: DataFrame,
    blobs: DataFrame,
    directory: str = LANDING_DIRECTORY,
) -> DataFrame:
    """Plan the copy to ``directory`` and any source deletion for each successful task with archiving enabled."""
    source_exists = F.isnotnull("source")
    outcome = first_matching_label(
        {
            "missing": ~source_exists,
            "replaced": F.isnotnull("archive"),
            "copied": source_exists,
        }
    )
    should_delete_source = (
        F.col("releases")
        & source_exists
        & (F.col("source_path") != F.col("archive_path"))
    )
    return _build_archive_pairs(outcomes, control, runs, blobs, directory).select(
        *EXTRACT_KEY,
        "source_path",
        "archive_path",
        outcome.alias("outcome"),
        "source.size_bytes",
        should_delete_source.alias("source_deleted"),
    )


def audit_archive(
    outcomes: DataFrame,
    control: DataFrame,
    runs: DataFrame,
    blobs: DataFrame,
    directory: str = LANDING_DIRECTORY,
) -> DataFrame:
    """Check whether each successful task with archiving enabled has a restorable copy in ``directory``.

    The ``finding`` is ``lost`` (neither file is listed), ``not_archived``, ``size_differs``, ``intact``, or
    ``unverified`` if the copy exists but there is no size to compare it with.
    """
    source_bytes = F.col("source.size_bytes")
    archive_bytes = F.col("archive.size_bytes")
    findings = {
        "lost": F.isnull("archive") & F.isnull("source"),
        "not_archived": F.isnull("archive"),
        "size_differs": source_bytes != archive_bytes,
        "intact": source_bytes == archive_bytes,
        "unverified": F.lit(True),
    }
    return _build_archive_pairs(outcomes, control, runs, blobs, directory).select(
        *EXTRACT_KEY,
        "archive_path",
        first_matching_label(findings).alias("finding"),
        source_bytes.alias("source_bytes"),
        archive_bytes.alias("archive_bytes"),
    )


def find_orphaned_blobs(
    extracts: DataFrame, control: DataFrame, runs: DataFrame, blobs: DataFrame
) -> DataFrame:
    """Return the blobs in landing containers that match no extract's landing path."""
    containers = control.select(
        F.concat(cleaned("stage_container"), F.lit("/")).alias("folder")
    ).distinct()
    landing_paths = _join_control_and_runs(extracts, control, runs).select(
        _landed_file_path("stage_container").alias("blob_path")
    )
    return without_keys_in(
        find_blobs_in_folders(blobs, containers).drop("folder"),
        landing_paths,
        ["blob_path"],
    ).distinct()


def apply_archive_plan(blobs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the blob listing after applying an ``archive_plan``. Copies keep their source's size and timestamp."""
    copies = (
        _get_latest_per_path(plan.filter(F.col("outcome") != "missing"), "archive_path")
        .select("archive_path", F.col("source_path").alias("blob_path"))
        .transform(lookup, blobs, ["blob_path"])
        .withColumn("blob_path", F.col("archive_path"))
        .select(*blobs.columns)
    )
    deleted_sources = plan.filter("source_deleted").select(
        F.col("source_path").alias("blob_path")
    )
    stale_paths = deleted_sources.union(copies.select("blob_path")).distinct()
    return blobs.join(stale_paths, "blob_path", "left_anti").unionByName(copies)


def get_folders_to_clear(control: DataFrame) -> DataFrame:
    """Return the landing ``folder`` of each source instance that has an entity ready to load."""
    instances = control.filter(is_ready(ACTIVE)).select(
        cleaned("source_instance").alias("source_instance")
    )
    folder = F.concat(F.lit(f"{LANDING_CONTAINER}/"), "source_instance", F.lit("/"))
    return instances.dropna().distinct().withColumn("folder", folder)


def find_blobs_in_folders(blobs: DataFrame, folders: DataFrame) -> DataFrame:
    """Return one row per blob and distinct ``folder`` that contains it, at any depth."""
    return lookup(
        blobs.withColumn("folder", F.explode(enclosing_folders("blob_path"))),
        folders,
        ["folder"],
    )


def summarise_cleared_blobs(folders: DataFrame, deleted_blobs: DataFrame) -> DataFrame:
    """Return the count and total bytes of ``deleted_blobs`` for each source instance in ``folders``."""
    totals = deleted_blobs.groupBy("source_instance").agg(
        F.count("*").alias("deleted_count"), F.sum("size_bytes").alias("deleted_bytes")
    )
    return (
        folders.select("source_instance")
        .join(totals, "source_instance", "left")
        .fillna(0)
    )


def shipping_plan(
    runs: DataFrame, log_lines: DataFrame, task_files: DataFrame, control: DataFrame
) -> DataFrame:
    """Return each logged run's log and task file destinations, and whether local copies may be deleted.

    Destinations come from the first active entity in the run's instance that has a log connection.
    """
    settings = F.struct(
        "entity_id",
        "log_container",
        "log_directory",
        "log_execution_filename",
        "log_task_config_filename",
    )
    instance_settings = (
        control.filter(F.col("status_id") == ACTIVE)
        .groupBy("source_instance")
        .agg(
            F.min_by(
                settings, F.when(~is_blank("log_connection"), F.struct(*task_order()))
            ).alias("settings"),
            F.bool_or(flag("delete_local_file")).alias("delete_local_files"),
        )
        .select("source_instance", "settings.*", "delete_local_files")
    )
    log_blob = join_path(
        "log_directory",
        _render_run_template("log_execution_filename", DEFAULT_LOG_NAME),
    )
    task_blob = join_path(
        "log_directory", _render_run_template("log_task_config_filename")
    )
    return (
        runs.join(
            log_lines.groupBy("audit_id").agg(
                F.count_distinct("line_no").alias("line_count")
            ),
            "audit_id",
        )
        .join(
            task_files.select("audit_id", F.lit(True).alias("has_task_file")),
            "audit_id",
            "left",
        )
        .transform(lookup, instance_settings, ["source_instance"], "left")
        .select(
            "audit_id",
            "line_count",
            F.col("entity_id").alias("config_entity_id"),
            cleaned("log_container").alias("container"),
            F.when(F.isnotnull("entity_id"), log_blob).alias("log_blob"),
            F.when(F.col("has_task_file"), task_blob).alias("task_blob"),
            F.col("delete_local_files").eqNullSafe(True).alias("delete_local_files"),
        )
    )


def get_shipped_content(
    plan: DataFrame, log_lines: DataFrame, task_files: DataFrame
) -> DataFrame:
    """Return the ``text`` and target ``blob_name`` of each log line and task file in a ``shipping_plan``."""

    def with_destination(content: DataFrame, blob_col: str) -> DataFrame:
        targets = plan.select(
            "audit_id", "container", F.col(blob_col).alias("blob_name")
        ).filter(F.isnotnull("blob_name"))
        return lookup(content, targets, ["audit_id"])

    log_content = with_destination(
        log_lines.select("audit_id", "line_no", F.col("raw_line").alias("text")),
        "log_blob",
    )
    task_content = task_files.select(
        "audit_id", F.lit(1).alias("line_no"), F.col("body").alias("text")
    )
    return log_content.distinct().unionByName(
        with_destination(task_content, "task_blob")
    )
