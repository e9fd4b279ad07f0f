"""Object storage maintenance jobs: landing path resolution, archiving, cleanup and log shipping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmirror.operators import blobs
from feedmirror.operators.extracts import EXTRACT_KEY
from feedmirror.plans.job_tables import JobTables


def landing_paths(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve each extract's local and landing paths, and flag extracts overwritten by another."""
    tables = JobTables(spark, data_dir, output_dir)
    return blobs.resolve_file_locations(
        *tables.read_all("response_pages", "control_rows", "job_runs")
    )


def archive_landed_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_directory: str = blobs.LANDING_DIRECTORY,
) -> DataFrame:
    """Build an archive plan for the landed files of successful tasks, and publish the updated blob listing.

    Copies go to ``archive_directory`` in the entity's archive container, where ``{directory}`` expands to its
    landing folder. A missing source file is reported in ``outcome`` and does not fail the job.
    """
    tables = JobTables(spark, data_dir, output_dir)
    task_outcomes, control_rows, runs, listing = tables.read_all(
        "task_outcomes", "control_rows", "job_runs", "stored_blobs"
    )
    plan = tables.publish(
        "archive_plan",
        blobs.archive_plan(
            task_outcomes, control_rows, runs, listing, archive_directory
        ),
    )
    tables.publish("stored_blobs", blobs.apply_archive_plan(listing, plan))
    return plan


def verify_archive_copies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_directory: str = blobs.LANDING_DIRECTORY,
) -> DataFrame:
    """Check that each landed file due for archiving has a copy of the same size before the source is deleted."""
    tables = JobTables(spark, data_dir, output_dir)
    inputs = tables.read_all(
        "task_outcomes", "control_rows", "job_runs", "stored_blobs"
    )
    return blobs.audit_archive(*inputs, archive_directory)


def orphaned_blobs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find files in the landing containers that no known task wrote but a folder scan would still load."""
    tables = JobTables(spark, data_dir, output_dir)
    outcome_keys, response_keys = (
        df.select(*EXTRACT_KEY)
        for df in tables.read_all("task_outcomes", "response_pages")
    )
    control_rows, runs, listing = tables.read_all(
        "control_rows", "job_runs", "stored_blobs"
    )
    return blobs.find_orphaned_blobs(
        outcome_keys.union(response_keys), control_rows, runs, listing
    )


def clear_landing_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Plan landing folder cleanup for each source instance ready to load, and publish the updated blob listing."""
    tables = JobTables(spark, data_dir, output_dir)
    folders = blobs.get_folders_to_clear(tables.read("control_rows"))
    listing = tables.read("stored_blobs")
    cleared = tables.publish(
        "cleared_blobs", blobs.find_blobs_in_folders(listing, folders)
    )
    tables.publish("stored_blobs", listing.join(cleared, "blob_path", "left_anti"))
    return blobs.summarise_cleared_blobs(folders, cleared)


def ship_run_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ship each run's log and task file using the blob names configured for its entities.

    Shipping a run again overwrites its previous output.
    """
    tables = JobTables(spark, data_dir, output_dir)
    runs, log_lines, task_files, control_rows = tables.read_all(
        "job_runs", "run_log_lines", "task_files", "control_rows"
    )
    plan = tables.publish(
        "shipping_plan", blobs.shipping_plan(runs, log_lines, task_files, control_rows)
    )
    tables.landing("shipped_logs", ["blob_name", "audit_id"]).land(
        blobs.get_shipped_content(plan, log_lines, task_files)
    )
    return plan.drop("container")
