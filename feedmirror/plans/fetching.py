"""Jobs that create runs and call the entities' live HTTP services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmirror.operators import control
from feedmirror.operators.control_updates import create_runs
from feedmirror.operators.keyed import first_per_key
from feedmirror.plans.job_tables import JobTables
from feedmirror.sources.http import Fetcher
from feedmirror.storage import checkpointed


def open_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source_instance: str | None = None,
    scheduler: str = "Manual",
) -> DataFrame:
    """Create an audit row for each source instance that has an idle entity, and return the new rows."""
    tables = JobTables(spark, data_dir, output_dir)
    is_ready = control.is_ready(
        control.ACTIVE, control.STATUS_ONBOARDING, source_instance=source_instance
    )
    return add_runs(tables, tables.read("control_rows").filter(is_ready), scheduler)


def extract_live_endpoints(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fetcher: Fetcher | None = None,
) -> DataFrame:
    """Fetch each claimed entity from its HTTP service, then store and return the raw responses.

    Responses belong to the run that claimed the entity. Repeated fetches within that run count as retries.
    """
    tables = JobTables(spark, data_dir, output_dir)
    claims = control.with_claiming_run(*tables.read_all("control_rows", "job_runs"))
    return add_responses(
        tables, control.build_fetch_tasks(claims), fetcher or Fetcher()
    )


def fetch_service_metadata(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fetcher: Fetcher | None = None,
) -> DataFrame:
    """Refresh each entity's metadata and return all documents. Failed or truncated responses are ignored."""
    tables = JobTables(spark, data_dir, output_dir)
    control_rows, existing = tables.read_all("control_rows", "service_metadata")
    fetched = (fetcher or Fetcher()).metadata(
        control.resolve_endpoints(control_rows).join(
            control.build_tasks(control_rows), "entity_id"
        )
    )
    latest = first_per_key(
        existing.unionByName(fetched), ["entity_id"], [F.desc("fetched_at")]
    )
    return tables.publish("service_metadata", latest)


def add_runs(tables: JobTables, control_rows: DataFrame, scheduler: str) -> DataFrame:
    """Store and return a new run for each source instance in ``control_rows``."""
    runs = tables.read("job_runs")
    new_runs = checkpointed(create_runs(control_rows, runs, scheduler))
    tables.publish("job_runs", runs.unionByName(new_runs))
    return new_runs


def add_responses(tables: JobTables, tasks: DataFrame, fetcher: Fetcher) -> DataFrame:
    """Fetch, append and return the responses for ``tasks``, continuing from the highest stored page ID.

    The fetcher uses each entity's largest previous page count to decide how many tasks to split it across.
    """
    if tables.has("response_pages"):
        expected_pages = (
            tables.read("response_pages")
            .groupBy("entity_id")
            .agg(F.max("page_no").alias("expected_pages"))
        )
        tasks = tasks.join(expected_pages, "entity_id", "left")
    return tables.table("response_pages").append(
        fetcher.responses(tasks, tables.next_id("response_pages", "page_id"))
    )
