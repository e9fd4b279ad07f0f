"""End-to-end tests of two nightly runs on a fresh deployment, using stubbed services."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest

from feedmirror.operators.entity_replicas import EntityReplicas
from feedmirror.operators.typed_tables import read_typed_table
from feedmirror.plans import (
    control,
    fetching,
    importing,
    replication,
    retention,
    run_logs,
    scheduled_run,
)
from feedmirror.plans.scheduled_run import replication_run
from feedmirror.sources.tables import SCHEMAS
from feedmirror.storage import Workspace
from tests.support.compare import assert_rows, assert_schema
from tests.support.datasets import write_table
from tests.support.services import make_stub_fetcher, make_linked_page

ORDERS, SITES, BROKEN, OTHER = (
    f"https://h.test/{name}/Data" for name in ("orders", "sites", "broken", "other")
)
METADATA = """<Schema xmlns="http://schemas.microsoft.com/ado/2008/09/edm"><EntityType Name="Data">
    <Property Name="No" Type="Edm.Int32"/><Property Name="Due" Type="Edm.DateTime"/></EntityType></Schema>"""


def _make_order(order_no, due_date=None, mode="U"):
    return {"No": order_no, "Due": due_date, "ODQ_CHANGEMODE": mode, "__metadata": {}}


INITIAL_LOAD_RESPONSES = {
    "https://h.test/orders/$metadata": METADATA,
    ORDERS: make_linked_page(
        _make_order(1, "2025-01-01"), _make_order(2), link=f"{ORDERS}?page=2"
    ),
    f"{ORDERS}?page=2": make_linked_page(
        _make_order(3, "/Date(0)/"), token=f"{ORDERS}?since=1"
    ),
    SITES: make_linked_page({"Name": "old"}, {"Name": "old"}),
}
DELTA_LOAD_RESPONSES = {
    f"{ORDERS}?since=1": make_linked_page(
        _make_order("001", "2025-02-02"),
        _make_order(2, mode="D"),
        _make_order(4),
        token="after two",
    ),
    SITES: make_linked_page({"Name": "new"}),
}


def _set_up_deployment(spark, base_dir):
    defaults = {
        "source_instance": "A",
        "source_entity": "E",
        "source_connection_details": "login",
        "status_id": 1,
    }
    defaults |= {
        "running_status": 0,
        "source_type": "sap",
        "response_format": "odata_sap",
    }
    orders_config = {
        "key_columns": "No",
        "archive_enabled": "yes",
        "archive_delete_source_after": "1",
    }
    orders_config |= {
        "destination_database": "DB",
        "destination_schema": "S",
        "destination_table": "Open-Orders",
    }
    rows = [
        defaults | {"entity_id": 1, "source_url_init": ORDERS} | orders_config,
        defaults | {"entity_id": 2, "source_url_init": SITES},
        defaults | {"entity_id": 3, "source_url_init": BROKEN},
        defaults | {"entity_id": 4, "source_url_init": OTHER, "source_instance": "B"},
    ]
    write_table(base_dir / "in/control_rows.parquet", "control_rows", rows)
    job_args = spark, str(base_dir / "in"), str(base_dir / "out")
    importing.create_missing_tables(*job_args)
    return job_args, Workspace(spark, str(base_dir / "out"))


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    job_args, workspace = _set_up_deployment(spark, tmp_path_factory.mktemp("site"))
    reports = []
    for responses in (INITIAL_LOAD_RESPONSES, DELTA_LOAD_RESPONSES):
        fetching.fetch_service_metadata(*job_args, make_stub_fetcher(responses))
        reports.append(
            replication_run(
                *job_args,
                source_instance="A",
                fetcher=make_stub_fetcher(responses),
                typed_tables=True,
            )
        )
    return SimpleNamespace(place=job_args, workspace=workspace, reports=reports)


def test_failed_task_does_not_block_others_and_is_not_reclaimed(site):
    first, second = (
        report.select("entity_id", "audit_id", "running_status", "rows_landed")
        for report in site.reports
    )
    assert_rows(first, [(1, 1, 0, 3), (2, 1, 0, 2), (3, 1, 2, 0)])
    assert_rows(second, [(1, 2, 0, 3), (2, 2, 0, 1)])


def test_control_table_stores_status_error_and_delta_token(site):
    control_df = site.workspace.table("control_rows").read()
    assert_rows(
        control_df.select(
            "entity_id", "running_status", "source_delta_url", "last_error_message"
        ),
        [
            (1, 0, "after two", None),
            (2, 0, None, None),
            (3, 2, None, "Extract failed at page 1: http_error"),
            (4, 0, None, None),
        ],
    )


def test_merges_keyed_entities_on_typed_keys_and_reloads_keyless_entities(site):
    replication.onboard_entities(*site.place)
    orders_df = replication.export_entity(*site.place, entity_id=1)
    assert_schema(
        orders_df,
        "No decimal(38,0), Due timestamp_ntz, ODQ_CHANGEMODE string, AUDIT_ID bigint",
    )
    expected = [
        (1, datetime(2025, 2, 2), "U", 2),
        (3, datetime(1970, 1, 1), "U", 1),
        (Decimal(4), None, "U", 2),
    ]
    assert_rows(site.workspace.table("exports/DB.S.Open_Orders").read(), expected)
    assert_rows(replication.export_entity(*site.place, entity_id=2), [("new", 2)])


def test_final_step_publishes_typed_table_per_entity(site):
    catalog_df = site.workspace.table("typed_table_files").read()
    orders_df = read_typed_table(catalog_df, 1)
    assert_schema(
        orders_df,
        "No decimal(38,0), Due timestamp_ntz, ODQ_CHANGEMODE string, AUDIT_ID bigint",
    )
    assert_rows(
        orders_df,
        [
            (1, datetime(2025, 2, 2), "U", 2),
            (3, datetime(1970, 1, 1), "U", 1),
            (4, None, "U", 2),
        ],
    )
    assert_rows(read_typed_table(catalog_df, 2), [("new", 2)])
    (superseded,) = (
        retention.unused_storage(*site.place)
        .filter("table_name = 'typed_tables'")
        .collect()
    )
    assert (
        not superseded.may_be_in_progress
        and superseded.folder not in orders_df.inputFiles()[0]
    )


@pytest.mark.parametrize(
    ("documents", "key"),
    [
        ((METADATA, METADATA[:-9]), 1),
        ((None, METADATA), 1),
        ((METADATA, METADATA.replace("Int32", "String")), "001"),
    ],
    ids=["good then cut", "absent then present", "retyped"],
)
def test_updates_and_deletes_match_existing_rows_when_metadata_changes(
    spark, tmp_path, documents, key
):
    job_args, workspace = _set_up_deployment(spark, tmp_path)
    batches = [
        [_make_order("001"), _make_order("002")],
        [_make_order("001", "2025-02-02"), _make_order("002", mode="D")],
    ]
    for document, records in zip(documents, batches, strict=True):
        metadata_df = spark.createDataFrame(
            [(1, None, document)], SCHEMAS["service_metadata"]
        )
        workspace.table("service_metadata").publish(metadata_df)
        replication_run(
            *job_args,
            fetcher=make_stub_fetcher({ORDERS: make_linked_page(*records)}),
            typed_tables=True,
        )
    assert_rows(
        read_typed_table(workspace.table("typed_table_files").read(), 1),
        [(key, datetime(2025, 2, 2), "U", 3)],
    )


def test_only_valid_document_overwrites_stored_metadata(spark, tmp_path):
    job_args, _ = _set_up_deployment(spark, tmp_path)
    retyped = METADATA.replace("Int32", "Int64")
    for body, expected in (
        (METADATA, METADATA),
        (retyped[:-9], METADATA),
        ("<html/>", METADATA),
        (retyped, retyped),
    ):
        result = fetching.fetch_service_metadata(
            *job_args, make_stub_fetcher({"https://h.test/orders/$metadata": body})
        )
        assert_rows(result.select("entity_id", "body"), [(1, expected)])


def test_fetches_claimed_entities_and_stores_responses(spark, tmp_path):
    job_args, workspace = _set_up_deployment(spark, tmp_path)
    fetching.open_runs(*job_args, source_instance="A")
    control.claim_tasks(*job_args)
    fetching.extract_live_endpoints(
        *job_args, make_stub_fetcher(INITIAL_LOAD_RESPONSES)
    )
    responses_df = (
        workspace.table("response_pages")
        .read()
        .select("entity_id", "url", "http_status")
    )
    assert_rows(
        responses_df,
        [
            (1, ORDERS, 200),
            (1, f"{ORDERS}?page=2", 200),
            (2, SITES, 200),
            (3, BROKEN, 404),
        ],
    )


def test_removes_previous_and_archived_files_from_landing(site):
    landing, archive = (
        site.workspace.landing(name, ["audit_id", "entity_id"])
        for name in ("landing", "archive")
    )
    assert_rows(landing.contents().drop("delivery"), [(2, 2, 1)])
    assert_rows(archive.contents().drop("delivery"), [(1, 1, 3), (2, 1, 3)])


def test_run_log_is_consistent_with_audit_table(site):
    expected = [(1, 2, "10"), (2, 1, "No errors")]
    assert_rows(
        site.workspace.table("run_audit")
        .read()
        .select("audit_id", "status_id", "notes"),
        expected,
    )
    assert_rows(
        importing.import_run_logs(*site.place, folder=site.workspace.path("run_logs")),
        [],
    )
    assert_rows(
        run_logs.run_audit_close(*site.place).select(
            "audit_id", "status_id", "error_ids"
        ),
        expected,
    )
    timings_df = run_logs.task_timings(*site.place).filter("audit_id = 1")
    assert_rows(
        timings_df.select("entity_id", "outcome", "batch_count", "rows_written"),
        [(1, "succeeded", 2, 3), (2, "succeeded", 1, 2), (3, "failed", 0, 0)],
    )


def test_task_outcomes_are_persisted_for_reporting(site):
    counts_df = control.batch_outcome_counts(*site.place).drop("last_finished_at")
    assert_rows(counts_df, [(1, "A", 3, 2, 1), (2, "A", 2, 2, 0)])
    assert (
        site.workspace.table("task_outcomes")
        .read()
        .select("outcome_id")
        .distinct()
        .count()
        == 5
    )


def test_manual_edits_and_retries_preserve_delta_token(spark, tmp_path):
    job_args, workspace = _set_up_deployment(spark, tmp_path)
    failed_df = (
        control.refresh_control_rows(*job_args)
        .replace(0, 2, "running_status")
        .fillna("token", "source_delta_url")
    )
    workspace.table("control_rows").publish(failed_df)
    edited_rows = [
        {"entity_id": entity_id, "key_columns": "Id", "running_status": 0}
        for entity_id in (1, 9)
    ]
    write_table(tmp_path / "in/control_rows.parquet", "control_rows", edited_rows)
    control.refresh_control_rows(*job_args)
    assert_rows(control.retry_failed_entities(*job_args), [(1, 0, 0)])
    control_df = workspace.table("control_rows").read()
    assert_rows(
        control_df.select(
            "entity_id", "key_columns", "running_status", "source_delta_url"
        ),
        [(1, "Id", 0, "token"), (9, "Id", 0, None)],
    )


@pytest.mark.parametrize(
    "step",
    [(EntityReplicas, "load"), (scheduled_run, "_archive")],
    ids=["merge", "archive"],
)
def test_crashed_run_does_not_advance_delta_token(spark, tmp_path, monkeypatch, step):
    job_args, workspace = _set_up_deployment(spark, tmp_path)

    def raise_storage_error(*_):
        raise OSError("storage is gone")

    def read_control_state():
        return (
            workspace.table("control_rows")
            .read()
            .select("running_status", "source_delta_url")
        )

    monkeypatch.setattr(*step, raise_storage_error)
    with pytest.raises(OSError, match="storage is gone"):
        replication_run(*job_args, fetcher=make_stub_fetcher(INITIAL_LOAD_RESPONSES))
    run_logs.release_stale_claims(*job_args)
    assert_rows(read_control_state(), [(1, None)] * 4)
    run_logs.release_stale_claims(*job_args, longest_run_hours=0)
    assert_rows(read_control_state(), [(0, None)] * 4)
