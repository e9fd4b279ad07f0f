"""Test the control jobs that cannot be expressed in SQL against the pure Python reference model."""

from __future__ import annotations

import json
from urllib.parse import parse_qsl, urlencode

from feedmirror.plans import control
from feedmirror.storage import Workspace
from tests.support.compare import assert_rows, assert_schema
from tests.support.datasets import write_tables
from tests.support.task_model import parse_valid_task_files
from tests.support.value_model import at, clean, parse_json, trim


def _expected_first_request(row):
    start_from = (
        "delta"
        if clean(row["source_delta_url"])
        else "init" if clean(row["source_url_init"]) else None
    )
    url = clean(row["source_delta_url"]) or clean(row["source_url_init"])
    selection = parse_json(row["selection_json"])
    if url and (filter_query := at(selection, "filter", str)):
        filter_query = filter_query.replace(
            "{start_date}", at(selection, "start_date", str) or "{start_date}"
        )
        resource, separator, fragment = url.partition("#")
        resource, _, query = resource.partition("?")
        query = urlencode(
            dict(
                parse_qsl(
                    f"{query}&{trim(filter_query.lstrip('?'))}", keep_blank_values=True
                )
            )
        )
        url = resource + (query and f"?{query}") + separator + fragment
    return row["entity_id"], start_from, url


def test_request_urls(spark, data):
    result = control.request_urls(spark, data.path)
    assert_schema(result, "entity_id bigint, start_from string, request_url string")
    assert_rows(result, map(_expected_first_request, data.rows("control_rows")))


def test_task_file_load(spark, data, tmp_path):
    result = control.task_file_load(spark, data.path, str(tmp_path))
    assert_schema(
        result,
        """audit_id bigint, task_no int, entity_id bigint, source_instance string, entity_name string,
           status_id bigint, running_status bigint, source_type string, pool_id bigint, order_id bigint,
           delta_enabled bigint, business_keys array<string>, credential string, response_format string,
           url_init string, url_delta string, start_date string, selection_filter string, landing_container string,
           landing_directory string, archive_enabled boolean, archive_container string, page_size bigint,
           parquet_path string""",
    )
    files = parse_valid_task_files(data.rows("task_files"))
    assert_rows(
        result, [tuple(task.values()) for tasks in files.values() for task in tasks]
    )
    invalid_df = (
        Workspace(spark, str(tmp_path))
        .table("invalid_task_files")
        .read()
        .filter("reason <> ''")
    )
    assert_rows(
        invalid_df.select("audit_id"),
        [(run,) for run in data.by_id("task_files", "audit_id").keys() - files],
    )


def _matches_control_row(task, rows):
    return task["entity_id"] in rows and rows[task["entity_id"]][
        "source_instance"
    ] == trim(task["source_instance"])


def _expected_synced_row(task):
    selection = {"start_date": task["start_date"], "filter": task["selection_filter"]}
    selection = {name: value for name, value in selection.items() if value is not None}
    return (
        *(task[name] for name in ("entity_id", "status_id", "running_status")),
        *(str(task[name]) for name in ("pool_id", "order_id")),
        *(clean(task[name]) for name in ("url_init", "url_delta")),
        ",".join(filter(None, map(clean, task["business_keys"]))) or None,
        (
            json.dumps(selection, ensure_ascii=False, separators=(",", ":"))
            if selection
            else None
        ),
        str(int(task["archive_enabled"])),
        task["audit_id"],
    )


def test_control_sync(spark, data):
    result = control.control_sync(spark, data.path)
    assert_schema(
        result,
        """entity_id bigint, status_id bigint, running_status bigint, pool_id string, order_id string,
           source_url_init string, source_delta_url string, key_columns string, selection_json string,
           archive_enabled string, synced_from bigint""",
    )
    rows = data.by_id("control_rows", "entity_id")
    expected = {
        entity_id: tuple(map(row.get, result.columns))
        for entity_id, row in rows.items()
    }
    for _, tasks in sorted(parse_valid_task_files(data.rows("task_files")).items()):
        expected |= {
            task["entity_id"]: _expected_synced_row(task)
            for task in tasks
            if _matches_control_row(task, rows)
        }
    assert_rows(result, expected.values())


def _expected_settings(task):
    settings = {
        "source_type": task["source_type"],
        "response_format": task["response_format"],
    }
    settings |= {
        "source_connection_details": task["credential"],
        "local_parquet_path": task["parquet_path"],
    }
    settings |= {
        "stage_container": task["landing_container"],
        "stage_directory": task["landing_directory"],
    }
    settings |= {
        "archive_container": task["archive_container"],
        "delta_indicator": str(task["delta_enabled"]),
    }
    settings["parquet_filename"] = at(
        task.document, "bronze/landing/parquet_filename", str
    )
    return {name: clean(value) for name, value in settings.items()} | {
        "synced_from": task["audit_id"]
    }


def test_sync_all_settings(spark, data):
    rows = data.by_id("control_rows", "entity_id")
    tasks = [
        task
        for _, file_tasks in sorted(
            parse_valid_task_files(data.rows("task_files")).items()
        )
        for task in file_tasks
    ]
    latest_tasks = {
        task["entity_id"]: task for task in tasks if _matches_control_row(task, rows)
    }
    result = control.sync_all_settings(spark, data.path).collect()
    assert sorted(row.entity_id for row in result) == sorted(rows)
    for row in result:
        expected = (
            _expected_settings(latest_tasks[row.entity_id])
            if row.entity_id in latest_tasks
            else rows[row.entity_id]
        )
        assert {name: row[name] for name in expected} == expected


def test_sync_maps_task_settings_to_control_columns(spark, tmp_path):
    bronze = {
        "landing": {"connection": "landing store"},
        "enrichment": {"add_entity_id": False},
        "logs": {
            "connection": "log store",
            "container": "logs",
            "directory": " d ",
            "execution_log_filename": "e",
        },
        "archive": {
            "connection": "archive store",
            "overwrite": False,
            "delete_source_blob_after_archive": True,
        },
    }
    entity = {
        "entity_id": 1,
        "source_instance": "I",
        "entity_name": "N",
        "last_run_id": "g",
    }
    task = {
        "entity": entity,
        "source": {"credential": "c", "urls": {"metadata": "m"}},
        "bronze": bronze,
    }
    control_row = {
        "entity_id": 1,
        "source_instance": "I",
        "last_error_message": "old",
        "destination_table": "kept",
    }
    data = write_tables(
        tmp_path,
        control_rows=[control_row],
        task_files=[{"audit_id": 1, "body": json.dumps([task])}],
    )
    expected = {
        "last_run_id": "g",
        "last_error_message": None,
        "source_metadata_service_url": "m",
    }
    expected |= {
        "stage_connection": "landing store",
        "add_audit_id": "1",
        "add_entity_id": "0",
    }
    expected |= {
        "log_connection": "log store",
        "log_container": "logs",
        "log_directory": "d",
    }
    expected |= {
        "log_execution_filename": "e",
        "archive_connection": "archive store",
        "archive_overwrite": "0",
    }
    expected |= {
        "archive_delete_source_after": "1",
        "delete_local_file": "0",
        "destination_table": "kept",
    }
    assert (
        control.sync_all_settings(spark, data.path).select(*expected).first().asDict()
        == expected
    )


def test_sync_reads_destination_names_from_target_section(spark, tmp_path):
    defaults = {
        "source": {"credential": "c"},
        "lake": {"destination": {"replica_database": " DB "}},
    }
    entity = {"entity_id": 1, "source_instance": "I", "entity_name": "N"}
    task = {"entity": entity, "lake": {"destination": {"replica_table_name": "NEW"}}}
    destination = {
        "destination_database": "a",
        "destination_schema": "kept",
        "destination_table": "b",
    }
    files = [
        {"audit_id": 1, "body": json.dumps({"defaults": defaults, "tasks": [task]})}
    ]
    data = write_tables(tmp_path, control_rows=[entity | destination], task_files=files)
    synced_df = control.sync_all_settings(spark, data.path, target_section="lake")
    assert_rows(synced_df.select(*destination), [("DB", "kept", "NEW")])


def test_sync_selected_entities(spark, data):
    result = control.sync_selected_entities(spark, data.path)
    assert_schema(
        result,
        """audit_id bigint, id_count bigint, task_count bigint, chosen_count bigint, matched_count bigint,
           unmatched_count bigint""",
    )
    rows = data.by_id("control_rows", "entity_id")
    failures = [
        outcome for outcome in data.rows("task_outcomes") if not outcome["succeeded"]
    ]
    expected = []
    for run, tasks in parse_valid_task_files(data.rows("task_files")).items():
        failed_ids = {
            outcome["entity_id"] for outcome in failures if outcome["audit_id"] == run
        }
        selected = [
            task for task in tasks if not failed_ids or task["entity_id"] in failed_ids
        ]
        matched_count = sum(_matches_control_row(task, rows) for task in selected)
        expected.append(
            (
                run,
                len(failed_ids),
                len(tasks),
                len(selected),
                matched_count,
                len(selected) - matched_count,
            )
        )
    assert_rows(result, expected)
