"""Pure-Python reference model for loading task files."""

from __future__ import annotations

from tests.support.value_model import at, parse_json

_FIELD_SPECS = {
    "entity_id": ("entity/entity_id", int, None),
    "source_instance": ("entity/source_instance", str, None),
    "entity_name": ("entity/entity_name", str, None),
    "status_id": ("entity/status_id", int, 1),
    "running_status": ("entity/running_status", int, 0),
    "source_type": ("entity/source_type", str, "rest_api"),
    "pool_id": ("entity/pool_id", int, 1),
    "order_id": ("entity/order_id", int, 1),
    "delta_enabled": ("entity/delta_enabled", int, 1),
    "business_keys": ("entity/business_keys", list, []),
    "credential": ("source/credential", str, None),
    "response_format": ("source/response_format", str, "atom_xml_v3"),
    "url_init": ("source/urls/init", str, None),
    "url_delta": ("source/urls/delta", str, None),
    "start_date": ("source/selection/start_date", str, None),
    "selection_filter": ("source/selection/filter", str, None),
    "landing_container": ("bronze/landing/container", str, None),
    "landing_directory": ("bronze/landing/directory", str, None),
    "archive_enabled": ("bronze/archive/enabled", bool, False),
    "archive_container": ("bronze/archive/container", str, None),
    "page_size": ("page_size", int, 2000),
    "parquet_path": ("parquet_path", str, "out/output.parquet"),
}
_REQUIRED_FIELDS = ("entity_id", "source_instance", "entity_name", "credential")


def _deep_merge(base: object, override: object) -> object:
    if not (isinstance(base, dict) and isinstance(override, dict)):
        return override
    return base | {
        name: _deep_merge(base.get(name), value) for name, value in override.items()
    }


def _task(document: object) -> dict:
    fields = {
        column: at(document, path, expected_type)
        for column, (path, expected_type, _) in _FIELD_SPECS.items()
    }
    if not all(isinstance(key, str) for key in fields["business_keys"] or ()):
        fields["business_keys"] = None
    return {
        column: _FIELD_SPECS[column][2] if value is None else value
        for column, value in fields.items()
    }


class Task(dict):
    """A task table row in column order. ``document`` holds its source JSON merged with the file's defaults."""

    def __init__(self, audit_id: int, task_no: int, document: object) -> None:
        super().__init__(audit_id=audit_id, task_no=task_no, **_task(document))
        self.document = document


def parse_valid_task_files(files: list[dict]) -> dict[int, list[Task]]:
    """Return the tasks from each valid file, keyed by ``audit_id``."""
    tasks_by_audit_id = {}
    for file in files:
        document = parse_json(file["body"])
        entries = (
            document if isinstance(document, list) else at(document, "tasks", list)
        )
        defaults = document.get("defaults") if isinstance(document, dict) else None
        if entries is None or not isinstance(defaults, dict | None):
            continue
        tasks = [
            Task(file["audit_id"], task_no, _deep_merge(defaults, item))
            for task_no, item in enumerate(entries, 1)
        ]
        if all(task[name] is not None for task in tasks for name in _REQUIRED_FIELDS):
            tasks_by_audit_id[file["audit_id"]] = tasks
    return tasks_by_audit_id
