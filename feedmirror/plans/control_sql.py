"""DuckDB equivalents of the ``control`` jobs that can be expressed in SQL."""

from feedmirror.plans.common_sql import (
    TASK_ORDER,
    cleaned,
    document,
    flag,
    json_string_member,
    to_long,
    trim_whitespace,
)


def _is_blank(expr: str) -> str:
    return f"{cleaned(expr)} IS NULL"


def _sanitize_name(name: str) -> str:
    sanitised = f"regexp_replace(replace(replace({name}, '_x0020_', '_'), '-', '_'), '[^A-Za-z0-9_]', '', 'g')"
    return f"nullif(regexp_replace({sanitised}, '_+', '_', 'g'), '')"


CONTROL_TO_TASKS = f"""
SELECT entity_id,
       {cleaned("source_instance")} AS source_instance,
       {cleaned("source_entity")} AS entity_name,
       {cleaned("source_connection_details")} AS credential,
       coalesce({cleaned("source_type")}, 'rest_api') AS source_type,
       coalesce({cleaned("response_format")}, 'atom_xml_v3') AS response_format,
       coalesce({cleaned("local_parquet_path")}, 'out/output.parquet') AS local_parquet_path,
       coalesce(status_id, 1) AS status_id,
       coalesce(running_status, 0) AS running_status,
       {to_long("pool_id", 1)} AS pool_id,
       {to_long("order_id", 1)} AS order_id,
       {to_long("delta_indicator", 0)} AS delta_indicator,
       [{trim_whitespace("name")}
        FOR name IN string_split(coalesce(key_columns, ''), CASE WHEN ';' IN key_columns THEN ';' ELSE ',' END)
        IF NOT {_is_blank("name")}] AS business_keys,
       {json_string_member("selection", "start_date")} AS start_date,
       {json_string_member("selection", "filter")} AS selection_filter,
       {flag("add_audit_id", True)} AS add_audit_id,
       {flag("archive_enabled", False)} AS archive_enabled,
       {flag("delete_local_file", False)} AS delete_local_file
FROM (SELECT *, {document("selection_json")} AS selection FROM control_rows) AS c
WHERE entity_id > 0
  AND NOT ({_is_blank("c.source_instance")} OR {_is_blank("source_entity")} OR {_is_blank("source_connection_details")})
"""

_VALIDATION_CHECKS = {
    "bad_entity_id": "entity_id <= 0",
    "no_instance": _is_blank("source_instance"),
    "no_entity": _is_blank("source_entity"),
    "no_connection": _is_blank("source_connection_details"),
    "no_url": f"{_is_blank('source_url_init')} AND {_is_blank('source_delta_url')}",
    "unknown_source_type": f"{cleaned('source_type')} NOT IN ('rest_api', 'odata_v3', 'sap')",
    "unknown_format": f"""{cleaned("response_format")}
                          NOT IN ('atom_xml_v3', 'odata_v2_json', 'odata_sap', 'odata_v4_json')""",
    "bad_selection": f"NOT json_valid({cleaned('selection_json')})",
    "landing_incomplete": f"""NOT {_is_blank("stage_connection")}
                              AND ({_is_blank("stage_container")} OR {_is_blank("parquet_filename")})""",
    "archive_incomplete": f"""{flag("archive_enabled", False)}
                              AND ({_is_blank("archive_connection")} OR {_is_blank("archive_container")})""",
}

CONTROL_VALIDATION = " UNION ALL ".join(
    f"SELECT entity_id, '{problem}' AS problem FROM control_rows WHERE {condition}"
    for problem, condition in _VALIDATION_CHECKS.items()
)

SOURCE_ENDPOINTS = f"""
SELECT entity_id,
       CASE WHEN ends_with(url, '/Data') THEN left(url, -4) || '$metadata' END AS derived_metadata_url,
       coalesce({cleaned("source_metadata_service_url")}, derived_metadata_url) AS metadata_url,
       CASE WHEN '://' IN resource THEN
           [part FOR part IN string_split(resource[instr(resource, '://') + 3:], '/')[2:] IF part <> ''][1]
       END AS service_root
FROM (
    SELECT *, {cleaned("source_url_init")} AS url, regexp_extract(url, '^[^?#]*') AS resource FROM control_rows
)
"""

DESTINATION_COLLISIONS = f"""
SELECT upper({_sanitize_name("destination_database")} || '.' || {_sanitize_name("destination_schema")}
             || '.' || {_sanitize_name("destination_table")}) AS replica_name,
       count(DISTINCT (destination_database, destination_schema, destination_table)) AS spellings,
       count(*) AS entity_count,
       min(entity_id) AS first_entity_id
FROM control_rows
GROUP BY replica_name
HAVING replica_name IS NOT NULL AND spellings > 1
"""

CLAIM_TASKS = f"""
SELECT entity_id, source_instance, status_id, 1 AS running_status, run_guid AS last_run_id, started_at AS updated_at,
       row_number() OVER (PARTITION BY source_instance, status_id ORDER BY {TASK_ORDER})::INTEGER AS run_position
FROM control_rows
JOIN (FROM job_runs QUALIFY audit_id = max(audit_id) OVER (PARTITION BY source_instance)) USING (source_instance)
WHERE control_rows.running_status = 0 AND status_id IN (1, 5)
"""

REPORTED_STATES = f"""
reported AS (
    SELECT entity_id,
           last(o ORDER BY audit_id, outcome_id) AS latest,
           last(delta_url ORDER BY audit_id, outcome_id) FILTER (succeeded AND delta_url <> '') AS token,
           count(DISTINCT outcome_id) AS outcome_count
    FROM task_outcomes AS o JOIN control_rows AS c USING (entity_id)
    WHERE {trim_whitespace("o.source_instance")} = {trim_whitespace("c.source_instance")}
    GROUP BY entity_id
)"""

OUTCOME_WRITEBACK = f"""
WITH {REPORTED_STATES}
SELECT entity_id,
       CASE WHEN latest IS NULL THEN running_status WHEN latest.succeeded THEN 0 ELSE 2 END AS running_status,
       CASE WHEN latest IS NULL THEN last_run_id ELSE run_guid END AS last_run_id,
       CASE WHEN latest IS NULL THEN last_error_message
            WHEN NOT latest.succeeded THEN nullif(left(latest.error_message, 4000), '') END AS last_error_message,
       coalesce(token, source_delta_url) AS source_delta_url
FROM control_rows LEFT JOIN reported USING (entity_id) LEFT JOIN job_runs ON job_runs.audit_id = latest.audit_id
"""

_LATEST_OUTCOMES = """
deciding AS (
    FROM task_outcomes QUALIFY row_number() OVER (PARTITION BY audit_id, entity_id ORDER BY outcome_id DESC) = 1
)"""

BATCH_OUTCOME_COUNTS = f"""
WITH {_LATEST_OUTCOMES}
SELECT audit_id, job_runs.source_instance, count(entity_id) AS total_tasks,
       count(*) FILTER (succeeded) AS succeeded_tasks, total_tasks - succeeded_tasks AS failed_tasks,
       max(finished_at) AS last_finished_at
FROM job_runs LEFT JOIN deciding USING (audit_id)
GROUP BY audit_id, job_runs.source_instance
"""

FAILURE_STREAKS = f"""
WITH {_LATEST_OUTCOMES},
numbered AS (SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY audit_id) AS turn FROM deciding),
streaks AS (
    SELECT *, turn - coalesce(max(turn) FILTER (succeeded) OVER (PARTITION BY entity_id ORDER BY turn), 0) AS streak
    FROM numbered
)
SELECT entity_id, count(*) AS run_count, count(*) FILTER (NOT succeeded) AS failed_runs,
       max(audit_id) FILTER (succeeded) AS last_success_audit_id,
       arg_max(finished_at, audit_id) FILTER (succeeded) AS last_success_at,
       arg_max(streak, turn) AS current_streak, max(streak) AS longest_streak
FROM streaks
GROUP BY entity_id
"""

RETRY_FAILED_ENTITIES = f"""
SELECT entity_id, coalesce(streaks.current_streak, 0) AS current_streak,
       CASE WHEN streaks.current_streak >= 3 THEN 2 ELSE 0 END AS running_status
FROM control_rows LEFT JOIN ({FAILURE_STREAKS}) AS streaks USING (entity_id)
WHERE control_rows.running_status = 2
"""
