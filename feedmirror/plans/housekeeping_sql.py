"""DuckDB SQL equivalents of the ``housekeeping`` jobs."""

from feedmirror.plans.common_sql import TASK_ORDER, cleaned, flag, trim_whitespace


def _render_template(template: str, default: str = "NULL") -> str:
    template_expr = f"coalesce({cleaned(template)}, {default})"
    return f"replace(replace({template_expr}, '{{audit_id}}', audit_id::VARCHAR), '{{guid}}', run_guid)"


def _folder_prefix(directory: str) -> str:
    return f"coalesce(nullif(trim({trim_whitespace(directory)}, '/'), '') || '/', '')"


def _landed_file_path(container: str) -> str:
    filename = f"ltrim({_render_template('parquet_filename')}, '/')"
    return f"{cleaned(container)} || '/' || {_folder_prefix('stage_directory')} || {filename}"


LANDING_PATHS = f"""
SELECT audit_id, entity_id,
       {_render_template("local_parquet_path", "'out/output.parquet'")} AS local_path,
       {_landed_file_path("stage_container")} AS landing_path,
       landing_path IS NOT NULL
           AND row_number() OVER (PARTITION BY landing_path ORDER BY audit_id DESC, entity_id DESC) > 1 AS overwritten
FROM (SELECT DISTINCT audit_id, entity_id FROM response_pages)
JOIN control_rows USING (entity_id) JOIN job_runs USING (audit_id)
"""

_ARCHIVE_PAIRS = f"""
(
    SELECT audit_id, entity_id,
           {_landed_file_path("stage_container")} AS source_path,
           {_landed_file_path("archive_container")} AS archive_path,
           {flag("archive_delete_source_after", False)} AS releases
    FROM (SELECT DISTINCT audit_id, entity_id FROM task_outcomes WHERE succeeded)
    JOIN control_rows USING (entity_id) JOIN job_runs USING (audit_id)
    WHERE {flag("archive_enabled", False)} AND {cleaned("archive_connection")} IS NOT NULL
      AND source_path IS NOT NULL AND archive_path IS NOT NULL
)
LEFT JOIN stored_blobs AS source ON source.blob_path = source_path
LEFT JOIN stored_blobs AS target ON target.blob_path = archive_path"""

ARCHIVE_LANDED_FILES = f"""
SELECT audit_id, entity_id, source_path, archive_path,
       CASE WHEN source.blob_path IS NULL THEN 'missing' WHEN target.blob_path IS NULL THEN 'copied'
            ELSE 'replaced' END AS outcome,
       source.size_bytes,
       releases AND outcome <> 'missing' AND source_path <> archive_path AS source_deleted
FROM {_ARCHIVE_PAIRS}
"""

VERIFY_ARCHIVE_COPIES = f"""
SELECT audit_id, entity_id, archive_path,
       CASE WHEN coalesce(source.blob_path, target.blob_path) IS NULL THEN 'lost'
            WHEN target.blob_path IS NULL THEN 'not_archived'
            WHEN source.size_bytes + target.size_bytes IS NULL THEN 'unverified'
            WHEN source.size_bytes = target.size_bytes THEN 'intact' ELSE 'size_differs' END AS finding,
       source.size_bytes AS source_bytes, target.size_bytes AS archive_bytes
FROM {_ARCHIVE_PAIRS}
"""

ORPHANED_BLOBS = f"""
WITH landed AS (
    SELECT {_landed_file_path("stage_container")} AS blob_path
    FROM (SELECT audit_id, entity_id FROM task_outcomes UNION SELECT audit_id, entity_id FROM response_pages)
    JOIN control_rows USING (entity_id) JOIN job_runs USING (audit_id)
),
containers AS (SELECT DISTINCT {cleaned("stage_container")} AS name FROM control_rows)
SELECT * FROM stored_blobs
SEMI JOIN containers ON starts_with(blob_path, name || '/')
ANTI JOIN landed USING (blob_path)
"""

CLEAR_LANDING_FOLDERS = f"""
SELECT source_instance, count(blob_path) AS deleted_count, coalesce(sum(size_bytes), 0)::BIGINT AS deleted_bytes
FROM (
    SELECT DISTINCT {cleaned("source_instance")} AS source_instance
    FROM control_rows WHERE status_id = 1 AND running_status = 0
)
LEFT JOIN stored_blobs ON starts_with(blob_path, 'raw/' || source_instance || '/')
WHERE source_instance IS NOT NULL
GROUP BY source_instance
"""

SHIP_RUN_LOGS = f"""
WITH active AS (FROM control_rows WHERE status_id = 1),
configuring AS (
    FROM active WHERE {cleaned("log_connection")} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_instance ORDER BY {TASK_ORDER}) = 1
)
SELECT audit_id, line_count, entity_id AS config_entity_id,
       CASE WHEN entity_id IS NOT NULL
            THEN {_folder_prefix("log_directory")} || {_render_template("log_execution_filename", "'run_{audit_id}.jsonl'")}
       END AS log_blob,
       CASE WHEN audit_id IN (SELECT audit_id FROM task_files)
            THEN {_folder_prefix("log_directory")} || {_render_template("log_task_config_filename")}
       END AS task_blob,
       EXISTS (
           FROM active
           WHERE active.source_instance = job_runs.source_instance AND {flag("active.delete_local_file", False)}
       ) AS delete_local_files
FROM job_runs
JOIN (SELECT audit_id, count(DISTINCT line_no) AS line_count FROM run_log_lines GROUP BY audit_id) USING (audit_id)
LEFT JOIN configuring USING (source_instance)
"""
