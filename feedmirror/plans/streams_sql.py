"""DuckDB SQL batch equivalents of the ``streams`` jobs' results once all input has been processed."""

from feedmirror.plans.control_sql import REPORTED_STATES
from feedmirror.plans.merging_sql import MERGE_APPLY
from feedmirror.plans.run_logs_sql import ENTRIES

STREAM_MERGE_APPLY = MERGE_APPLY

STREAM_ARCHIVE_AFTER_LOAD = "SELECT * FROM inspection_landing"

STREAM_OUTCOME_WRITEBACK = f"""
WITH {REPORTED_STATES}
SELECT entity_id, latest.audit_id AS last_audit_id, CASE WHEN latest.succeeded THEN 0 ELSE 2 END AS running_status,
       coalesce(token, source_delta_url) AS source_delta_url, outcome_count
FROM control_rows JOIN reported USING (entity_id)
"""

STREAM_RUN_STATUS = f"""
WITH {ENTRIES}
SELECT audit_id, count(*) AS entry_count, count(*) FILTER (is_error) AS error_count,
       coalesce(sum(batch_rows) FILTER (message = 'Parquet batch written'), 0)::BIGINT AS rows_written,
       max(logged_at) AS last_logged_at,
       CASE WHEN count(*) FILTER (message = 'Job finished') = 0 THEN 'open'
            WHEN error_count = 0 THEN 'ok' ELSE 'failed' END AS run_state
FROM entries
GROUP BY audit_id
"""
