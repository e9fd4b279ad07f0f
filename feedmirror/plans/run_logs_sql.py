"""DuckDB SQL equivalents of the ``run_logs`` jobs."""

from feedmirror.plans.common_sql import (
    WHITESPACE_PATTERN,
    cleaned,
    document,
    json_integer_member,
    json_member,
    json_string_member,
    to_timestamp,
    trim_whitespace,
)


def _build_parse_query(relation: str) -> str:
    return f"""
    SELECT * EXCLUDE (record, context, stamp), {to_timestamp("stamp")} AS logged_at,
           {json_integer_member("context", "entity_id")} AS entity_id,
           {json_string_member("context", "error")} AS error,
           {json_integer_member("context", "batch_rows")} AS batch_rows
    FROM (
        SELECT *, {json_string_member("record", "Guid")} AS run_guid, {json_string_member("record", "JobName")} AS job_name,
               {json_string_member("record", "level")} AS log_level, {json_string_member("record", "message")} AS message,
               {json_string_member("record", "timestamp")} AS stamp, {json_member("record", "context")} AS context
        FROM (
            SELECT * EXCLUDE (line), {json_integer_member("line", "Id")} AS entry_id,
                   CASE WHEN entry_id IS NOT NULL THEN line END AS record
            FROM (SELECT *, {document("raw_line")} AS line FROM {relation})
        )
    )"""


ENTRIES = f"""
lines AS ({_build_parse_query("(SELECT DISTINCT * FROM run_log_lines)")}),
entries AS (
    SELECT *, upper(log_level) = 'ERROR' AS is_error FROM lines
    WHERE entry_id IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY audit_id, entry_id)
)"""

RUNLOG_SCAN = f"""
WITH {ENTRIES}
SELECT audit_id, line_no, entry_id, run_guid, job_name, log_level, message, logged_at, entity_id,
       CASE WHEN entry_id IS NULL THEN raw_line END AS corrupt_line
FROM lines
WHERE {cleaned("raw_line")} IS NOT NULL
"""

RUNLOG_SALVAGE = f"""
WITH {ENTRIES},
pieces AS (
    SELECT audit_id, line_no, generate_subscripts(rests, 1)::INTEGER AS piece_no, unnest(rests) AS rest,
           '{{"Id": ' || unnest(rests) AS raw_line
    FROM (SELECT *, string_split(raw_line, '{{"Id": ')[2:] AS rests FROM lines WHERE entry_id IS NULL)
)
SELECT audit_id, line_no, piece_no,
       try_cast(regexp_extract(rest, '^([0-9]{{1,18}})([^0-9]|$)', 1) AS BIGINT) AS entry_id,
       parsed.entry_id IS NOT NULL AS intact, log_level, message
FROM ({_build_parse_query("pieces")}) AS parsed
"""

RUN_AUDIT_CLOSE = f"""
WITH {ENTRIES}
SELECT audit_id, job_runs.job_name, count(entry_id) AS entry_count, count(*) FILTER (is_error) AS error_count,
       coalesce(string_agg(entry_id::VARCHAR, ',' ORDER BY entry_id) FILTER (is_error), 'No errors') AS error_ids,
       count(*) FILTER (message = 'Job finished') > 0 AS finished,
       CASE WHEN finished AND error_count = 0 THEN 1 ELSE 2 END AS status_id
FROM job_runs SEMI JOIN run_log_lines USING (audit_id) LEFT JOIN entries USING (audit_id)
GROUP BY audit_id, job_runs.job_name
"""

LOG_SEQUENCE = f"""
WITH {ENTRIES}
SELECT audit_id, entry_id,
       row_number() OVER (PARTITION BY audit_id ORDER BY logged_at NULLS LAST, entry_id) AS sequence_no,
       entry_id - lag(entry_id, 1, 0) OVER by_id - 1 AS missing_before,
       coalesce(logged_at < lag(logged_at) OVER by_id, false) AS clock_stepped_back
FROM entries
WINDOW by_id AS (PARTITION BY audit_id ORDER BY entry_id)
"""

TASK_TIMINGS = f"""
WITH {ENTRIES},
starts AS (
    SELECT audit_id, entry_id AS start_id, entity_id, logged_at,
           lead(entry_id) OVER (PARTITION BY audit_id ORDER BY entry_id) AS next_start
    FROM entries WHERE message = 'Task start'
),
spans AS (
    SELECT s.*, first(e ORDER BY e.entry_id) AS ending
    FROM starts AS s
    LEFT JOIN entries AS e
        ON e.audit_id = s.audit_id AND e.entity_id = s.entity_id AND e.message IN ('Task success', 'Task failed')
       AND e.entry_id > start_id AND coalesce(e.entry_id < next_start, true)
    GROUP BY ALL
)
SELECT s.audit_id, start_id, s.entity_id,
       CASE ending.message WHEN 'Task success' THEN 'succeeded' WHEN 'Task failed' THEN 'failed'
                           ELSE 'unfinished' END AS outcome,
       count(b.entry_id) AS batch_count, coalesce(sum(b.batch_rows), 0)::BIGINT AS rows_written,
       epoch_us(ending.logged_at) - epoch_us(s.logged_at) AS duration_us
FROM spans AS s
LEFT JOIN entries AS b
    ON b.audit_id = s.audit_id AND b.message = 'Parquet batch written'
   AND b.entry_id > start_id AND coalesce(b.entry_id < coalesce(ending.entry_id, next_start), true)
GROUP BY ALL
"""

ERROR_DIGEST = f"""
WITH {ENTRIES}
SELECT message, CASE WHEN length(text) > 180 THEN left(text, 180) || '...' ELSE text END AS preview,
       count(*) AS error_count, count(DISTINCT audit_id) AS run_count, count(DISTINCT entity_id) AS entity_count,
       min(logged_at) AS first_at, max(logged_at) AS last_at
FROM (SELECT *, regexp_replace({trim_whitespace("coalesce(error, '')")}, '{WHITESPACE_PATTERN}+', ' ', 'g') AS text FROM entries)
WHERE is_error
GROUP BY message, preview
"""

STALE_CLAIMS = f"""
WITH {ENTRIES},
claims AS (
    SELECT entity_id, (SELECT max(audit_id) FROM job_runs WHERE run_guid = last_run_id) AS audit_id
    FROM control_rows WHERE running_status = 1
)
SELECT claims.entity_id, audit_id,
       CASE WHEN audit_id IS NULL THEN 'unknown' WHEN bool_or(message = 'Job finished') THEN 'finished'
            WHEN count(entry_id) = 0 THEN 'no_log' ELSE 'stopped' END AS run_state,
       CASE arg_max(message, entry_id) FILTER (
                entries.entity_id = claims.entity_id AND message IN ('Task start', 'Task success', 'Task failed'))
            WHEN 'Task start' THEN 'interrupted' WHEN 'Task success' THEN 'succeeded'
            WHEN 'Task failed' THEN 'failed' ELSE 'not_started' END AS task_state
FROM claims LEFT JOIN entries USING (audit_id)
GROUP BY claims.entity_id, audit_id
"""

RELEASE_STALE_CLAIMS = f"""
SELECT stale.*,
       CASE WHEN run_state <> 'finished' AND started_at > timezone('UTC', now()) - INTERVAL 12 HOUR THEN 1
            WHEN task_state = 'failed' THEN 2 ELSE 0 END AS running_status
FROM ({STALE_CLAIMS}) AS stale LEFT JOIN job_runs USING (audit_id)
"""
