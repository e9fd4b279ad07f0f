"""DuckDB SQL equivalents of the ``merging`` jobs."""

from feedmirror.plans.common_sql import TYPED_CHANGES, to_integer, to_timestamp

_VALUE_COLUMNS = (
    "description",
    "quantity",
    "pallets",
    "weight_kg",
    "blocked",
    "changed_at",
)
_CONTENT_COLUMNS = """inspection_name, region_name, location_name, location_code, inspection_date, category, checklist,
              section_name, question_code, question, answer, points_awarded"""
_VERSION_ORDER = "audit_id DESC, odq_entitycntr DESC NULLS FIRST, row_id DESC"

_LATEST_CHANGES = f"""
{TYPED_CHANGES},
winners AS (
    SELECT *, odq_changemode IS NOT DISTINCT FROM 'D' AS deletes
    FROM typed_changes
    QUALIFY row_number() OVER (PARTITION BY material_no, plant ORDER BY {_VERSION_ORDER}) = 1
)"""

_INSERTED_ROWS = """
SELECT * EXCLUDE (row_id, deletes), NULL
FROM winners ANTI JOIN stock_replica USING (material_no, plant)
WHERE NOT deletes"""

DEDUPE_LATEST = f"WITH {_LATEST_CHANGES} SELECT * EXCLUDE (deletes) FROM winners"

MERGE_APPLY = f"""
WITH {_LATEST_CHANGES}
SELECT * FROM stock_replica ANTI JOIN winners USING (material_no, plant)
UNION ALL
SELECT winners.* EXCLUDE (row_id, deletes), steward
FROM winners JOIN stock_replica USING (material_no, plant)
WHERE NOT deletes
UNION ALL {_INSERTED_ROWS}
"""

_SUPERSEDES = """
w.material_no = r.material_no AND w.plant = r.plant
AND (w.audit_id > r.audit_id
     OR w.audit_id = r.audit_id AND (w.odq_entitycntr IS NULL OR w.odq_entitycntr >= r.odq_entitycntr))"""

MERGE_VERSION_GUARD = f"""
WITH {_LATEST_CHANGES}
SELECT * FROM stock_replica AS r ANTI JOIN winners AS w ON {_SUPERSEDES}
UNION ALL
SELECT w.* EXCLUDE (row_id, deletes), steward
FROM stock_replica AS r JOIN winners AS w ON {_SUPERSEDES}
WHERE NOT deletes
UNION ALL {_INSERTED_ROWS} AND material_no IS NOT NULL AND plant IS NOT NULL
"""

MERGE_CUSTOM_RULES = f"""
WITH {TYPED_CHANGES}
SELECT * FROM typed_changes
QUALIFY row_number() OVER (
            PARTITION BY material_no ORDER BY audit_id DESC, changed_at DESC NULLS FIRST, row_id DESC
        ) = 1
    AND blocked IS NOT true
"""

FULL_RELOAD = f"""
SELECT * REPLACE (
    {to_integer("row_num")} AS row_num,
    {to_timestamp("inspection_date")} AS inspection_date,
    {to_integer("points_awarded")} AS points_awarded
)
FROM inspection_landing
"""

MERGE_ACTIONS = f"""
WITH {_LATEST_CHANGES},
counted AS (
    SELECT *,
           (SELECT count(*) FROM stock_replica AS r
            WHERE r.material_no = w.material_no AND r.plant = w.plant) AS matched_rows,
           (SELECT count(*) - 1 FROM stock_landing AS l
            WHERE l.material_no IS NOT DISTINCT FROM w.material_no
              AND l.plant IS NOT DISTINCT FROM w.plant) AS superseded_rows
    FROM winners AS w
)
SELECT row_id, material_no, plant,
       CASE WHEN deletes AND matched_rows > 0 THEN 'delete'
            WHEN deletes THEN 'ignore'
            WHEN matched_rows > 0 THEN 'update'
            ELSE 'insert' END AS merge_action,
       matched_rows, superseded_rows
FROM counted
"""

VERSION_TIES = f"""
WITH {TYPED_CHANGES},
tied AS (
    SELECT row_id, odq_entitycntr AS counter FROM typed_changes
    QUALIFY rank() OVER (PARTITION BY material_no, plant ORDER BY audit_id DESC, odq_entitycntr DESC NULLS FIRST) = 1
)
SELECT material_no, plant, audit_id, counter AS odq_entitycntr,
       count(*) AS tied_rows,
       count(DISTINCT ({", ".join(_VALUE_COLUMNS)}, odq_changemode)) AS distinct_payloads,
       count(*) FILTER (odq_changemode = 'D') NOT IN (0, count(*)) AS delete_disputed
FROM stock_landing JOIN tied USING (row_id)
GROUP BY material_no, plant, audit_id, counter
HAVING distinct_payloads > 1
"""

CHANGE_HISTORY = f"""
WITH {TYPED_CHANGES},
states AS (
    SELECT *, CASE WHEN odq_changemode = 'D' THEN 'delete' ELSE 'update' END AS kind FROM typed_changes
    WHERE material_no IS NOT NULL AND plant IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY material_no, plant, audit_id ORDER BY {_VERSION_ORDER}) = 1
)
SELECT row_id, material_no, plant, quantity, audit_id AS valid_from,
       lead(audit_id) OVER by_run AS valid_to, lead(kind) OVER by_run AS ended_by
FROM states
WINDOW by_run AS (PARTITION BY material_no, plant ORDER BY audit_id)
QUALIFY kind = 'update'
"""

_DIFFERING_COLUMNS = ", ".join(
    f"CASE WHEN bool_or(r.{name} IS DISTINCT FROM w.{name}) THEN '{name}' END"
    for name in sorted(_VALUE_COLUMNS)
)

REPLICA_RECONCILE = f"""
WITH {_LATEST_CHANGES},
compared AS (
    SELECT material_no, plant, deletes, count(r.audit_id) > 0 AS is_stored,
           list_filter([{_DIFFERING_COLUMNS}], lambda name: name IS NOT NULL) AS differing,
           coalesce(bool_or(r.audit_id > w.audit_id), false) AS replica_newer
    FROM winners AS w LEFT JOIN stock_replica AS r USING (material_no, plant)
    WHERE material_no IS NOT NULL AND plant IS NOT NULL
    GROUP BY material_no, plant, deletes
)
SELECT material_no, plant,
       CASE WHEN deletes THEN 'not_deleted' WHEN is_stored THEN 'differs' ELSE 'missing' END AS finding,
       CASE WHEN finding = 'differs' THEN differing ELSE [] END AS differing_columns,
       replica_newer
FROM compared
WHERE CASE WHEN deletes THEN is_stored ELSE NOT is_stored OR len(differing) > 0 END
"""

KEY_VIOLATIONS = """
SELECT material_no, plant,
       CASE WHEN material_no IS NULL OR plant IS NULL THEN 'null_key' ELSE 'repeated_key' END AS problem,
       count(*) AS row_count, count(DISTINCT stock_replica) AS distinct_rows
FROM stock_replica
GROUP BY material_no, plant
HAVING problem = 'null_key' OR row_count > 1
"""

SNAPSHOT_DIFF = f"""
WITH pairs AS (
    SELECT audit_id AS newer, lag(audit_id) OVER (ORDER BY audit_id) AS older
    FROM (SELECT DISTINCT audit_id FROM inspection_landing)
    QUALIFY older IS NOT NULL
)
SELECT newer AS audit_id, {_CONTENT_COLUMNS},
       count(*) FILTER (landed.audit_id = older) AS old_count,
       count(*) FILTER (landed.audit_id = newer) AS new_count
FROM inspection_landing AS landed JOIN pairs ON landed.audit_id IN (older, newer)
GROUP BY newer, {_CONTENT_COLUMNS}
HAVING old_count <> new_count
"""
