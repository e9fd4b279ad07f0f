"""DuckDB SQL equivalents of the ``views`` jobs."""

from feedmirror.plans.common_sql import TYPED_CHANGES, cleaned

_TYPED_COLUMNS = (
    "quantity",
    "pallets",
    "weight_kg",
    "blocked",
    "changed_at",
    "odq_entitycntr",
)
_CELLS = " UNION ALL ".join(
    f"""SELECT landed.audit_id, '{name}' AS column_name, landed.{name} AS text, typed.{name} IS NULL AS is_lost
        FROM stock_landing AS landed JOIN typed_changes AS typed USING (row_id)"""
    for name in _TYPED_COLUMNS
)

TYPED_VIEW = f"WITH {TYPED_CHANGES} SELECT * FROM typed_changes"

CAST_FAILURES = f"""
WITH {TYPED_CHANGES},
texts AS (
    SELECT audit_id, column_name, text, count(*) AS uses,
           {cleaned("text")} IS NULL AS is_blank, bool_or(is_lost) AND NOT is_blank AS fails
    FROM ({_CELLS})
    GROUP BY audit_id, column_name, text
)
SELECT audit_id, column_name,
       sum(uses)::BIGINT AS row_count,
       coalesce(sum(uses) FILTER (is_blank), 0)::BIGINT AS blank_count,
       coalesce(sum(uses) FILTER (fails), 0)::BIGINT AS failed_count,
       count(*) FILTER (fails) AS distinct_failed,
       first(text ORDER BY uses DESC, text) FILTER (fails) AS worst_value
FROM texts
GROUP BY audit_id, column_name
"""

SELECT_SINCE = f"""
WITH {TYPED_CHANGES}
SELECT row_id, audit_id, material_no, plant, odq_changemode, changed_at
FROM typed_changes
WHERE changed_at >= TIMESTAMP '2025-02-15'
"""

TABLE_QUERY_SPEC = """
SELECT row_number() OVER (
           ORDER BY quantity DESC, material_no NULLS FIRST, plant NULLS FIRST, changed_at NULLS FIRST
       ) AS row_position,
       material_no, plant, quantity, changed_at
FROM stock_replica
WHERE NOT blocked AND quantity > 0
QUALIFY row_position BETWEEN 101 AND 2100
"""

PAGE_BY_OFFSET = """
SELECT row_id, p // 2000 + 1 AS page_no, p // 2000 * 2000 AS skip_rows, (p % 2000 + 1)::INTEGER AS record_no
FROM (
    SELECT row_id, row_number() OVER (ORDER BY material_no NULLS FIRST, plant NULLS FIRST, row_id) - 1 AS p
    FROM stock_landing
)
"""
