"""DuckDB SQL equivalents of the ``profiling`` jobs that compute exact statistics."""


def _build_profile_query(table: str, null_predicate: str = "COLUMNS(*) IS NULL") -> str:
    return f"""
WITH declared AS (
    SELECT column_name, row_number() OVER ()::INTEGER AS ordinal, count(*) OVER ()::INTEGER AS column_count,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE {table})
),
measured AS (
    SELECT column_name, unnest(measures)
    FROM (
        UNPIVOT (
            SELECT {{'total_rows': count(*),
                     'null_count': count(CASE WHEN {null_predicate} THEN 1 END),
                     'distinct_values': count(DISTINCT CASE WHEN NOT ({null_predicate}) THEN COLUMNS(*) END)}} AS "\\0"
            FROM {table}
        ) ON COLUMNS(*) INTO NAME column_name VALUE measures
    )
),
divided AS (
    SELECT *, 10000 * null_count // nullif(total_rows, 0) AS whole, 10000 * null_count - whole * total_rows AS rest
    FROM measured
)
SELECT column_name, ordinal, data_type, total_rows, column_count, null_count,
       ((whole + (2 * rest > total_rows OR 2 * rest = total_rows AND whole % 2 = 1)::INTEGER) * 0.01)::DECIMAL(5, 2)
           AS null_pct,
       distinct_values
FROM declared JOIN divided USING (column_name)
"""


_NULL_OR_NAN = "COLUMNS(*) IS NULL OR typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR IN ('nan', '-nan')"

PROFILE_TABLE = _build_profile_query("lineitem")

PROFILE_LANDING = _build_profile_query("inspection_landing")

PROFILE_REPLICA = f"""
SELECT * EXCLUDE (ordinal, data_type, column_count) FROM ({_build_profile_query("stock_replica", _NULL_OR_NAN)})
"""

NUMERIC_SUMMARY = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, count(v) AS value_count, avg(v) AS mean_value, stddev_samp(v) AS std_value,
       min(v) AS min_value, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM (SELECT {name}::DOUBLE AS v FROM stock_replica)
WHERE isfinite(v)
""" for name in ("quantity", "pallets", "weight_kg", "odq_entitycntr", "audit_id"))
