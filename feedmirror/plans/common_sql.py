"""DuckDB SQL fragments shared by the ``*_sql`` modules: trimming, safe casts, flags and strict JSON parsing."""

from __future__ import annotations

WHITESPACE_PATTERN = r"[\s\x0b\x{85}\p{Z}]"
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z?)?"
)


def trim_whitespace(expr: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def cleaned(expr: str) -> str:
    """Trim a string, returning null if it is blank."""
    return f"nullif({trim_whitespace(expr)}, '')"


def _extract_and_cast(expr: str, pattern: str, sql_type: str, group: int = 0) -> str:
    return f"try_cast(nullif(regexp_extract({trim_whitespace(expr)}, '^(?:{pattern})$', {group}), '') AS {sql_type})"


def to_integer(expr: str) -> str:
    """Parse an Edm.Int32 or Edm.Int64 value."""
    return _extract_and_cast(expr, _NUMBER_PATTERN, "DECIMAL(38, 0)")


def to_decimal(expr: str) -> str:
    """Parse an Edm.Decimal value."""
    return _extract_and_cast(expr, _NUMBER_PATTERN, "DECIMAL(38, 10)")


def to_double(expr: str) -> str:
    """Parse an Edm.Double or Edm.Single value."""
    return _extract_and_cast(expr, f"{_NUMBER_PATTERN}|(?i:nan|-?inf)", "DOUBLE")


def to_boolean(expr: str) -> str:
    """Parse an Edm.Boolean value."""
    return f"""CASE WHEN lower({trim_whitespace(expr)}) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
                    WHEN lower({trim_whitespace(expr)}) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END"""


def to_timestamp(expr: str) -> str:
    """Edm.DateTime."""
    iso = _extract_and_cast(expr, _ISO_TIMESTAMP_PATTERN, "TIMESTAMP")
    millis = _extract_and_cast(expr, r"/Date\((-?\d+)\)/", "BIGINT", 1)
    return f"""CASE WHEN year({iso}) >= 1 THEN {iso}
                    WHEN {millis} BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms({millis}) END"""


def to_long(expr: str, default: int) -> str:
    """Parse optionally signed digits as a 64-bit integer, falling back to ``default``."""
    return f"coalesce({_extract_and_cast(expr, '[+-]?[0-9]+', 'BIGINT')}, {default})"


def flag(expr: str, default: bool) -> str:
    """Parse a control table flag as a boolean, using ``default`` for null."""
    return f"coalesce(lower({trim_whitespace(expr)}) IN ('1', 'true', 't', 'yes', 'y'), {default})"


def document(expr: str) -> str:
    """Parse a string as JSON, returning null if it is invalid."""
    return f"CASE WHEN json_valid({expr}) THEN {expr}::JSON END"


def json_member(parent: str, name: str) -> str:
    """Extract a JSON object member by name, using the last occurrence of a duplicate key."""
    position = f"list_position(list_reverse(json_keys({parent})), '{name}')"
    return f"list_reverse(json_extract({parent}, '$.*'))[{position}]"


def json_string_member(parent: str, name: str) -> str:
    """Extract a member if it is a JSON string, otherwise null."""
    return f"CASE WHEN json_type({json_member(parent, name)}) = 'VARCHAR' THEN {json_member(parent, name)} ->> '$' END"


def json_integer_member(parent: str, name: str) -> str:
    """Extract a member if it is a 64-bit JSON integer (no decimal point or exponent), otherwise null."""
    value = json_member(parent, name)
    return f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT') THEN try_cast({value} AS BIGINT) END"


TASK_ORDER = f"{to_long('pool_id', 1)}, {to_long('order_id', 1)}, entity_id"

TYPED_CHANGES = f"""
typed_changes AS (
    SELECT row_id, material_no, plant, description,
           {to_decimal("quantity")} AS quantity,
           {to_integer("pallets")} AS pallets,
           {to_double("weight_kg")} AS weight_kg,
           {to_boolean("blocked")} AS blocked,
           {to_timestamp("changed_at")} AS changed_at,
           odq_changemode,
           {to_integer("odq_entitycntr")} AS odq_entitycntr,
           audit_id
    FROM stock_landing
)"""
