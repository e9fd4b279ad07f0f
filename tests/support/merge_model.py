"""Pure-Python reference model for merging the latest stock change per key into a replica."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable

REPLICA_SCHEMA = """
    material_no string, plant string, description string, quantity decimal(38,10), pallets decimal(38,0),
    weight_kg double, blocked boolean, changed_at timestamp_ntz, odq_changemode string,
    odq_entitycntr decimal(38,0), audit_id bigint, steward string
"""
REPLICA_COLUMNS = REPLICA_SCHEMA.split()[::2]


def nulls_last_key(value: object) -> tuple:
    return value is None, value or 0


def deduplicate_by_key(rows: Iterable, key: Callable, rank: Callable) -> list:
    return list({key(row): row for row in sorted(rows, key=rank)}.values())


def merge_stock(replica: list[dict], changes: list[dict]) -> tuple[list[dict], Counter]:
    """Merge typed changes, breaking ties by ``row_id``, and return the new replica and row counts per action."""
    rows_by_key = defaultdict(list)
    action_counts = Counter()
    for row in replica:
        rows_by_key[row["material_no"], row["plant"]].append(row)
    for latest_change in deduplicate_by_key(
        changes,
        key=lambda row: (row["material_no"], row["plant"]),
        rank=lambda row: (
            row["audit_id"],
            nulls_last_key(row["odq_entitycntr"]),
            row["row_id"],
        ),
    ):
        key = latest_change["material_no"], latest_change["plant"]
        matches = [] if None in key else rows_by_key.pop(key, [])
        if latest_change["odq_changemode"] == "D":
            action_counts.update({"deleted": len(matches), "ignored": int(not matches)})
        else:
            rows_by_key[key] += [
                row | latest_change for row in matches or [{"steward": None}]
            ]
            action_counts.update(
                {"updated": len(matches), "inserted": int(not matches)}
            )
    return [row for rows in rows_by_key.values() for row in rows], action_counts


def as_tuples(replica: list[dict]) -> list[tuple]:
    return [tuple(row[column] for column in REPLICA_COLUMNS) for row in replica]
