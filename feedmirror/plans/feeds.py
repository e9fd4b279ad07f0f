"""Field mappings, source types and merge rules for feeds with a dedicated typed table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from feedmirror.operators.merge import MergeRules
from feedmirror.operators.replica_rules import EntityRules


@dataclass(frozen=True)
class Feed:
    """Declared schema for all entities named ``source_entity``, mapping each column to its source field."""

    source_entity: str
    fields: Mapping[str, str]


STOCK_KEY = ("material_no", "plant")
STOCK_VALUES = (
    "description",
    "quantity",
    "pallets",
    "weight_kg",
    "blocked",
    "changed_at",
)
STOCK_COLUMNS = (*STOCK_KEY, *STOCK_VALUES, "odq_changemode", "odq_entitycntr")
STOCK_TYPES = {
    "quantity": "Edm.Decimal",
    "pallets": "Edm.Int32",
    "weight_kg": "Edm.Double",
    "blocked": "Edm.Boolean",
    "changed_at": "Edm.DateTime",
    "odq_entitycntr": "Edm.Int64",
}
STOCK_RULES = MergeRules(keys=STOCK_KEY, tie_breakers=["row_id"], edm_types=STOCK_TYPES)
STOCK = Feed("STOCK", {column: column.upper() for column in STOCK_COLUMNS})

# Keep the latest row per material across all plants, ordered by change time. Blocked materials are deleted.
MATERIAL_RULES = replace(
    STOCK_RULES,
    keys=["material_no"],
    order_by=["changed_at"],
    change_column="blocked",
    delete_value=True,
)

INSPECTION_TYPES = {
    "row_num": "Edm.Int64",
    "inspection_date": "Edm.DateTime",
    "points_awarded": "Edm.Int32",
}
INSPECTION_ANSWERS = Feed(
    "INSPECTION_ANSWERS",
    {
        "row_num": "RowNum",
        "inspection_name": "Inspection Name",
        "region_name": "Region",
        "location_name": "Location",
        "location_code": "Location Code",
        "inspection_date": "Inspection Date",
        "category": "Category",
        "checklist": "Checklist",
        "section_name": "Section",
        "question_code": "Question Code",
        "question": "Question",
        "answer": "Answer",
        "points_awarded": "Points Awarded",
    },
)

PURCHASE_LINES = Feed(
    "PURCHASE_LINES",
    {
        "order_no": "OrderNo",
        "line_no": "LineNo",
        "supplier": "Supplier",
        "net_amount": "NetAmount",
        "due_date": "DueDate",
        "closed": "Closed",
    },
)
PURCHASE_RULES = MergeRules(
    keys=["entity_id", "order_no", "line_no"],
    order_by=[],
    tie_breakers=["page_no", "record_no"],
    change_column=None,
    edm_types={
        "line_no": "Edm.Int32",
        "net_amount": "Edm.Decimal",
        "due_date": "Edm.DateTime",
        "closed": "Edm.Boolean",
    },
)

# Overrides for the default ordering (change counter) and delete marker (change mode), keyed by entity name.
ENTITY_RULES = {
    "PURCHASE_LINES": EntityRules(["DueDate", "NetAmount"], "Closed", "true"),
    "COST_CENTRES": EntityRules("VALID_FROM", "ACTIVE", "0"),
    "COLD_ROOM_READINGS": EntityRules("TakenAt"),
}
