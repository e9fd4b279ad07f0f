"""Decode XML escapes in field and table names, and sanitise them for use as warehouse identifiers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmirror.functions.columns import ColumnOrName, bind_once
from feedmirror.functions.text import is_full_match

# Escape sequence that XML services use for characters not allowed in element names.
NAME_ESCAPE = r"_x([0-9A-Fa-f]{4})_"

# Case-insensitive pattern for the metadata field that OData adds to each record.
METADATA_FIELD = r"(?i:__metadata)"

# (pattern, replacement) pairs, applied in order to sanitise a name.
SANITISING_STEPS = (
    (r"_x0020_", "_"),
    (r"-", "_"),
    (r"[^A-Za-z0-9_]", ""),
    (r"_+", "_"),
)


def sanitised(name: ColumnOrName) -> Column:
    """Reduce a name to ASCII letters, digits and single underscores. The result may be empty."""
    for pattern, replacement in SANITISING_STEPS:
        name = F.regexp_replace(name, pattern, replacement)
    return name


def sanitise_name(name: str) -> str:
    """Apply the rules of ``sanitised`` to a Python string, such as a schema field name."""
    for pattern, replacement in SANITISING_STEPS:
        name = re.sub(pattern, replacement, name)
    return name


def qualified_name(
    database: ColumnOrName, schema: ColumnOrName, table: ColumnOrName
) -> Column:
    """Build ``database.schema.table`` from sanitised parts. Returns null if any sanitised part is null or empty."""
    full_name = F.concat_ws(".", *map(sanitised, (database, schema, table)))
    return bind_once(
        full_name, lambda name: F.when(is_full_match(name, r"\w+\.\w+\.\w+"), name)
    )


def unescaped(name: ColumnOrName) -> Column:
    """Decode each ``_xHHHH_`` escape in a name, in a single left-to-right pass."""
    # Convert to JSON escapes so the JSON parser decodes them, including surrogate pairs.
    as_json = F.regexp_replace(F.to_json(F.array(name)), NAME_ESCAPE, r"\\u$1")
    return F.get(F.from_json(as_json, "array<string>"), 0)
