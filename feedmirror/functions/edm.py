"""Safe casts from raw strings to the types that an OData service declares (EDM types).

Spark's built-in casts are too permissive for feed data (``2024`` as a timestamp, ``1d`` as a double), so
each cast validates the format first. This also keeps malformed values off the slow exception path.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmirror.functions.columns import all_of
from feedmirror.functions.text import is_one_of, is_full_match, trimmed
from feedmirror.functions.times import from_epoch_micros

_PLAIN_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_NUMBER = _PLAIN_NUMBER + r"(?:[eE][+-]?+\d++)?+"
_ISO_TIME = r"(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d++)?+Z?+)?+"
_EPOCH_TIME = r"\p{IsWhite_Space}*+/Date\(-?\d++\)/\p{IsWhite_Space}*+"

# Epoch milliseconds at the start of year 1 and at the end of year 9999.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)

# Accepted string representations of Edm.Boolean.
TRUE_STRINGS = ("true", "t", "yes", "y", "on", "1")
FALSE_STRINGS = ("false", "f", "no", "n", "off", "0")


def _to_fixed_point(text: Column, decimal_type: str) -> Column:
    number = trimmed(text)
    # Even try_cast raises on an extreme exponent, so check the magnitude as a double first.
    magnitude = F.abs(number.try_cast("double"))
    bounded = F.when(magnitude < 1e-20, "0").when(magnitude < 1e39, number)
    validated = F.when(is_full_match(text, _PLAIN_NUMBER), text).when(
        is_full_match(number, _NUMBER), bounded
    )
    return validated.try_cast(decimal_type)


def to_integer(text: Column) -> Column:
    """A number as decimal(38,0), halves going away from zero; null on overflow."""
    return _to_fixed_point(text, "decimal(38,0)")


def to_decimal(text: Column) -> Column:
    """A number as decimal(38,10), halves going away from zero; null on overflow."""
    return _to_fixed_point(text, "decimal(38,10)")


def to_double(text: Column) -> Column:
    """Parse a number, NaN, INF or -INF (case-insensitive) as a double."""
    number = trimmed(text)
    validated = F.when(is_full_match(text, _NUMBER), text).when(
        is_full_match(number, f"{_NUMBER}|(?i:nan|-?inf)"), number
    )
    return validated.try_cast("double")


def to_boolean(text: Column) -> Column:
    """Parse one of ``TRUE_STRINGS`` or ``FALSE_STRINGS`` (case-insensitive) as a boolean."""
    trimmed_text = trimmed(text)
    return (
        F.when(text.isin("true", "false"), text == "true")
        .when(is_one_of(trimmed_text, *TRUE_STRINGS), True)
        .when(is_one_of(trimmed_text, *FALSE_STRINGS), False)
    )


def to_timestamp(text: Column) -> Column:
    """Parse an ISO date, ISO timestamp or ``/Date(milliseconds)/`` in years 1 to 9999 as timestamp_ntz."""
    trimmed_text = trimmed(text)
    millis = F.substring_index(F.substring_index(text, "(", -1), ")", 1).try_cast(
        "bigint"
    )
    return (
        F.when(is_full_match(text, _ISO_TIME), text.try_cast("timestamp_ntz"))
        .when(
            is_full_match(text, _EPOCH_TIME),
            F.when(
                millis.between(*_EPOCH_MILLIS_RANGE), from_epoch_micros(millis * 1000)
            ),
        )
        .when(
            is_full_match(trimmed_text, _ISO_TIME),
            trimmed_text.try_cast("timestamp_ntz"),
        )
    )


@dataclass(frozen=True)
class ValueType:
    """A Spark column type, the EDM types that map to it, and the function that casts strings to it."""

    name: str
    edm_types: tuple[str, ...]
    column_type: str
    cast: Callable[[Column], Column]


# EDM types that map to non-string Spark types.
VALUE_TYPES = (
    ValueType("integer", ("Edm.Int32", "Edm.Int64"), "decimal(38,0)", to_integer),
    ValueType("decimal", ("Edm.Decimal",), "decimal(38,10)", to_decimal),
    ValueType("double", ("Edm.Double", "Edm.Single"), "double", to_double),
    ValueType("boolean", ("Edm.Boolean",), "boolean", to_boolean),
    ValueType("time", ("Edm.DateTime",), "timestamp_ntz", to_timestamp),
)
_BY_EDM_TYPE = {
    edm_type: value_type
    for value_type in VALUE_TYPES
    for edm_type in value_type.edm_types
}

VALUE_COLUMNS = (
    "text_value",
    *(f"{value_type.name}_value" for value_type in VALUE_TYPES),
)


def typed(text: Column, edm_type: str | None) -> Column:
    """Cast text according to its EDM type. Returns it unchanged if the type is unknown or ``None``."""
    value_type = _BY_EDM_TYPE.get(edm_type)
    return value_type.cast(text) if value_type else text


def column_type(edm_type: Column) -> Column:
    """Return the Spark type name for an EDM type."""
    branches = (
        F.when(edm_type.isin(*value_type.edm_types), value_type.column_type)
        for value_type in VALUE_TYPES
    )
    return F.coalesce(*branches, F.lit("string"))


def to_typed_columns(text: Column, edm_type: Column) -> list[Column]:
    """Cast text using a per-row EDM type. Returns the ``VALUE_COLUMNS``, at most one of which is non-null."""
    is_string_type = edm_type.isNull() | ~edm_type.isin(*_BY_EDM_TYPE)
    values = [F.when(is_string_type, text)]
    values += [
        F.when(edm_type.isin(*value_type.edm_types), value_type.cast(text))
        for value_type in VALUE_TYPES
    ]
    return [
        value.alias(name) for name, value in zip(VALUE_COLUMNS, values, strict=True)
    ]


def canonical_text(text: Column, edm_type: Column) -> Column:
    """Return a typed value's canonical string, so the integers ``007`` and ``7`` match, or null if the cast fails."""
    typed_columns = dict(
        zip(VALUE_COLUMNS, to_typed_columns(text, edm_type), strict=True)
    )
    # Adding zero normalises -0.0 to 0.0.
    typed_columns["double_value"] += 0.0
    return F.coalesce(*(column.cast("string") for column in typed_columns.values()))


def is_castable(text: Column, edm_type: Column) -> Column:
    """Check whether the text casts to a non-null value of its per-row EDM type."""
    return ~all_of(column.isNull() for column in to_typed_columns(text, edm_type))
