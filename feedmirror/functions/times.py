"""Timestamp helpers that are independent of the session time zone. All tables store timestamp_ntz in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmirror.functions.columns import ColumnOrName

_MICROSECOND = "INTERVAL '0.000001' SECOND"


def from_epoch_micros(microseconds: Column) -> Column:
    """Convert microseconds since the Unix epoch to timestamp_ntz."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.expr(_MICROSECOND) * microseconds


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timezone-aware timestamp to timestamp_ntz in UTC."""
    return from_epoch_micros(F.unix_micros(timestamp))


def utc_now() -> Column:
    """Return the query start time in UTC."""
    return to_utc_ntz(F.current_timestamp())


def microseconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in integer microseconds, negative if ``end`` is earlier."""
    return F.call_function("div", end - start, F.expr(_MICROSECOND))
