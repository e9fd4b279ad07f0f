"""Decode a table of raw HTTP responses into records, next links and delta tokens.

Each record is a ``map<string, string>`` in field order, so one table can hold entities with different schemas.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from enum import Enum
from functools import partial
from itertools import accumulate, chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from feedmirror.functions.columns import first_matching_label
from feedmirror.functions.names import METADATA_FIELD
from feedmirror.functions.text import is_blank
from feedmirror.functions.urls import resolved
from feedmirror.sources.spreading import (
    FULL_PARTITION_BYTES_PER_CORE,
    repartition_for_parsing,
)
from feedmirror.sources.wire import (
    FORMATS,
    JSON_V4,
    Page,
    PageReader,
    to_compact_json,
    get_json_type,
)

# The audit column added by each run. Source fields with this name are not landed, nor are OData metadata fields.
AUDIT_FIELD = "AUDIT_ID"
EXCLUDED_FIELDS_PATTERN = f"{METADATA_FIELD}|{AUDIT_FIELD}"

_DECODED_TYPES = {
    "record_count": pa.int32(),
    "next_link": pa.string(),
    "delta_token": pa.string(),
    "field_names": pa.list_(pa.list_(pa.string())),
    "records": pa.list_(pa.map_(pa.string(), pa.string())),
    "kinds": pa.list_(pa.struct({"field_name": pa.string(), "kind": pa.string()})),
}

# Parsed Python objects use several times the memory of the raw text, so each batch is decoded in slices.
_BODY_BYTES_PER_SLICE = 1 << 19


class DecodeLevel(Enum):
    """The level of detail to decode. Each value lists the output columns for that level."""

    COUNTS = ("record_count", "next_link", "delta_token")
    NAMES = (*COUNTS, "field_names")
    RECORDS = (*COUNTS, "records")
    KINDS = (*RECORDS, "kinds")


def decode_responses(
    responses_df: DataFrame,
    level: DecodeLevel = DecodeLevel.RECORDS,
    without_fields: str | None = EXCLUDED_FIELDS_PATTERN,
) -> DataFrame:
    """Replace each response's ``body`` with decoded columns in a single pass.

    Adds these columns:

    * ``problem``: null for a valid response, otherwise ``http_error``, ``unknown_format``, ``no_body`` or
      ``malformed``. For an invalid response, the columns below are null or empty.
    * ``record_count``, ``next_link`` (unresolved; see ``with_absolute_links``) and ``delta_token``.
    * ``records``, with ``DecodeLevel.RECORDS``: each record's field values as strings, excluding fields
      whose name fully matches the regex ``without_fields``.
    * ``field_names``, with ``DecodeLevel.NAMES``: only the names of the retained fields, per record.
    * ``kinds``, in addition to ``records`` with ``DecodeLevel.KINDS``: the page's distinct pairs of
      ``field_name`` and JSON type (``kind``), in first-seen order. A null value has a null ``kind``.
    """
    problem = first_matching_label(
        {
            "http_error": ~F.col("http_status").eqNullSafe(200),
            "unknown_format": ~F.col("response_format").isin(*FORMATS).eqNullSafe(True),
            "no_body": is_blank("body"),
        }
    )
    validated_df = responses_df.withColumn("problem", problem).withColumn(
        "body", F.when(F.isnull("problem"), F.col("body"))
    )
    validated_df = repartition_for_parsing(
        validated_df, ["page_id"], FULL_PARTITION_BYTES_PER_CORE
    )
    decoded_schema = pa.schema({name: _DECODED_TYPES[name] for name in level.value})
    output_schema = StructType(
        [*validated_df.drop("body").schema, *from_arrow_schema(decoded_schema)]
    )
    decoded_df = validated_df.mapInArrow(
        partial(_decode_batches, level.value, without_fields), output_schema
    )
    return decoded_df.withColumn(
        "problem", F.coalesce("problem", F.when(F.isnull("record_count"), "malformed"))
    )


def with_absolute_links(decoded_df: DataFrame) -> DataFrame:
    """Resolve OData v4 next links, which may be relative, against the page URL."""
    next_link = F.col("next_link")
    has_v4_link = (F.col("response_format") == JSON_V4) & next_link.isNotNull()
    return decoded_df.withColumn(
        "next_link",
        F.when(has_v4_link, resolved("url", next_link)).otherwise(next_link),
    )


def explode_records(pages_df: DataFrame) -> DataFrame:
    """Explode pages into one row per record, with ``record_no`` (1-based within each page) and ``fields``."""
    exploded_df = pages_df.select(
        "*", F.posexplode("records").alias("record_no", "fields")
    ).drop("records")
    return exploded_df.withColumn("record_no", F.col("record_no") + 1)


def explode_fields(records_df: DataFrame) -> DataFrame:
    """Explode records into one row per field, with ``field_name`` and ``field_value``."""
    return records_df.select(
        "*", F.explode("fields").alias("field_name", "field_value")
    ).drop("fields")


def _decode_batches(
    added: tuple[str, ...],
    without_fields: str | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    with_fields = "records" in added or "field_names" in added
    reader = PageReader(with_fields)
    for batch_slice in chain.from_iterable(map(_split_batch_by_size, batches)):
        responses = zip(
            batch_slice["response_format"].to_pylist(),
            batch_slice["body"].to_pylist(),
            strict=True,
        )
        pages = [
            body and reader.read(response_format, body)
            for response_format, body in responses
        ]
        if with_fields and without_fields:
            _remove_fields(_flatten_records(pages), without_fields)
        passthrough = batch_slice.drop_columns("body")
        decoded_columns = [_to_arrow_column(name, pages) for name in added]
        yield pa.record_batch(
            [*passthrough.columns, *decoded_columns],
            [*passthrough.column_names, *added],
        )


def _split_batch_by_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    start, slice_bytes = 0, 0
    for end, body_bytes in enumerate(pc.binary_length(batch["body"]).to_pylist(), 1):
        slice_bytes += body_bytes or 0
        if slice_bytes >= _BODY_BYTES_PER_SLICE or end == batch.num_rows:
            yield batch[start:end]
            start, slice_bytes = end, 0


def _flatten_records(pages: list[Page | None]) -> list[dict]:
    return [record for page in pages if page for record in page.records]


def _remove_fields(records: list[dict], pattern: str) -> None:
    for name in filter(re.compile(pattern).fullmatch, set().union(*records)):
        for record in records:
            record.pop(name, None)


def _to_arrow_column(name: str, pages: list[Page | None]) -> pa.Array:
    if name == "records":
        return _to_map_array(pages)
    get_value = {
        "record_count": lambda page: len(page.records),
        "next_link": lambda page: page.link,
        "delta_token": lambda page: page.token,
        "field_names": lambda page: list(map(list, page.records)),
        "kinds": _distinct_field_kinds,
    }[name]
    return pa.array([page and get_value(page) for page in pages], _DECODED_TYPES[name])


def _to_map_array(pages: list[Page | None]) -> pa.Array:
    """Convert each page's records to string maps, built in bulk from flat key and value arrays."""
    records = _flatten_records(pages)
    page_offsets = list(
        accumulate((len(page.records) if page else 0 for page in pages), initial=0)
    )
    record_offsets = list(accumulate(map(len, records), initial=0))
    keys = pa.array(list(chain.from_iterable(records)), pa.string())
    values = chain.from_iterable(map(dict.values, records))
    string_values = [
        value if value is None or isinstance(value, str) else to_compact_json(value)
        for value in values
    ]
    record_maps = pa.MapArray.from_arrays(
        record_offsets, keys, pa.array(string_values, pa.string())
    )
    return pa.ListArray.from_arrays(page_offsets, record_maps)


def _distinct_field_kinds(page: Page) -> list[tuple[str, str | None]]:
    return list(
        dict.fromkeys(
            (name, get_json_type(value))
            for record in page.records
            for name, value in record.items()
        )
    )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
