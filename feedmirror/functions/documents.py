"""Strict JSON parsing against a declared schema, using Spark's variant type.

``from_json`` and ``get_json_object`` accept trailing content and coerce any value to a string.
Here a document must be exactly one JSON value, and a field of the wrong type is treated as missing.

Extract fields before writing to storage: Parquet may store a variant's ``3`` as a decimal.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmirror.functions.columns import ColumnOrName


@dataclass(frozen=True)
class JsonField:
    """A field in a declared JSON document schema.

    ``path`` uses dot notation for nested fields. ``data_type`` is ``string``, ``bigint``, ``boolean`` or
    ``array<string>``; a JSON number is a ``bigint`` only if it has no decimal point or exponent.
    """

    path: str
    data_type: str = "string"
    default: object = None

    def read(self, value: ColumnOrName) -> Column:
        """Read the variant ``value`` as this field's type, returning the default on a type mismatch."""
        if self.data_type == "array<string>":
            elements = F.try_variant_get(value, "$", "array<variant>")
            type_matches = F.forall(
                elements, lambda element: F.schema_of_variant(element) == "STRING"
            )
        else:
            type_matches = F.schema_of_variant(value) == self.data_type.upper()
        typed_value = F.when(
            type_matches, F.try_variant_get(value, "$", self.data_type)
        )
        return (
            typed_value
            if self.default is None
            else typed_value.otherwise(F.lit(self.default))
        )

    def read_from(self, struct_column: str) -> Column:
        """Read this field from ``struct_column``, whose ``build_variant_schema`` schema must include it."""
        return self.read(f"{struct_column}.{self.path}")


def build_variant_schema(fields: Iterable[JsonField]) -> str:
    """Build a DDL struct type with a variant at each field's path, so one cast extracts all fields.

    Missing fields and parent fields that are not objects become SQL null. A JSON null value does not.
    """
    return _build_nested_type([field.path.split(".") for field in fields])


def _build_nested_type(paths: list[list[str]]) -> str:
    children = defaultdict(list)
    for name, *subpath in filter(None, paths):
        children[name].append(subpath)
    fields = ", ".join(
        f"`{name}`: {_build_nested_type(subpaths)}"
        for name, subpaths in children.items()
    )
    return f"struct<{fields}>" if fields else "variant"


def with_json_columns(
    df: DataFrame, text: ColumnOrName, **column_specs: tuple[str, str]
) -> DataFrame:
    """Parse ``text`` once and add a column for each ``name=(json_path, data_type)`` argument.

    All added columns are null unless the text is exactly one JSON value. Duplicate keys keep their last value;
    Spark supports this only through a session config, which this function enables.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores trailing content. To detect it, wrap the text in an array with its own hash as a
    # sentinel: the sentinel is the second element only if the text is exactly one JSON value.
    sentinel = F.xxhash64(text)
    wrapped_json = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    extracted_columns = [
        F.try_variant_get("_sealed", "$[0]" + path.removeprefix("$"), data_type).alias(
            name
        )
        for name, (path, data_type) in column_specs.items()
    ]
    is_single_value = F.try_variant_get("_sealed", "$[1]", "bigint") == sentinel
    # Use a generator, because the optimizer would inline a projected parse into every downstream filter.
    parsed = F.inline_outer(
        F.when(is_single_value, F.array(F.struct(*extracted_columns)))
    )
    return df.withColumn("_sealed", wrapped_json).select("*", parsed).drop("_sealed")
