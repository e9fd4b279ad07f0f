"""Parse service metadata (EDMX) into column definitions for each entity."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from feedmirror.functions.edm import column_type
from feedmirror.sources.spreading import repartition_for_parsing
from feedmirror.sources.wire import parse_edm_properties

_PROPERTIES_TYPE = pa.list_(
    pa.struct(
        {
            "property_name": pa.string(),
            "edm_type": pa.string(),
            "is_nullable": pa.bool_(),
        }
    )
)


def _parse_properties(body_col: str) -> Column:
    def parse_batch(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [parse_edm_properties(body) for body in bodies.to_pylist()],
            _PROPERTIES_TYPE,
        )

    return F.arrow_udf(parse_batch, from_arrow_type(_PROPERTIES_TYPE))(body_col)


def parse_declared_properties(metadata_df: DataFrame) -> DataFrame:
    """Return one row per entity and declared property, with the corresponding Spark type."""
    properties_df = repartition_for_parsing(metadata_df, ["entity_id"]).select(
        "entity_id", F.inline(_parse_properties("body"))
    )
    return properties_df.withColumn("column_type", column_type(F.col("edm_type")))


def parse_declared_types(
    metadata_df: DataFrame, only_required: bool = False
) -> DataFrame:
    """Return one row per entity with ``edm_types``, a map of property name to EDM type.

    Joining this to pages is much cheaper than joining ``parse_declared_properties`` to every field.
    ``only_required`` excludes nullable properties.
    """
    properties = _parse_properties("body")
    selected = (
        F.filter(properties, lambda prop: ~prop["is_nullable"])
        if only_required
        else properties
    )
    map_entries = F.transform(selected, lambda prop: prop.dropFields("is_nullable"))
    edm_types = F.map_from_entries(map_entries).alias("edm_types")
    return repartition_for_parsing(metadata_df, ["entity_id"]).select(
        "entity_id", edm_types
    )
