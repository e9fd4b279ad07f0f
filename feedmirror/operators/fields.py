"""Analyze field names, types, schema drift and data quality for all entities in a single job.

These functions take raw responses so that each can prune pages to the data it needs before resolving pagination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmirror.functions.edm import is_castable, to_typed_columns
from feedmirror.functions.names import sanitised, unescaped
from feedmirror.operators.extracts import EXTRACT_KEY, Extracts
from feedmirror.operators.keyed import lookup
from feedmirror.operators.profile import percent
from feedmirror.operators.run_diff import diff_consecutive_runs
from feedmirror.sources.responses import (
    AUDIT_FIELD,
    DecodeLevel,
    decode_responses,
    explode_fields,
    explode_records,
)
from feedmirror.storage import checkpointed


def _field_names(responses: DataFrame, group_keys: list[str]) -> DataFrame:
    """Return the distinct landed field names per group. Pages whose records have no fields yield a null name."""
    pages = Extracts.with_names(
        responses, names=F.array_distinct(F.flatten("field_names"))
    ).landed_pages()
    return pages.select(
        *group_keys, F.explode_outer("names").alias("field_name")
    ).distinct()


def _add_record_count_markers(extracts: Extracts) -> Extracts:
    """Add one marker record per record. Markers contain only ``AUDIT_FIELD``, which no source can land.

    Counting fields then also yields the record count. A separate aggregation would re-read all shuffled pages.
    """
    markers = F.array_repeat(
        F.create_map(F.lit(AUDIT_FIELD), F.lit("")), F.col("record_count")
    )
    return Extracts(extracts.pages.withColumn("records", F.concat("records", markers)))


def _with_total_rows(field_stats: DataFrame) -> DataFrame:
    """Add ``total_rows`` from the ``filled`` count of each entity's marker row, then drop the marker rows."""
    is_marker = F.col("field_name") == AUDIT_FIELD
    # Window partitions stay small: an entity has one row per field, regardless of its record count.
    total_rows = F.max(F.when(is_marker, F.col("filled"))).over(
        Window.partitionBy("entity_id")
    )
    return field_stats.withColumn("total_rows", total_rows).filter(~is_marker)


def sanitize_field_names(responses: DataFrame) -> DataFrame:
    """Return the ``clean_name``, name collision flag (``clashes``) and record count for each entity and field."""
    names = checkpointed(
        Extracts.with_names(responses, names=F.flatten("field_names"))
        .landed_pages()
        .select("entity_id", F.explode("names").alias("field_name"))
        .groupBy("entity_id", "field_name")
        .agg(F.count("*").alias("record_count"))
        .withColumn("clean_name", sanitised("field_name"))
    )
    collision_flags = names.groupBy("entity_id", "clean_name").agg(
        (F.count("*") > 1).alias("clashes")
    )
    return lookup(names, collision_flags, ["entity_id", "clean_name"]).select(
        "entity_id", "field_name", "clean_name", "clashes", "record_count"
    )


def detect_field_drift(responses: DataFrame) -> DataFrame:
    """Return the fields that were ``added`` or ``removed`` between an entity's consecutive loads."""
    changes = diff_consecutive_runs(
        checkpointed(_field_names(responses, EXTRACT_KEY)),
        ["field_name"],
        ["entity_id"],
    )
    drift = F.when(F.col("new_count") > 0, "added").otherwise("removed")
    return changes.filter(F.isnotnull("field_name")).select(
        "entity_id", "audit_id", "field_name", "previous_audit_id", drift.alias("drift")
    )


def find_metadata_mismatches(responses: DataFrame, properties: DataFrame) -> DataFrame:
    """Compare each entity's landed fields with the ``properties`` that its service declares.

    A field that matches only the unescaped form of a declared name is reported as ``encoded_name``: it is
    loaded, but remains a string. Entities with no landed data or no declared properties are excluded.
    """
    name = F.col("property_name")
    name_variants = F.when(
        name.contains("_x"), F.array(name, unescaped(name))
    ).otherwise(F.array(name))
    declared_fields = properties.select(
        "entity_id", name, F.explode(name_variants).alias("field_name")
    )
    landed_fields = _field_names(responses, ["entity_id"]).withColumn(
        "arrived", F.lit(True)
    )
    matches = checkpointed(
        landed_fields.join(declared_fields, ["entity_id", "field_name"], "full")
    )

    is_exact_match = F.bool_or(name == F.col("field_name"))
    has_landed = F.count("arrived") > 0
    mismatch_type = F.when(is_exact_match.isNull(), "undeclared").when(
        ~is_exact_match, "encoded_name"
    )
    field_findings = (
        matches.filter("arrived").groupBy("entity_id", "field_name").agg(mismatch_type)
    )
    property_findings = matches.groupBy("entity_id", name).agg(
        F.when(~has_landed, "not_delivered")
    )
    findings = (
        field_findings.union(property_findings)
        .toDF("entity_id", "column_name", "finding")
        .dropna()
    )
    entities = matches.groupBy("entity_id").agg(
        (has_landed & (F.count(name) > 0)).alias("has_both")
    )
    return lookup(findings, entities.filter("has_both"), ["entity_id"]).drop("has_both")


def cast_field_values(responses: DataFrame, entity_types: DataFrame) -> DataFrame:
    """Look up each landed field's ``edm_type`` in ``entity_types`` and cast its value into that type's column."""
    pages = lookup(
        Extracts.with_records(responses).batches(), entity_types, ["entity_id"], "left"
    )
    fields = explode_fields(explode_records(pages)).withColumn(
        "edm_type", F.col("edm_types")[F.col("field_name")]
    )
    return fields.select(
        "page_id",
        "record_no",
        "field_name",
        "edm_type",
        *to_typed_columns(F.col("field_value"), F.col("edm_type")),
    )


def find_required_field_violations(
    responses: DataFrame, required_types: DataFrame
) -> DataFrame:
    """For each landed field in ``required_types``, count the records where it is null, missing or cannot be cast."""
    extracts = _add_record_count_markers(Extracts.with_records(responses))
    pages = lookup(extracts.batches(), required_types, ["entity_id"], "left")
    value = F.col("field_value")
    edm_type = F.col("edm_type")
    field_stats = (
        explode_fields(explode_records(pages))
        .withColumn("edm_type", F.col("edm_types")[F.col("field_name")])
        .filter(edm_type.isNotNull() | (F.col("field_name") == AUDIT_FIELD))
        .groupBy("entity_id", "field_name")
        .agg(
            F.count(value).alias("filled"),
            F.count_if(value.isNotNull() & ~is_castable(value, edm_type)).alias(
                "unreadable_records"
            ),
        )
    )
    return (
        _with_total_rows(field_stats)
        .select(
            "entity_id",
            "field_name",
            F.col("total_rows").alias("checked_records"),
            (F.col("total_rows") - F.col("filled")).alias("null_records"),
            "unreadable_records",
        )
        .filter((F.col("null_records") > 0) | (F.col("unreadable_records") > 0))
    )


def profile_fields(responses: DataFrame) -> DataFrame:
    """Compute null and exact distinct counts per entity and field. A field missing from a record counts as null."""
    extracts = _add_record_count_markers(Extracts.with_records(responses))
    field_stats = (
        explode_fields(extracts.landed_records())
        .groupBy("entity_id", "field_name", "field_value")
        .agg(F.count("field_value").alias("filled"))
        .groupBy("entity_id", "field_name")
        .agg(
            F.sum("filled").alias("filled"),
            F.count("field_value").alias("distinct_values"),
        )
    )
    null_count = F.col("total_rows") - F.col("filled")
    return _with_total_rows(field_stats).select(
        "entity_id",
        "field_name",
        "total_rows",
        null_count.alias("null_count"),
        percent(null_count, F.col("total_rows")).alias("null_pct"),
        "distinct_values",
    )


def conform_to_first_record(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conform each extract to the schema of its first record, or reject it if a column has conflicting value types.

    Returns one row per accepted record and column, and one row per rejected extract and conflicting column.
    A column's expected type (kind) is that of its first non-null value on page 1, defaulting to string.
    """
    decoded = decode_responses(responses.drop("url"), DecodeLevel.KINDS)
    extracts = Extracts.walk(
        decoded, records=F.col("records"), kinds=F.col("kinds")
    ).checkpointed()
    column_kinds = checkpointed(_collect_column_kinds(extracts))
    has_conflict = F.exists("kinds", lambda kind: kind != F.col("expected_kind"))
    # An extract's columns all come from one record, so they are safe to collect into a single row.
    schemas = column_kinds.groupBy(*EXTRACT_KEY).agg(
        F.collect_list("field_name").alias("columns"),
        F.bool_or(has_conflict).alias("is_rejected"),
    )
    records = explode_records(
        lookup(
            extracts.batches(), schemas.filter("NOT is_rejected"), EXTRACT_KEY, "left"
        )
    )
    accepted = records.withColumn("field_name", F.explode("columns")).select(
        *EXTRACT_KEY,
        "page_no",
        "record_no",
        "field_name",
        F.col("fields")[F.col("field_name")].alias("field_value"),
    )
    return accepted, column_kinds.filter(has_conflict)


def _collect_column_kinds(extracts: Extracts) -> DataFrame:
    """Return the ``expected_kind`` and the observed ``kinds`` (at most five) for each extract and column.

    Pages list their (field, kind) pairs in order of first appearance, so the first record's pairs come first on page 1.
    """
    on_first_page = F.col("page_no") == 1
    field_kinds = extracts.landed_pages().select(
        *EXTRACT_KEY,
        "page_no",
        F.size(F.get("records", 0)).alias("width"),
        F.posexplode("kinds").alias("place", "pair"),
    )
    kind = F.col("pair.kind")
    position = F.col("place")
    first_kind = F.min_by(kind, F.when(on_first_page & kind.isNotNull(), position))
    return (
        field_kinds.groupBy(*EXTRACT_KEY, "pair.field_name")
        .agg(
            F.bool_or(on_first_page & (position < F.col("width"))).alias("is_column"),
            F.coalesce(first_kind, F.lit("string")).alias("expected_kind"),
            F.sort_array(F.collect_set(kind)).alias("kinds"),
        )
        .filter("is_column")
        .drop("is_column")
    )
