"""Audit checks for extracts: malformed responses, progress, offsets, next links and delta tokens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmirror.functions.columns import first_matching_label
from feedmirror.functions.urls import query_parameter
from feedmirror.operators.chains import trace_to_roots, traverse_from_min_node
from feedmirror.operators.extracts import (
    EXTRACT_KEY,
    Extracts,
    drop_superseded_responses,
)
from feedmirror.operators.keyed import lookup
from feedmirror.operators.ordered import RunningAggregate, with_running_aggregates
from feedmirror.sources.responses import (
    DecodeLevel,
    decode_responses,
    with_absolute_links,
)
from feedmirror.sources.wire import JSON_V2_DELTA, LINK_PAGING, OFFSET_PAGING
from feedmirror.storage import checkpointed, stage


def find_malformed_responses(responses: DataFrame) -> DataFrame:
    """Return the full responses that cannot be decoded, with the ``reason`` and whether a retry ``recovered``."""
    page_key = [*EXTRACT_KEY, "page_no"]
    decode_results = checkpointed(
        decode_responses(responses, DecodeLevel.COUNTS).select(
            "page_id", *page_key, "problem"
        )
    )
    recovery_status = decode_results.groupBy(*page_key).agg(
        F.max_by(F.isnull("problem"), "page_id").alias("recovered")
    )
    malformed = lookup(
        decode_results.filter(F.isnotnull("problem")), recovery_status, page_key
    )
    return responses.join(
        stage(
            malformed.select("page_id", F.col("problem").alias("reason"), "recovered")
        ),
        "page_id",
    )


def compute_batch_progress(extracts: Extracts) -> DataFrame:
    """Return each landed page's ``batch_rows`` and the running ``total_rows`` of its extract."""
    batch_sizes = extracts.landed_pages().select(
        *EXTRACT_KEY, "page_no", F.col("record_count").cast("long").alias("batch_rows")
    )
    return with_running_aggregates(
        batch_sizes,
        EXTRACT_KEY,
        ["page_no"],
        total_rows=RunningAggregate(F.sum, F.col("batch_rows")),
    )


def compute_watermarks(extracts: Extracts) -> DataFrame:
    """Return each entity's delta token to resume from, its last page with data, and its count of discarded tokens.

    A token is kept only if its page has records and the extract succeeds.
    """
    is_eligible = F.col("is_read") & ~F.col("failed")
    has_records = F.col("record_count") > 0
    has_token = F.isnotnull("delta_token")
    page = F.struct("audit_id", "page_no", "delta_token")
    last_token_page = F.max(F.when(is_eligible & has_records & has_token, page))
    last_data_page = F.max(F.when(is_eligible & has_records, page))
    return extracts.pages.groupBy("entity_id").agg(
        last_token_page["delta_token"].alias("delta_token"),
        last_token_page["audit_id"].alias("token_audit_id"),
        last_data_page["audit_id"].alias("last_data_audit_id"),
        last_data_page["page_no"].alias("last_data_page_no"),
        F.count_if(is_eligible & ~has_records & has_token).alias("lost_tokens"),
    )


def check_offset_continuity(responses: DataFrame) -> DataFrame:
    """Check that each offset-paginated page's ``$skip`` starts where the previous page ended, without reading bodies."""

    def parse_row_count(parameter: str) -> Column:
        return F.regexp_substr(
            query_parameter("url", parameter), F.lit(r"\A\d{1,15}\z")
        ).cast("bigint")

    requests = (
        drop_superseded_responses(responses)
        .filter(F.col("source_type") == OFFSET_PAGING)
        .select(
            *EXTRACT_KEY,
            "page_no",
            parse_row_count("$top").alias("top_rows"),
            parse_row_count("$skip").alias("skip_rows"),
        )
    )
    skip = F.col("skip_rows")
    expected_skip = F.col("expected_skip")
    previous_page = RunningAggregate(
        F.max,
        F.struct("page_no", (skip + F.col("top_rows")).alias("next_skip")),
        inclusive=False,
    )
    status = first_matching_label(
        {
            "gap": skip > expected_skip,
            "overlap": skip < expected_skip,
            "ok": skip == expected_skip,
        }
    )
    return (
        with_running_aggregates(
            requests, EXTRACT_KEY, ["page_no"], previous=previous_page
        )
        .withColumn(
            "expected_skip",
            F.when(F.isnull("previous"), 0).otherwise(F.col("previous.next_skip")),
        )
        .withColumn("verdict", F.coalesce(status, F.lit("unknown")))
        .drop("previous")
    )


def trace_next_links(responses: DataFrame) -> DataFrame:
    """Follow each link-paginated extract's next links. Return one row per visited page, with the stop reason on the last."""
    page_stop_reason = first_matching_label(
        {
            "bad": F.isnotnull("problem"),
            "empty": F.col("record_count") == 0,
            "done": F.isnull("next_link"),
        }
    )
    uses_link_paging = F.col("source_type") == LINK_PAGING
    # Responses from other source types only matter as retries that supersede a page, so skip decoding their bodies.
    decoded = decode_responses(
        responses.withColumn("body", F.when(uses_link_paging, F.col("body"))),
        DecodeLevel.COUNTS,
    )
    pages = checkpointed(
        drop_superseded_responses(with_absolute_links(decoded))
        .filter(uses_link_paging)
        .select(
            *EXTRACT_KEY,
            "page_id",
            F.col("page_no").alias("node"),
            "url",
            page_stop_reason.alias("dead_end"),
            "next_link",
        )
        .withColumn("next_link", F.when(F.isnull("dead_end"), F.col("next_link")))
    )
    link_targets = pages.groupBy(*EXTRACT_KEY, F.col("url").alias("next_link")).agg(
        F.min("node").alias("next")
    )
    linked_pages = lookup(
        pages, link_targets, [*EXTRACT_KEY, "next_link"], "left"
    ).drop("url", "next_link")
    visited_pages = traverse_from_min_node(linked_pages, EXTRACT_KEY)
    last_hops = visited_pages.groupBy(*EXTRACT_KEY).agg(
        F.max("hop").alias("hop"), F.lit(True).alias("is_last")
    )
    stop_reason = F.coalesce(
        "dead_end", F.when(F.isnull("next"), "dangling").otherwise("loop")
    )
    return visited_pages.join(last_hops, [*EXTRACT_KEY, "hop"], "left").select(
        *EXTRACT_KEY,
        F.col("hop").cast("int"),
        "page_id",
        F.when(F.col("is_last"), stop_reason).alias("ending"),
    )


def build_token_lineage(responses: DataFrame) -> DataFrame:
    """Return each delta extract's parent (the extract whose token it resumed from) and its lineage to the initial load.

    Saved tokens and start URLs are ordered as one event sequence per entity and token value, so the parent is
    the most recent preceding save. This avoids a many-to-many join when a token is saved or used repeatedly.
    """
    start_url = F.when(
        (F.col("page_no") == 1) & (F.col("response_format") == JSON_V2_DELTA),
        F.col("url"),
    )
    extracts = Extracts.walk(
        decode_responses(responses, DecodeLevel.COUNTS), url=start_url
    )
    delta_loads = extracts.summary(url=F.max("url")).filter(F.isnotnull("url"))
    # Token use (position 0) sorts before token save (position 1), so an extract cannot be its own parent.
    events = delta_loads.select(
        *EXTRACT_KEY,
        "rows_landed",
        F.posexplode(F.array("url", "saved_token")).alias("saves", "token"),
    )
    last_save = RunningAggregate(F.max, F.when(F.col("saves") == 1, F.col("audit_id")))
    nodes = (
        with_running_aggregates(
            events.dropna(),
            ["entity_id", "token"],
            ["audit_id", "saves"],
            parent=last_save,
        )
        .filter(F.col("saves") == 0)
        .select(
            "entity_id",
            F.col("audit_id").alias("node"),
            "parent",
            F.col("rows_landed").alias("weight"),
        )
    )
    return trace_to_roots(nodes, ["entity_id"]).select(
        F.col("node").alias("audit_id"),
        "entity_id",
        F.col("parent").alias("parent_audit_id"),
        F.col("root").alias("root_audit_id"),
        F.col("depth").alias("chain_depth"),
        F.col("total").alias("chain_records"),
    )
