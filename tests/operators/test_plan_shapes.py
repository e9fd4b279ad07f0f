"""Test the physical plan properties that the jobs depend on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from feedmirror.operators.extracts import Extracts
from feedmirror.operators.keyed import lookup
from feedmirror.plans import (
    control,
    decoding,
    merging,
    paging,
    profiling,
    run_logs,
    schemas,
    views,
)
from feedmirror.plans.feeds import STOCK_RULES
from feedmirror.sources.tables import read_table
from tests.support.frames import get_final_plan, settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(autouse=True)
def whole_scan_details(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


@pytest.mark.parametrize(
    "job",
    [
        paging.extract_status,
        paging.last_watermark,
        schemas.typed_fields,
        schemas.not_null_violations,
        schemas.merge_preflight,
        profiling.profile_all_entities,
    ],
)
def test_response_bodies_are_decoded_once(spark, awkward, job):
    with settings(spark, NO_BROADCAST):
        assert get_final_plan(job(spark, awkward.path)).count("MapInArrow") == 1


@pytest.mark.parametrize(
    "job", [views.typed_view, run_logs.error_digest, control.sync_selected_entities]
)
def test_jobs_without_response_decoding_use_no_python_udfs(spark, awkward, job):
    assert not re.search(
        "EvalPython|InArrow|InPandas", get_final_plan(job(spark, awkward.path))
    )


def test_records_are_neither_sorted_nor_shuffled_before_landing(spark, awkward):
    plan = get_final_plan(
        Extracts.staged(
            read_table(spark, awkward.path, "response_pages")
        ).landed_records()
    )
    assert not re.search(r"Sort|\bExchange|InArrow", plan)


def test_log_lines_are_parsed_once(spark, awkward):
    assert (
        get_final_plan(run_logs.error_digest(spark, awkward.path)).count("parseJson")
        == 1
    )


def test_merge_shuffles_each_side_once_with_map_side_deduplication(spark, awkward):
    tables = (
        read_table(spark, awkward.path, name)
        for name in ("stock_replica", "stock_landing")
    )
    plan = get_final_plan(merging.merge(*tables, STOCK_RULES))
    assert plan.count("Exchange") == 2
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, awkward):
    assert "EqualTo(response_format,atom_xml_v3)" in get_final_plan(
        decoding.decode_atom(spark, awkward.path)
    )
    query_plan = get_final_plan(views.table_query_spec(spark, awkward.path))
    assert (
        "GreaterThan(quantity" in query_plan
        and "TakeOrderedAndProject" in query_plan
        and "description" not in query_plan
    )
    assert "description" not in get_final_plan(
        merging.merge_actions(spark, awkward.path)
    )


def test_lookup_allows_aqe_skew_join_between_aggregations(spark):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "40",
    }
    skewed_df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "md5(string(id)) AS payload"
    )
    with settings(spark, NO_BROADCAST | skew_join_conf):
        joined_df = lookup(skewed_df, skewed_df.groupBy("k").count(), ["k"])
        assert "skew=true" in get_final_plan(
            joined_df.groupBy("k").agg(F.max("payload"), F.max("count"))
        )
