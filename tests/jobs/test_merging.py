"""Test the incremental merge jobs against a reference model that merges runs sequentially."""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter

from feedmirror.plans import merging
from feedmirror.plans.views_sql import TYPED_VIEW
from tests.support.compare import assert_rows, assert_schema
from tests.support.merge_model import REPLICA_SCHEMA, as_tuples, merge_stock


def _merge_each_run(data):
    replica, counts = data.rows("stock_replica"), []
    changes = data.sql(TYPED_VIEW).order("audit_id").to_arrow_table().to_pylist()
    for run, rows in groupby(changes, itemgetter("audit_id")):
        replica, metrics = merge_stock(replica, list(rows))
        counts.append(
            (
                run,
                *itemgetter("inserted", "updated", "deleted", "ignored")(metrics),
                len(replica),
            )
        )
    return replica, counts


def test_merge_resume_after_stop(spark, data):
    result = merging.merge_resume_after_stop(spark, data.path)
    assert_schema(result, REPLICA_SCHEMA)
    assert_rows(result, as_tuples(_merge_each_run(data)[0]))


def test_merge_counts_by_run(spark, data):
    result = merging.merge_counts_by_run(spark, data.path)
    assert_schema(
        result,
        """audit_id bigint, inserted_rows bigint, updated_rows bigint, deleted_rows bigint, ignored_deletes bigint,
           replica_rows bigint""",
    )
    assert_rows(result, _merge_each_run(data)[1])
