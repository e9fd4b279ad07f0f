"""Test that the two-pass shuffle preserves all rows, balances shards, and gives a uniform, reproducible order."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from feedmirror.llm import jobs, sharding
from feedmirror.llm.sharding import write_shuffled_shards
from tests.llm.corpus import table
from tests.support.compare import assert_rows, assert_schema
from tests.support.frames import settings


def _assert_balanced_and_contiguous(sharded_df, shards: int):
    rows = sharded_df.select("shard", "slot").collect()
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert (
        sum(map(len, slots)) == len(rows)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )


def test_corpus_round_trips_through_shard_files(spark, corpus, tmp_path):
    result = jobs.shuffled_shards(spark, corpus.path, str(tmp_path / "shards"))
    digest_fields = "doc_id bigint, size bigint, text_crc32 bigint"
    assert_schema(
        result, f"{digest_fields}, law string, shard int, slot bigint, grown_shard int"
    )
    texts = {
        row["doc_id"]: (row["text"] or "").encode() for row in corpus.rows("documents")
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert_rows(result.drop("shard", "slot"), expected)
    _assert_balanced_and_contiguous(result, 40)
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert slots == sorted(slots)


def test_shuffle_order_depends_only_on_seed(spark, tmp_path):
    documents = table(spark, ["copy"] * 1000 + list(map(str, range(2000))))

    def get_shuffled_ids(df, name: str, seed: int) -> list[int]:
        sharded_df = write_shuffled_shards(
            df, str(tmp_path / name), shards=3, seed=seed, bucket_bytes=5_000
        )
        return [row.doc_id for row in sharded_df.orderBy("shard", "slot").collect()]

    baseline_ids = get_shuffled_ids(documents, "first", seed=1)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            get_shuffled_ids(documents.repartition(5), "again", seed=1) == baseline_ids
        )
    for other_ids in (
        range(3000),
        get_shuffled_ids(documents, "other", seed=2),
        np.roll(baseline_ids, 1),
    ):
        assert abs(np.corrcoef(baseline_ids, other_ids)[0, 1]) < 0.08


def test_bucket_permutations_are_uniformly_distributed():
    bucket = pa.table(
        {"document": ["a", "b", "c"], "ticket": [5, 1, 9], "bucket": [0, 0, 0]}
    )
    shuffled = (
        sharding._shuffle_bucket(bucket, np.array([0, 3]), 1, seed)
        for seed in range(3000)
    )
    counts = Counter(tuple(rows["document"].to_pylist()) for rows in shuffled)
    assert len(counts) == 6 and all(420 < count < 580 for count in counts.values())


def test_duplicates_exceeding_bucket_size_are_spread_across_shards(spark, tmp_path):
    df = spark.range(3000).selectExpr(
        "if(id < 1000, 0, id) AS doc_id", "'some text' AS text"
    )
    sharded_df = write_shuffled_shards(
        df, str(tmp_path / "shards"), shards=5, bucket_bytes=4_000
    )
    assert_rows(sharded_df.drop("shard", "slot"), df.collect())
    _assert_balanced_and_contiguous(sharded_df, 5)
    assert all(
        140 < row["count"] < 260
        for row in sharded_df.filter("doc_id = 0").groupBy("shard").count().collect()
    )


def test_handles_edge_case_rows_and_empty_input(odd, empty, tmp_path):
    sharded_df = write_shuffled_shards(odd, str(tmp_path / "odd"), shards=16)
    assert_rows(sharded_df.drop("shard", "slot"), odd.drop("Shard", "slot").collect())
    _assert_balanced_and_contiguous(sharded_df, 16)
    assert write_shuffled_shards(empty, str(tmp_path / "empty"), shards=4).count() == 0
