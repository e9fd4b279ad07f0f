"""End-to-end pipeline tests on a synthetic corpus designed to exercise every stage."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from feedmirror.llm.documents import read_corpus_table
from tests.llm.corpus import generate_text, table
from tests.support.compare import assert_rows

CLEAN = range(300)
TOXIC = range(300, 360)
COPIES = range(360, 400)
LEAKS = range(400, 410)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(13)
    corpus_dir = tmp_path_factory.mktemp("planted")
    benchmark_items = [generate_text(rng, 25) for _ in LEAKS]
    texts = [generate_text(rng, 120) for _ in CLEAN]
    texts += [
        f"{generate_text(rng, 60)} grxzwy {generate_text(rng, 60)}" for _ in TOXIC
    ]
    texts += [texts[doc_id % 10] + " more" * (doc_id % 3) for doc_id in COPIES]
    texts += [f"{generate_text(rng, 60)} {item}" for item in benchmark_items]
    documents = table(spark, texts).selectExpr(
        "*", "'en' AS lang", "concat('s', doc_id % 4) AS source"
    )
    documents.write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, benchmark_items, "item_id").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    labels = [(doc_id, 1, int(doc_id in TOXIC)) for doc_id in range(0, len(texts), 2)]
    spark.createDataFrame(
        labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def _materialise_stages(spark, df, corpus_dir, output_dir):
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, df, corpus_dir).write.parquet(str(output_dir / name))
        df = spark.read.parquet(str(output_dir / name))
        yield df


def test_each_stage_produces_expected_output(spark, folder, tokenizer, tmp_path):
    documents = read_corpus_table(spark, folder)
    *filtered, mixed, tokens = _materialise_stages(spark, documents, folder, tmp_path)
    for stage_df, ids in zip(
        filtered, ([*CLEAN, *COPIES, *LEAKS], [*CLEAN, *LEAKS], CLEAN), strict=True
    ):
        assert_rows(stage_df, [row for row in documents.collect() if row.doc_id in ids])
    assert mixed.dtypes == documents.dtypes
    assert_rows(
        mixed.groupBy("source").count(),
        [("s0", 150), ("s1", 50), ("s2", 100), ("s3", 150)],
    )

    files = sorted((tmp_path / "mixing").glob("*.parquet"))
    expected, offset = [], 0
    for row in (row for file in files for row in pq.read_table(file).to_pylist()):
        ids = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_rows(tokens, expected)
    assert_rows(corpus_pipeline.run(spark, folder), expected)


@pytest.mark.parametrize(("name", "step"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, folder, odd, empty, name, step
):
    result = step(spark, odd, folder)
    if name == "token_output":
        assert result.count() == odd.count()
    else:
        assert result.dtypes == odd.dtypes
        assert set() < set(result.collect()) <= set(odd.collect())
    assert step(spark, empty, folder).count() == 0


def test_in_memory_rows_are_encoded_in_doc_id_order(spark, folder):
    documents = spark.createDataFrame(
        [(9, "a"), (3, "b")], "doc_id bigint, text string"
    )
    assert_rows(
        corpus_pipeline.encode_tokens(spark, documents, folder).select(
            "doc_id", "start"
        ),
        [(3, 0), (9, 2)],
    )
