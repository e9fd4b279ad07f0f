"""Test Simple-8b against a sequential reference encoder, and token files against direct tokenizer output."""

from __future__ import annotations

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from feedmirror.llm import jobs, simple8b
from feedmirror.llm.token_files import (
    decode_id_range,
    read_token_files,
    write_token_files,
)
from feedmirror.llm.tokenizing import TextEncoder
from tests.llm.corpus import make_edge_case_rows
from tests.support import frames
from tests.support.compare import assert_rows, assert_schema

BOUNDARY_VALUES = [0, 1, 2**30, 2**60 - 2, 2**60 - 1, 2**60, 2**64 - 1]
VALUES = st.sampled_from(BOUNDARY_VALUES) | st.integers(0, 64).flatmap(
    lambda bits: st.integers(0, 2**bits - 1)
)
RUNS = st.lists(
    st.tuples(VALUES, st.sampled_from([1, 1, 2, 3, 7, 61, 250])), max_size=20
)
FRAGMENTS = [
    *" \n\t\r.,!?'<|>as1é中😀\x00\x1c\x85\xa0\u2003\u3000",
    "  ",
    "\n\n",
    "'s",
    "the",
    "<|endoftext|>",
]


def _pack_sequentially(values: list[int]) -> list[int]:
    escape = 2**60 - 1
    remaining = [
        part
        for value in values
        for part in ([escape, *divmod(value, 2**32)] if value >= escape else [value])
    ]
    packed = []
    while remaining:
        for selector, (count, bits) in enumerate(
            zip(simple8b.COUNTS.tolist(), simple8b.BITS.tolist(), strict=True)
        ):
            if len(remaining) >= count and max(remaining[:count]) < 2**bits:
                packed.append(
                    selector << 60
                    | sum(
                        value << i * bits for i, value in enumerate(remaining[:count])
                    )
                )
                remaining = remaining[count:]
                break
    return packed


@given(RUNS, st.sampled_from([1, 5, 300, 1024]))
@settings(deadline=None, database=None)
def test_blocks_are_packed_greedily_and_decode_independently(runs, block_size):
    values = [value for value, run_length in runs for _ in range(run_length)]
    blocks = simple8b.encode(np.array(values, np.uint64), block_size)
    assert simple8b.decode(blocks.values).tolist() == values
    for block_index, block in enumerate(blocks):
        block_values = values[block_index * block_size : (block_index + 1) * block_size]
        assert block.tolist() == _pack_sequentially(block_values)
        assert simple8b.decode(block).tolist() == block_values


def test_decode_id_range_returns_requested_slice():
    ids = np.random.default_rng(0).zipf(1.3, 5000).clip(0, 2**32 - 1).astype(np.uint32)
    blocks = simple8b.encode(ids)
    for start, end in [(0, 0), (0, 5000), (1023, 1025), (2048, 3072), (4999, 5000)]:
        assert (
            decode_id_range(blocks.values, blocks.bounds, start, end).tolist()
            == ids[start:end].tolist()
        )


@pytest.fixture(scope="module", params=[jobs.TOKENIZER_FILENAME, "word_bpe_49k.json"])
def encoders(request) -> tuple[TextEncoder, Tokenizer]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
        max_size=8,
    )
)
@settings(deadline=None, database=None, max_examples=400)
def test_splitting_texts_preserves_token_ids(encoders, texts):
    encoder, reference_tokenizer = encoders
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


def test_token_files_contain_all_documents_in_id_order(
    spark, corpus, tokenizer, tmp_path
):
    documents = sorted(corpus.rows("documents"), key=lambda row: row["doc_id"])
    sequences = [
        [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        for row in documents
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    result = jobs.token_stream(spark, corpus.path, str(tmp_path))
    assert_schema(
        result, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )
    assert_rows(
        result,
        [
            (
                row["doc_id"],
                offset,
                len(token_ids),
                zlib.crc32(np.array(token_ids, "<u4")),
            )
            for row, token_ids, offset in zip(
                documents, sequences, offsets, strict=False
            )
        ],
    )
    files = sorted((tmp_path / "segments").glob("*.parquet"))
    encoded = b"".join(
        words for file in files for words in pq.read_table(file)["words"].to_pylist()
    )
    assert simple8b.decode(np.frombuffer(encoded, "<u8")).tolist() == [
        token for token_ids in sequences for token in token_ids
    ]


def test_edge_case_rows_round_trip(spark, odd, tokenizer, tokenizer_file, tmp_path):
    write_token_files(odd, str(tmp_path), tokenizer_file, end_id=7)
    stored = read_token_files(spark, str(tmp_path))
    expected = [
        (row[0], [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 7])
        for row in make_edge_case_rows()
    ]
    assert_rows(
        stored.select("doc_id", "ids"),
        [(doc_id, np.array(ids, "<u4").tobytes()) for doc_id, ids in expected],
    )
    sorted_rows = stored.orderBy("start").drop("ids").collect()
    assert [row.doc_id for row in sorted_rows] == [
        None,
        None,
        -5,
        1,
        2,
        3,
        4,
        4,
        4,
        7,
        2**62,
    ]
    assert [row.start for row in sorted_rows] == list(
        accumulate((row.n_tokens for row in sorted_rows[:-1]), initial=0)
    )


def test_duplicate_rows_are_spread_across_partitions(
    spark, tokenizer, tokenizer_file, tmp_path
):
    df = spark.range(0, 800, numPartitions=8).selectExpr(
        "7 AS doc_id", "'the same text' AS text"
    )
    with frames.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(df, str(tmp_path), tokenizer_file, end_id=2)
    assert (
        max(map(len, pq.read_table(tmp_path / "segments")["doc_ids"].to_pylist()))
        <= 200
    )
    ids = np.array(
        [*tokenizer.encode("the same text", add_special_tokens=False).ids, 2], "<u4"
    )
    expected = [(7, i * len(ids), len(ids), ids.tobytes()) for i in range(800)]
    assert_rows(read_token_files(spark, str(tmp_path)), expected)


def test_empty_stream_is_readable_and_not_overwritten(
    spark, empty, tokenizer_file, tmp_path
):
    write_token_files(empty, str(tmp_path), tokenizer_file, end_id=2)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(empty, str(tmp_path), tokenizer_file, end_id=2)
