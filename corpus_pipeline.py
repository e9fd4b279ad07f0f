"""Corpus pipeline: filter toxic documents, deduplicate, decontaminate, mix sources and write token files.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last returns documents with the input columns.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmirror.llm import jobs
from feedmirror.llm.curriculum import mix
from feedmirror.llm.decontamination import drop_contaminated
from feedmirror.llm.documents import read_corpus_table
from feedmirror.llm.near_duplicates import remove_near_duplicates
from feedmirror.llm.toxicity import drop_toxic_documents
from feedmirror.storage import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier chain flags as toxic.

    Null and empty texts are kept. If there are no labels, all documents are kept.
    """
    return drop_toxic_documents(
        docs,
        jobs.train_toxicity_chain(spark, sf_dir),
        ["toxic"],
        jobs.TOXICITY_THRESHOLD,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster.

    Identical rows are deduplicated to one row, as are texts with no words.
    """
    return remove_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts are kept. If the benchmark is empty, all documents are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the curriculum, returning one row per sample in training order.

    A null source is treated as its own source. Texts with no words are never sampled.
    """
    return mix(docs, jobs.CURRICULUM, position_column=None)


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all rows to token files in storage order and return each row's location in those files.

    A null text is encoded as just the end token ID.
    """
    return jobs.write_and_summarise_tokens(docs, _get_storage_order(docs), output_dir)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materialising each result.

    Token files are written to ``output_dir``, or to scratch space if it is not set.
    """
    *document_stages, (_, output_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir)
    for _, transform in document_stages:
        docs = stage(transform(spark, docs, sf_dir))
    return output_stage(spark, docs, sf_dir, output_dir)


def _get_storage_order(docs: DataFrame) -> list[Column | str]:
    """Return sort keys for the Parquet row order, which preserves the curriculum order.

    Falls back to ``doc_id`` if file metadata is unavailable.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return ["doc_id"]
    # Sort by path length first so that part 100000 follows part 99999.
    return [
        F.length(metadata["file_path"]),
        metadata["file_path"],
        metadata["row_index"],
    ]
