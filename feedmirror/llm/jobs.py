"""Jobs that run each corpus operator on a full table in a data directory, using production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmirror.llm.curriculum import Curriculum, plan_mix
from feedmirror.llm.decontamination import find_contamination
from feedmirror.llm.documents import read_corpus_table, normalise_text
from feedmirror.llm.exact_duplicates import find_exact_duplicates
from feedmirror.llm.identifiers import IDENTIFIERS
from feedmirror.llm.language import identify_languages, train_language_model
from feedmirror.llm.main_text import extract_main_text
from feedmirror.llm.near_duplicates import cluster_near_duplicates
from feedmirror.llm.sanitising import TERM, sanitise
from feedmirror.llm.sharding import write_shuffled_shards
from feedmirror.llm.token_files import read_token_files, write_token_files
from feedmirror.llm.toxicity import ClassifierChain, score_toxicity, train_chain
from feedmirror.storage import scratch_path

TOKENIZER_FILENAME = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16

# Label columns in classifier chain order. Only the last rejects a document; the first is a feature for it.
CATEGORIES = ("quality", "toxic")
TOXICITY_THRESHOLD = 0.5

# Sources get mean weights of 3, 1 and 2, round-robin. The schedules decay, ramp up and peak midway, respectively.
CURRICULUM = Curriculum(
    schedules=((4.0, 2.0), (0.5, 1.5), (1.5, 2.5, 1.5)), budget=1.5, max_epochs=2.0
)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    return extract_main_text(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir))


def token_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files in id order, then read back each document's offset and checksum."""
    return write_and_summarise_tokens(
        read_corpus_table(spark, data_dir), ["doc_id"], output_dir
    )


def write_and_summarise_tokens(
    documents: DataFrame,
    order_by: list[Column | str],
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files, then read them back to return ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``output_dir`` defaults to scratch space, and ``tokenizer_dir`` to the environment variable ``TOKENIZER_DIR``.
    """
    spark = documents.sparkSession
    output_path = output_dir or scratch_path(spark, "tokens")
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME
    )
    write_token_files(documents, output_path, tokenizer_file, EOS_TOKEN_ID, order_by)
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and flag the newest document (largest id) as the one to keep."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir), keep="largest")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind and all spans replaced by sanitisation.

    ``spans`` lists them as ``kind:start:end``, ordered by kind and then start. ``base_sha256`` is the digest of
    that list excluding term spans, so it does not depend on the rest of the corpus.
    """
    kinds = [detector.kind for detector in IDENTIFIERS]

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(*kinds: str) -> Column:
        spans = F.concat(*map(filter_spans, kinds))
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitise(read_corpus_table(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(*kinds), 256).alias("base_sha256"),
        format_spans(*kinds, TERM).alias("spans"),
        F.size(filter_spans(TERM)).cast("bigint").alias("n_term"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with altered numbers, names or units."""
    return find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identification model on 75% of the documents and predict the language of all of them."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents = read_corpus_table(spark, data_dir).select(
        "doc_id", is_held_out.alias("held_out"), "text", "lang"
    )
    model = train_language_model(documents.filter(~F.col("held_out")))
    return identify_languages(documents.drop("lang"), model, keep_text=False)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and training positions under the curriculum."""
    return plan_mix(read_corpus_table(spark, data_dir), CURRICULUM)


def shuffled_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Shuffle all documents into shards with equal row counts, then read back each document's location.

    ``law`` is the balancing criterion. Changing the shard count reassigns every row, so ``grown_shard`` is null.
    """
    output_path = output_dir or scratch_path(spark, "shards")
    return write_shuffled_shards(
        read_corpus_table(spark, data_dir), output_path, NUM_SHARDS
    ).select(
        "doc_id",
        (F.octet_length(normalise_text()).cast("bigint") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(normalise_text()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and its probability for every category in the classifier chain."""
    documents = read_corpus_table(spark, data_dir).select("doc_id", "text")
    scored_df = score_toxicity(
        documents, train_toxicity_chain(spark, data_dir), keep_text=False
    )
    is_toxic = (F.col("toxic_probability") > TOXICITY_THRESHOLD).alias("toxic")
    return scored_df.select(
        "doc_id",
        is_toxic,
        *(f"{category}_probability" for category in reversed(CATEGORIES)),
    )


def train_toxicity_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Train the classifier chain on the ``documents`` and ``labels`` tables in ``data_dir``."""
    return train_chain(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "labels"),
        CATEGORIES,
    )
