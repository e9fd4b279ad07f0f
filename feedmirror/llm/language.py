"""Language identification using multinomial naive Bayes over hashed character n-grams.

N-grams are extracted from each lowercased word, padded with a space on both sides. A batch of texts is
represented as two sparse count matrices: document-by-word and word-by-n-gram. Training and scoring both use
this factorisation, so each word's n-grams are processed once per batch regardless of its frequency.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmirror.llm.batches import map_texts, slice_batches
from feedmirror.llm.documents import normalise_text
from feedmirror.llm.runs import RaggedArray, lengths_to_bounds
from feedmirror.llm.words import TokenizedTexts

UNDETERMINED = "und"

# Cap the model size because it is collected to the driver and broadcast. This many cells take 256 MB.
_MAX_MODEL_CELLS = 1 << 26


@dataclass(frozen=True)
class HashedNgrams:
    """Character n-grams of the given ``lengths``, hashed into ``2 ** bits`` buckets."""

    lengths: tuple[int, ...] = (1, 2, 3, 4)
    bits: int = 18

    def of(self, tokens: TokenizedTexts) -> list[RaggedArray]:
        """Return the bucket indices of each distinct word, as one array per n-gram length."""
        padded = "".join(f" {word} " for word in tokens.distinct())
        bounds = lengths_to_bounds(pc.utf8_length(tokens.vocabulary).to_numpy() + 2)
        code_points = RaggedArray(
            np.frombuffer(padded.encode("utf-32-le"), "<u4"), bounds
        )
        hashed = map(code_points.window_hashes, self.lengths)
        return [
            RaggedArray(
                (ngrams.values >> (64 - self.bits)).view(np.int64), ngrams.bounds
            )
            for ngrams in hashed
        ]


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior and a row of bucket log probabilities for each language."""

    ngrams: HashedNgrams
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """Return the most probable language of each text and its posterior probability."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        tokens = TokenizedTexts.of_letters(texts)
        buckets = self.ngrams.of(tokens)
        log_joint = np.empty((len(texts), len(self.languages)))
        for lang_index, log_probs in enumerate(self.log_probabilities):
            word_scores = sum(
                RaggedArray(log_probs[ngrams.values], ngrams.bounds).sums()
                for ngrams in buckets
            )
            log_joint[:, lang_index] = (
                self.log_priors[lang_index] + tokens.replaced_by(word_scores).sums()
            )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = tokens.texts.lengths > 0
        predictions = np.where(
            has_letter, log_joint.argmax(axis=1), len(self.languages)
        )
        return (
            pa.array([*self.languages, UNDETERMINED]).take(predictions),
            posterior * has_letter,
        )


def train_language_model(
    documents: DataFrame, ngrams: HashedNgrams = HashedNgrams(), smoothing: float = 0.1
) -> LanguageModel:
    """Train a model on n-gram counts of the full ``text``, grouped by ``lang`` and pre-aggregated in each task.

    Rows with a null ``lang`` are skipped, duplicate rows are counted each time, and other columns are ignored.
    If there are no labelled rows, the model has no languages.
    """
    labelled_df = documents.filter(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), normalise_text()
    )
    max_languages = _MAX_MODEL_CELLS >> ngrams.bits
    doc_counts = dict(
        sorted(labelled_df.groupBy("lang").count().limit(max_languages + 1).collect())
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"there are more than {max_languages} languages; hash into fewer bits"
        )

    languages = tuple(doc_counts)
    counts = np.zeros((len(doc_counts), 1 << ngrams.bits), np.float32)
    partial_counts = labelled_df.mapInArrow(
        partial(_count_ngrams, ngrams, languages), "cell bigint, count double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()

    # Ignore n-grams unseen in training: they carry no signal, and smoothing would favour the language with least data.
    seen = counts.any(axis=0)
    likelihoods = (counts + smoothing) / (
        counts.sum(axis=1, keepdims=True) + smoothing * max(seen.sum(), 1)
    )
    priors = np.array(list(doc_counts.values()), float) / max(
        sum(doc_counts.values()), 1
    )
    return LanguageModel(
        ngrams,
        languages,
        np.log(priors),
        (np.log(likelihoods) * seen).astype(np.float32),
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, keep_text: bool = True
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score`` from the full text, without a shuffle.

    Null texts and texts without letters get ``und`` and 0, as do all texts if the model has no languages.
    Ties go to the language that sorts first. Every row is scored regardless of its other columns, and existing
    ``lang_pred`` and ``score`` columns are overwritten. Empty input returns no rows.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast(model.log_probabilities)
    build_model = partial(
        LanguageModel, model.ngrams, model.languages, model.log_priors
    )
    schema = "lang_pred string, score double"
    return map_texts(
        documents,
        lambda texts: build_model(broadcast.value).predict(texts),
        schema,
        keep_text=keep_text,
    )


def _count_ngrams(
    ngrams: HashedNgrams, languages: tuple[str, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(partial(np.zeros, 1 << ngrams.bits))
    by_language = (
        batch.filter(pc.equal(batch["lang"], lang))
        for batch in batches
        for lang in batch["lang"].unique()
    )
    for chunk in slice_batches(by_language, "text"):
        tokens = TokenizedTexts.of_letters(chunk["text"])
        lang_counts = counts[languages.index(chunk["lang"][0].as_py())]
        word_counts = np.bincount(tokens.texts.values, minlength=len(tokens.vocabulary))
        for buckets in ngrams.of(tokens):
            lang_counts += np.bincount(
                buckets.values,
                np.repeat(word_counts, buckets.lengths),
                len(lang_counts),
            )
    for lang_index, lang_counts in counts.items():
        nonzero = np.flatnonzero(lang_counts)
        yield pa.record_batch(
            {
                "cell": (lang_index << ngrams.bits) + nonzero,
                "count": lang_counts[nonzero],
            }
        )
