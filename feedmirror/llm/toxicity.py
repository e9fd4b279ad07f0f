"""Multi-label toxicity classification with a classifier chain (Read, Pfahringer, Holmes and Frank, 2011).

Each category has a linear model. Its features are the words and prefixes in a text, whether each matches
multiple distinct words, whether each has a high term frequency, and the probabilities of the preceding
categories. Training uses out-of-fold predictions for those probabilities, so that later models learn how
reliable earlier ones are on unseen text.

Sampling, feature counting and feature selection run in Spark. Only the selected features of the bounded
sample are collected to the driver for fitting.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmirror.functions.columns import named, all_not_null
from feedmirror.llm.batches import map_texts
from feedmirror.llm.documents import normalise_text
from feedmirror.llm.logistic import LogisticModel, fit_logistic
from feedmirror.llm.order_minhash import (
    hash_labelled_kmers,
    sketches,
    hash_word_sequences,
)
from feedmirror.llm.runs import RaggedArray
from feedmirror.llm.words import TokenizedTexts
from feedmirror.storage import stage, stage_unordered

# Prefixes let a model recognise unseen inflections and compounds.
_PREFIX_LENGTHS = (3, 4, 5, 6, 7)
# Feature name suffixes, in order: the stem is present, matches multiple distinct words, or is dense.
_FEATURE_SUFFIXES = ("", "+", "%")
# A repeated stem is dense if it accounts for at least this fraction of a text's words. This distinguishes
# sustained use from an incidental match in a long text.
_DENSITY_THRESHOLD = 0.01
# Critical value of the G statistic at p = 0.001.
_LEAST_EVIDENCE = 10.83


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a classifier chain.

    At most ``max_rows`` labelled documents are sampled by a hash of their id. Each model selects at most
    ``max_features`` features, using only its own training rows. ``l1`` and ``l2`` are the regularisation strengths.
    """

    max_rows: int = 20_000
    max_features: int = 500
    folds: int = 3
    l1: float = 0.3
    l2: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.folds < 2 or min(self.max_rows, self.max_features) < 1:
            raise ValueError(
                "training needs two folds or more, and positive max_rows and max_features"
            )


@dataclass(frozen=True)
class ClassifierChain:
    """An ordered chain of models, one per category, with features built from a shared list of ``stems``."""

    categories: tuple[str, ...]
    stems: tuple[str, ...]
    models: tuple[LogisticModel, ...]

    def probabilities(self, texts: pa.StringArray) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per category."""
        features = _featurise_texts(self.stems, texts)
        predictions = np.empty((len(texts), len(self.models)))
        for index, model in enumerate(self.models):
            predictions[:, index] = model.probabilities(
                features, predictions[:, :index]
            )
        return predictions


def train_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Train a chain in the order of ``categories``. ``labels`` has ``doc_id`` and a 0/1 column per category.

    Label rows with a null or no matching document are ignored. Conflicting labels for an id resolve to 1.
    Duplicates with the same labels count once, as do most near-duplicates. A category with no usable labels,
    or no positive ones, gets a probability below 0.5 for every text.
    """
    if not categories:
        raise ValueError("name at least one category")
    sample = _sample_training_rows(documents, labels, categories, config)
    features_by_model = _select_features(sample, len(categories), config)
    stems = tuple(
        dict.fromkeys(
            name.rstrip("".join(_FEATURE_SUFFIXES))
            for names in features_by_model.values()
            for name in names
        )
    )
    feature_names = [stem + suffix for stem in stems for suffix in _FEATURE_SUFFIXES]
    features, folds, targets = _collect_training_data(sample, stems, len(categories))
    feature_order = np.argsort(features.values, kind="stable")
    inverted_index = RaggedArray(
        features.owners[feature_order],
        np.searchsorted(features.values[feature_order], range(len(feature_names) + 1)),
    )
    out_of_fold, models = np.zeros_like(targets), []

    def fit_model(category: int, held_out_fold: int) -> LogisticModel:
        selected = set(features_by_model.get((category, held_out_fold), ()))
        rows_by_feature = [
            rows if feature in selected else rows[:0]
            for feature, rows in zip(feature_names, inverted_index, strict=True)
        ]
        masked_targets = np.where(folds == held_out_fold, np.nan, targets[:, category])
        return fit_logistic(
            rows_by_feature,
            out_of_fold[:, :category],
            masked_targets,
            config.l1,
            config.l2,
        )

    for category in range(len(categories)):
        models.append(fit_model(category, held_out_fold=config.folds))
        for fold in range(config.folds if category < len(categories) - 1 else 0):
            predictions = fit_model(category, fold).probabilities(
                features, out_of_fold[:, :category]
            )
            out_of_fold[folds == fold, category] = predictions[folds == fold]
    return ClassifierChain(tuple(categories), stems, tuple(models))


def score_toxicity(
    documents: DataFrame, chain: ClassifierChain, keep_text: bool = True
) -> DataFrame:
    """Add a ``<category>_probability`` column per category, scoring the full text without a shuffle.

    Null or empty texts are scored as having no features. Every row is scored regardless of its other columns,
    and existing columns with the same names are replaced. Empty input returns no rows.
    """
    score_schema = ", ".join(
        f"`{category}_probability` double" for category in chain.categories
    )
    return map_texts(
        documents,
        lambda texts: list(chain.probabilities(texts).T),
        score_schema,
        keep_text=keep_text,
    )


def drop_toxic_documents(
    documents: DataFrame,
    chain: ClassifierChain,
    blocked_categories: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Drop rows that score above ``threshold`` in any of ``blocked_categories``. Columns are unchanged."""
    category_indices = [
        chain.categories.index(category) for category in blocked_categories
    ]

    def is_within_threshold(texts: pa.StringArray) -> list[np.ndarray]:
        return [
            (chain.probabilities(texts)[:, category_indices] <= threshold).all(axis=1)
        ]

    # Make the temporary column name longer than every existing one to avoid a collision.
    filter_col = "passes".ljust(max(map(len, documents.columns)) + 1, "_")
    return (
        map_texts(
            documents, is_within_threshold, f"{filter_col} boolean", keep_text=True
        )
        .filter(filter_col)
        .drop(filter_col)
    )


def _extract_stems(words: TokenizedTexts) -> pa.StringArray:
    """Return the vocabulary words with a trailing space, then their prefixes by length (null if too short)."""
    whole_words = pc.binary_join_element_wise(words.vocabulary, "", " ")
    lengths = pc.utf8_length(words.vocabulary)
    prefixes = (
        pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_slice_codeunits(whole_words, 0, length),
            None,
        )
        for length in _PREFIX_LENGTHS
    )
    return pa.concat_arrays([whole_words, *prefixes])


def _build_features(words: TokenizedTexts, stem_ids: pa.Array) -> RaggedArray:
    """Return each text's feature ids, numbered by stem then suffix. ``stem_ids`` aligns with ``_extract_stems``."""
    stems_by_word = (
        stem_ids.fill_null(-1)
        .to_numpy()
        .reshape(1 + len(_PREFIX_LENGTHS), len(words.vocabulary))
        .T
    )
    has_known_stem = (stems_by_word >= 0).any(axis=1)[words.texts.values]
    # Pack the text index into the high 32 bits, above the word or feature id, so one sort groups by both.
    word_keys, counts = np.unique(
        (words.texts.owners[has_known_stem] << 32) + words.texts.values[has_known_stem],
        return_counts=True,
    )
    word_stems = stems_by_word[word_keys & 0xFFFFFFFF]
    stem_keys = (
        (word_keys >> 32 << 32)[:, None] + len(_FEATURE_SUFFIXES) * word_stems
    )[word_stems >= 0]
    feature_keys, inverse, distinct_counts = np.unique(
        stem_keys, return_inverse=True, return_counts=True
    )
    counts = np.bincount(inverse, np.repeat(counts, (word_stems >= 0).sum(axis=1)))
    is_dense = (counts > 1) & (
        counts >= _DENSITY_THRESHOLD * words.texts.lengths[feature_keys >> 32]
    )
    feature_keys = np.sort(
        np.concatenate(
            [
                feature_keys,
                feature_keys[distinct_counts > 1] + 1,
                feature_keys[is_dense] + 2,
            ]
        )
    )
    return RaggedArray(
        (feature_keys & 0xFFFFFFFF).astype(np.int32),
        np.searchsorted(feature_keys >> 32, range(len(words.texts) + 1)),
    )


def _featurise_texts(stems: tuple[str, ...], texts: pa.StringArray) -> RaggedArray:
    words = TokenizedTexts.of_letters(texts)
    return _build_features(
        words, pc.index_in(_extract_stems(words), pa.array(stems, pa.string()))
    )


def _sample_training_rows(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig,
) -> DataFrame:
    """Sample training rows with ``text``, a ``labels`` array and a ``fold`` that near-duplicates tend to share."""

    def compute_minhash(texts: pa.StringArray) -> list[np.ndarray]:
        return [
            sketches(
                hash_labelled_kmers(hash_word_sequences(texts), 3), count=1, picks=2
            ).values.view(np.int64)
        ]

    label_array = F.array(
        *(
            F.max((named(category).cast("int") != 0).cast("int"))
            for category in categories
        )
    )
    labelled = (
        labels.filter(all_not_null(["doc_id", *categories]))
        .groupBy("doc_id")
        .agg(label_array.alias("labels"))
    )
    labelled = labelled.join(documents.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = stage(
        labelled.orderBy(F.xxhash64(F.lit(config.seed), "doc_id"), "doc_id").limit(
            config.max_rows
        )
    )
    rows = documents.select("doc_id", normalise_text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    rows = rows.groupBy("doc_id", "labels").agg(F.min("text").alias("text"))
    rows = map_texts(rows, compute_minhash, "family bigint", keep_text=True)
    deduplicated = rows.groupBy("family", "labels").agg(F.min("text").alias("text"))
    return stage_unordered(
        deduplicated.select(
            "text", "labels", F.pmod("family", F.lit(config.folds)).alias("fold")
        )
    )


def _select_features(
    sample: DataFrame, num_categories: int, config: TrainingConfig
) -> dict[tuple[int, int], list[str]]:
    """Select the top features per (category, held-out fold), by descending G statistic on the other folds."""

    def extract_feature_names(texts: pa.StringArray) -> list[pa.Array]:
        words = TokenizedTexts.of_letters(texts)
        encoded = _extract_stems(words).dictionary_encode()
        feature_ids = _build_features(words, encoded.indices)
        stem_ids, suffix_ids = np.divmod(feature_ids.values, len(_FEATURE_SUFFIXES))
        names = pc.binary_join_element_wise(
            encoded.dictionary.take(stem_ids),
            pa.array(_FEATURE_SUFFIXES).take(suffix_ids),
            "",
        )
        return [pa.ListArray.from_arrays(feature_ids.bounds, names)]

    # Fold number config.folds is empty, so holding it out trains the final model on all rows.
    model_keys = [
        *product(range(num_categories - 1), range(config.folds)),
        *product(range(num_categories), [config.folds]),
    ]
    count_exprs = [
        F.count_if(F.col("fold") != fold).alias(f"rows_{fold}")
        for fold in range(config.folds + 1)
    ]
    for category, fold in model_keys:
        is_positive = (F.col("fold") != fold) & (F.col("labels")[category] == 1)
        count_exprs.append(
            F.count_if(is_positive).alias(f"positives_{category}_{fold}")
        )
    totals = sample.agg(*count_exprs).first()

    def score_feature(category: int, fold: int) -> Column:
        rows_col = f"rows_{fold}"
        positives_col = f"positives_{category}_{fold}"
        return _g_statistic(
            F.col(positives_col),
            F.col(rows_col),
            totals[positives_col],
            totals[rows_col],
        )

    features = map_texts(
        sample, extract_feature_names, "features array<string>"
    ).withColumn("feature", F.explode("features"))
    feature_counts = (
        features.groupBy("feature")
        .agg(*count_exprs)
        .filter(F.col(f"rows_{config.folds}") > 1)
    )
    scores = feature_counts.select(
        "feature", F.posexplode(F.array(*(score_feature(*key) for key in model_keys)))
    )
    scores = stage_unordered(
        scores.toDF("feature", "model", "evidence").filter(
            F.col("evidence") >= _LEAST_EVIDENCE
        )
    )

    def get_top_features(model_index: int) -> list[str]:
        ranked = scores.filter(F.col("model") == model_index).orderBy(
            F.desc("evidence"), F.length("feature"), "feature"
        )
        return [row.feature for row in ranked.take(config.max_features)]

    return {key: get_top_features(index) for index, key in enumerate(model_keys)}


def _g_statistic(
    positives: Column, rows: Column, total_positives: int, total_rows: int
) -> Column:
    """Return twice the log-likelihood gain from fitting separate positive rates with and without a feature."""

    def x_log_x(count: Column) -> Column:
        return count * F.log(F.greatest(count, F.lit(1)))

    def log_likelihood(successes: Column, trials: Column) -> Column:
        return x_log_x(successes) + x_log_x(trials - successes) - x_log_x(trials)

    split_log_likelihood = log_likelihood(positives, rows) + log_likelihood(
        total_positives - positives, total_rows - rows
    )
    return 2 * (
        split_log_likelihood - log_likelihood(F.lit(total_positives), F.lit(total_rows))
    )


def _collect_training_data(
    sample: DataFrame, stems: tuple[str, ...], num_categories: int
) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    """Collect each sampled row's features (limited to ``stems``), fold and labels in a deterministic order."""
    rows = sample.withColumn("order", F.xxhash64("text", "labels"))
    rows = map_texts(
        rows,
        lambda texts: [_featurise_texts(stems, texts).to_binary()],
        "features binary",
    )
    rows = rows.toArrow().sort_by("order")
    targets = (
        pc.list_flatten(rows["labels"])
        .to_numpy()
        .reshape(-1, num_categories)
        .astype(float)
    )
    return (
        RaggedArray.from_binary(rows["features"].combine_chunks(), "<i4"),
        rows["fold"].to_numpy(),
        targets,
    )
