"""Test the classifier chain's accuracy on held-out data. The offensive words in the synthetic corpus are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from feedmirror.llm import jobs, toxicity
from feedmirror.llm.documents import read_corpus_table
from feedmirror.llm.logistic import fit_logistic, log_odds, log_odds_deviation, sigmoid
from feedmirror.llm.toxicity import (
    TrainingConfig,
    score_toxicity,
    train_chain,
    drop_toxic_documents,
)
from tests.llm.corpus import words
from tests.support.compare import assert_rows

CATEGORIES = ("insult", "threat", "severe")


@pytest.fixture(scope="module")
def labelled(spark):
    """Build a labelled corpus where severe means insult AND threat, which a linear bag-of-words model cannot learn."""
    rng, rows = random.Random(12), []
    insults = words(rng, 12, ["grx", "zwy", "qoq"])
    threats = words(rng, 12, ["yrk", "wux", "xiz"])
    for doc_id in range(2400):
        is_insult = rng.random() < 0.4
        is_threat = rng.random() < 0.4
        tokens = words(rng, 40) + rng.sample(insults, is_insult * rng.choice([1, 1, 6]))
        tokens += rng.sample(threats, is_threat * rng.choice([1, 1, 6]))
        rng.shuffle(tokens)
        rows.append(
            (
                doc_id,
                " ".join(tokens),
                is_insult,
                is_threat,
                is_insult and is_threat,
                rng.random() < 0.5,
            )
        )
    label_fields = ", ".join(f"{name} boolean" for name in (*CATEGORIES, "coin"))
    return spark.createDataFrame(rows, f"doc_id bigint, text string, {label_fields}")


def _count_misclassifications(labelled, categories: tuple[str, ...]) -> list[int]:
    chain = train_chain(labelled, labelled.filter("doc_id < 1600"), categories)
    rows = score_toxicity(labelled.filter("doc_id >= 1600"), chain).collect()
    return [
        sum((row[f"{name}_probability"] > 0.5) != row[name] for row in rows)
        for name in categories
    ]


def test_chain_outperforms_single_classifier(labelled):
    assert max(_count_misclassifications(labelled, CATEGORIES)) <= 4
    assert _count_misclassifications(labelled, ("severe",))[0] > 20


def test_downstream_models_train_on_out_of_fold_predictions(labelled, monkeypatch):
    fit_calls = []

    def fit_spy(rows_by_feature, inputs, labels, *penalties):
        fit_calls.append((inputs.copy(), labels))
        return fit_logistic(rows_by_feature, inputs, labels, *penalties)

    monkeypatch.setattr(toxicity, "fit_logistic", fit_spy)
    monkeypatch.setattr(toxicity, "_LEAST_EVIDENCE", 0.0)
    train_chain(
        labelled, labelled, ["coin", "insult"], TrainingConfig(max_rows=900, l1=0.1)
    )
    (_, random_labels), *fold_calls, (downstream_inputs, _) = fit_calls
    assert 850 < len(random_labels) <= 900
    assert (sum(np.isnan(labels) for _, labels in fold_calls) == 1).all()
    # Target leakage, even through feature selection alone, would make predictions correlate with the random labels.
    assert abs(np.corrcoef(downstream_inputs[:, 0], random_labels)[0, 1]) < 0.12


def test_distinguishes_frequent_from_occasional_toxic_terms(spark):
    rng, rows = random.Random(4), []
    for doc_id in range(600):
        is_rant = doc_id % 3 == 0
        tokens = words(rng, rng.randint(300, 500)) + ["grxzwy"] * (
            rng.randint(6, 12) if is_rant else rng.randint(1, 2)
        )
        rng.shuffle(tokens)
        rows.append((doc_id, " ".join(tokens), is_rant))
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, rant boolean")
    chain = train_chain(documents, documents.filter("doc_id < 400"), ["rant"])
    held_out = documents.filter("doc_id >= 400")
    assert_rows(
        drop_toxic_documents(held_out, chain, ["rant"]),
        held_out.filter("NOT rant").collect(),
    )


@pytest.mark.parametrize("l2", [0.0, 3.0])
def test_fit_logistic_satisfies_optimality_conditions(l2):
    rng = np.random.default_rng(0)
    features = rng.random((600, 10)) < 0.2
    inputs = rng.random((600, 1))
    labels = (
        rng.random(600)
        < sigmoid(3 * features[:, 0] - 2 * features[:, 1] + 2 * inputs[:, 0] - 1)
    ).astype(float)
    model = fit_logistic(
        [np.flatnonzero(column) for column in features.T], inputs, labels, l1=2.0, l2=l2
    )
    design_matrix = np.hstack([features, inputs])
    weights = np.concatenate([model.feature_weights, model.input_weights])
    scales = np.array(
        [
            *(
                log_odds_deviation(labels[column], log_odds(labels))
                for column in features.T
            ),
            1,
        ]
    )
    gradient = (
        design_matrix.T @ (sigmoid(model.intercept + design_matrix @ weights) - labels)
        + l2 * weights / scales**2
    )
    penalties = 2.0 / scales
    assert np.allclose(
        (gradient + penalties * np.sign(weights))[weights != 0], 0, atol=0.1
    )
    assert (weights == 0).any() and (abs(gradient) <= penalties)[weights == 0].all()


def test_held_out_precision_and_recall_on_corpus_labels(spark, corpus):
    folder = str(corpus.folder.parent / "sf0.1")
    documents, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    chain = train_chain(documents, labels.filter("doc_id % 4 > 0"), jobs.CATEGORIES)
    rows = score_toxicity(
        documents.join(labels.filter("doc_id % 4 = 0"), "doc_id"),
        chain,
        keep_text=False,
    ).collect()
    flagged_ids = {
        row.doc_id for row in rows if row.toxic_probability > jobs.TOXICITY_THRESHOLD
    }
    toxic_ids = {row.doc_id for row in rows if row.toxic}
    assert len(flagged_ids & toxic_ids) >= 0.99 * len(flagged_ids)
    assert len(flagged_ids & toxic_ids) >= 0.9 * len(toxic_ids)


def test_classifies_every_corpus_document(spark, corpus):
    rows = jobs.toxicity_scores(spark, corpus.path).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        corpus.by_id("documents", "doc_id")
    )
    assert 0.05 < sum(row.toxic for row in rows) / len(rows) < 0.2


def test_handles_edge_case_rows_and_empty_input(spark, odd, empty):
    rows = [(1, 0), (2, None), (4, 0), (4, 1), (None, 1), (7, 0), (2**62, 0), (99, 1)]
    labels = spark.createDataFrame(rows, "doc_id bigint, toxic int").selectExpr(
        "*", "0 AS text", "0 AS labels"
    )
    for chain in (
        train_chain(odd, labels, ["toxic"]),
        train_chain(empty, labels, ["toxic"]),
    ):
        scores = [row.toxic_probability for row in score_toxicity(odd, chain).collect()]
        assert len(scores) == 11 and all(0 < score < 0.5 for score in scores)
        assert_rows(drop_toxic_documents(odd, chain, ["toxic"]), odd.collect())
        assert drop_toxic_documents(odd, chain, ["toxic"], threshold=0.0).count() == 0
        assert score_toxicity(empty, chain).count() == 0
