"""Tests for language identification: agreement with an unhashed naive Bayes reference, and held-out accuracy."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import pytest

from feedmirror.llm import jobs
from feedmirror.llm.language import (
    HashedNgrams,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import generate_text, table
from tests.support.compare import assert_rows, assert_schema


def _ngrams(text: str) -> list[str]:
    padded_words = [f" {word} " for word in text.lower().split()]
    return [
        word[i : i + n]
        for word in padded_words
        for n in (1, 2, 3, 4)
        for i in range(len(word) - n + 1)
    ]


def test_posteriors_match_unhashed_naive_bayes(spark):
    rng = random.Random(10)
    syllables = {
        "aa": ["ka", "lé", "mi"],
        "bb": ["ka", "lé", "юн"],
        "cc": ["ka", "mi", "中"],
    }
    rows = [
        (lang, generate_text(rng, 6, vocab))
        for lang, vocab in syllables.items()
        for _ in range(rng.randint(3, 9))
    ]
    counts = {
        lang: Counter(g for label, text in rows if label == lang for g in _ngrams(text))
        for lang in syllables
    }
    seen = set().union(*counts.values())
    doc_counts = Counter(lang for lang, _ in rows)

    def joint_score(lang: str, text: str) -> float:
        total = counts[lang].total() + 0.1 * len(seen)
        return doc_counts[lang] * math.prod(
            (counts[lang][g] + 0.1) / total for g in _ngrams(text) if g in seen
        )

    model = train_language_model(
        spark.createDataFrame(rows, "lang string, text string"), HashedNgrams(bits=21)
    )
    for row in identify_languages(
        table(spark, ["ka", "KALÉ", "mi ka", "юн", "中ka", "zzz"]), model
    ).collect():
        joint_scores = {lang: joint_score(lang, row.text) for lang in syllables}
        assert row.lang_pred == max(joint_scores, key=joint_scores.get)
        assert row.score == pytest.approx(
            max(joint_scores.values()) / sum(joint_scores.values()), abs=1e-4
        )


def test_held_out_accuracy(spark, corpus):
    result = jobs.languages(spark, corpus.path)
    documents = corpus.by_id("documents", "doc_id")
    assert_schema(
        result, "doc_id bigint, held_out boolean, lang_pred string, score double"
    )
    rows = result.collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        id_: zlib.crc32(b"%d" % id_) % 4 == 2 for id_ in documents
    }
    held_out = [(row, documents[row.doc_id]) for row in rows if row.held_out]
    is_correct = [
        row.lang_pred == truth["lang"]
        for row, truth in held_out
        if truth["lang"] and truth["text"]
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
    assert all(0 <= row.score <= 1 for row in rows)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (i, *(("xyz", "leak") if zlib.crc32(b"%d" % i) % 4 == 2 else ("abc", "en")))
        for i in range(40)
    ]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(
        jobs.languages(spark, str(tmp_path)).select("lang_pred").distinct(), [("en",)]
    )


def test_ties_and_texts_without_letters(spark):
    model = train_language_model(
        spark.createDataFrame(
            [("b", "same"), ("a", "same")], "lang string, text string"
        )
    )
    result = identify_languages(table(spark, ["same", "12 ?! 😀", None]), model).select(
        "lang_pred", "score"
    )
    assert_rows(result, [("a", 0.5), ("und", 0.0), ("und", 0.0)])


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 256 languages"):
        train_language_model(spark.range(300).selectExpr("string(id) lang", "'a' text"))


def test_handles_edge_case_rows_and_empty_input(odd, empty):
    rows = identify_languages(odd, train_language_model(odd)).collect()
    assert Counter(row.doc_id for row in rows if row.lang_pred == "und") == Counter(
        [1, 2, 3, None]
    )
    assert len(rows) == 11 and {row.lang_pred for row in rows} == {"en", "de", "und"}
    assert all(row["a.b"] == "a.b" and 0 <= row.score <= 1 for row in rows)
    untrained = train_language_model(empty)
    assert_rows(
        identify_languages(odd, untrained).select("lang_pred", "score").distinct(),
        [("und", 0.0)],
    )
    assert identify_languages(empty, untrained).count() == 0


def test_invalid_utf8_is_scored_and_preserved(spark, odd):
    # Synthetic input: the byte 0xFF never occurs in valid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(X'6261FF6365') AS text")
    result = identify_languages(invalid_utf8_df, train_language_model(odd))
    assert_rows(
        result.selectExpr("hex(text)", "lang_pred != 'und'"), [("6261FF6365", True)]
    )
