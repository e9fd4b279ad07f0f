"""Test sanitisation against a pure-Python reference. All names, addresses and numbers here are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import regex

from feedmirror.llm import jobs
from feedmirror.llm.identifiers import build_phrase_detector
from feedmirror.llm.sanitising import SanitisationPolicy, sanitise
from tests.llm.corpus import make_edge_case_rows, table
from tests.support.compare import assert_rows, assert_schema

WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+")


def _extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
}


def _find_pii_mentions(text: str) -> list[tuple]:
    return [
        (
            kind,
            *match.span(),
            (
                kind,
                (
                    str(_extract_digits(match[0]))
                    if kind in ("card", "phone")
                    else match[0].lower()
                ),
            ),
        )
        for kind, (pattern, is_valid) in KINDS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def _expected_rows(texts: dict[int, str]) -> list[tuple]:
    mentions = {doc_id: _find_pii_mentions(text) for doc_id, text in texts.items()}
    context_words, cooccurrences = {}, {}
    for doc_id, text in texts.items():
        for _, start, end, _ in mentions[doc_id]:
            text = text[:start] + " " * (end - start) + text[end:]
        context_words[doc_id] = [
            (match[0].lower(), *match.span()) for match in WORD.finditer(text)
        ]
        cooccurrences[doc_id] = {
            (mention[3], term)
            for mention in mentions[doc_id]
            for term, _, _ in context_words[doc_id]
        }
    term_counts = Counter(
        term
        for text in texts.values()
        for term in {word.lower() for word in WORD.findall(text)}
    )
    entity_counts = Counter(
        entity
        for doc_mentions in mentions.values()
        for entity in {mention[3] for mention in doc_mentions}
    )
    pair_counts = Counter(
        pair for doc_pairs in cooccurrences.values() for pair in doc_pairs
    )

    def is_disclosure_risk(entity: tuple, term: str) -> bool:
        prior = entity_counts[entity] / (len(texts) + 1)
        pmi = math.log(pair_counts[entity, term] / (term_counts[term] + 1) / prior)
        return min(
            pair_counts[entity, term], term_counts[term]
        ) >= 2 and pmi > 0.85 * -math.log(prior)

    rows = []
    for doc_id, doc_mentions in mentions.items():
        risky_terms = {
            term
            for entity, term in cooccurrences[doc_id]
            if is_disclosure_risk(entity, term)
        }
        pii_spans = [f"{kind}:{start}:{end}" for kind, start, end, _ in doc_mentions]
        term_spans = [
            f"term:{start}:{end}"
            for term, start, end in context_words[doc_id]
            if term in risky_terms
        ]
        counts = [sum(mention[0] == kind for mention in doc_mentions) for kind in KINDS]
        digest = hashlib.sha256(",".join(pii_spans).encode()).hexdigest()
        rows.append(
            (doc_id, *counts, digest, ",".join(pii_spans + term_spans), len(term_spans))
        )
    return rows


def test_personal_data_matches_reference_on_corpus(spark, corpus):
    result = jobs.personal_data(spark, corpus.path)
    count_fields = "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint"
    assert_schema(
        result,
        f"doc_id bigint, {count_fields}, base_sha256 string, spans string, n_term bigint",
    )
    expected = _expected_rows(
        {row["doc_id"]: row["text"] or "" for row in corpus.rows("documents")}
    )
    assert any(row[-1] for row in expected)
    assert_rows(result, expected)


def test_personal_data_matches_reference_on_fuzzed_identifiers(spark, tmp_path):
    rng = random.Random(8)
    fragments = [*"@.+- ()é😀\n\ufeff", "a@b.co", "x_y", "1.2.3.4", "256", "0001", "7"]
    fragments += ["4111 1111-1111 1111", "+4222222222222"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(3000)]
    table(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows(
        jobs.personal_data(spark, str(tmp_path)), _expected_rows(dict(enumerate(texts)))
    )


def test_risky_terms_are_generalised_or_removed(spark):
    texts = [
        "Write to Marwick Zyx at mz@example.com today. 😀 Marwick waits.",
        "MZ@example.com is where Marwick Zyx waits today",
        "Write once to Quill at +4222222222222.",
        *["Write to the market at noon today, where it is and waits once."] * 400,
    ]
    result = sanitise(table(spark, texts)).orderBy("doc_id").collect()
    assert [row.sanitised_text for row in result[:3]] == [
        "Write to mar* [REMOVED] at [EMAIL] today. 😀 mar* waits.",
        "[EMAIL] is where mar* [REMOVED] waits today",
        "Write once to Quill at [PHONE].",
    ]
    assert all(row.sanitised_text == row.text and not row.spans for row in result[3:])


def test_risky_terms_are_redacted_at_any_distance_from_pii(spark):
    filler = "and so on " * 300
    templates = [
        "{a} {x}",
        "{x} {a}",
        "{a} {filler}{x}",
        "{b} {filler}{y}",
        "{y} {filler}{b}",
    ]
    texts = [
        template.format(
            a="a@example.com", x="Zyx", b="b@example.com", y="Qob", filler=filler
        )
        for template in templates
    ]
    result = (
        sanitise(table(spark, [*texts, *["and so on"] * 2000]))
        .filter("doc_id < 5")
        .orderBy("doc_id")
        .collect()
    )
    assert [[span.kind for span in row.spans].count("term") for row in result] == [
        1
    ] * 5
    assert [row.sanitised_text for row in result] == [
        template.format(
            a="[EMAIL]", x="[REMOVED]", b="[EMAIL]", y="[REMOVED]", filler=filler
        )
        for template in templates
    ]


def test_redacts_all_names_in_duplicated_contact_list(spark):
    contact_list = " ".join(
        [
            *(f"u{i}@example.com" for i in range(5_000)),
            *(f"name{i}" for i in range(5_000)),
        ]
    )
    result = sanitise(
        table(spark, [contact_list, contact_list, *["and so on"] * 200])
    ).filter("size(spans) > 0")
    assert_rows(result.selectExpr("doc_id", "size(spans)"), [(0, 10_000), (1, 10_000)])


def test_removes_term_when_generalisation_is_equally_risky(spark):
    texts = [
        *["She takes zorbamol for Grey Fever."] * 20,
        *["She takes tea for grey days."] * 200,
    ]
    result = sanitise(
        table(spark, texts),
        SanitisationPolicy(
            detectors=[build_phrase_detector("illness", ["grey fever", "a.b"])]
        ),
    )
    changed = result.filter("sanitised_text != text").groupBy("sanitised_text").count()
    assert_rows(changed, [("She takes [REMOVED] for [ILLNESS].", 20)])


def test_handles_long_character_runs_and_many_mentions(spark):
    texts = [
        "a" * 500_000 + " @",
        "1" * 500_000 + ".2",
        "1 " * 100_000,
        "a@b" + ".c" * 50_000,
        "é 10.0.0.1 " * 5_000,
    ]
    result = sanitise(table(spark, texts)).selectExpr("doc_id", "size(spans)")
    assert_rows(result, [(0, 0), (1, 0), (2, 0), (3, 1), (4, 5_000)])


def test_handles_edge_case_rows_and_empty_input(odd, empty):
    result = sanitise(odd)
    assert result.columns == [
        *(name for name in odd.columns if name != "spans"),
        "spans",
        "sanitised_text",
    ]
    assert_rows(
        result.select("doc_id", "sanitised_text", "spans"),
        [(row[0], row[1] or "", []) for row in make_edge_case_rows()],
    )
    assert sanitise(empty).count() == 0


def test_redacts_pii_in_edge_case_rows(odd):
    result = sanitise(
        odd.withColumn("text", odd["source"].substr(0, 0)).replace(
            "", "to a@b.co", "text"
        )
    )
    expected = [
        (row[0], "to [EMAIL]" if row[3] else "", "row") for row in make_edge_case_rows()
    ]
    assert_rows(result.select("doc_id", "sanitised_text", "row"), expected)
