"""Information-theoretic sanitisation, after Sánchez and Batet (2016), in built-in functions only.

Removing an address is not enough if a rare name beside it says whose it was. A protected entity ``c``
carries ``IC(c) = -log p(c)`` bits, and a term ``t`` gives away ``PMI(c; t) = log p(c | t) / p(c)`` of them.
The ratio of the two is the term's *disclosure*. The probabilities are shares of all documents, and a term
occurs *with* an entity in every document that has both, however far apart they stand.

Mentions are always replaced. In a document that had one, so is every term that discloses too much of it:
by its generalisation, the first few letters, if that is safe by the same measure, and otherwise wholly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmirror.functions.columns import bind_once, with_column_evaluated_once
from feedmirror.llm.documents import (
    DOCUMENT,
    pack_columns,
    unpack_columns,
    normalise_text,
)
from feedmirror.llm.identifiers import IDENTIFIERS, WORD_CHARACTERS, Detector
from feedmirror.llm.spans import find_match_spans, replaced, prefix_scan
from feedmirror.storage import stage

TERM = "term"
REMOVED = "[REMOVED]"

_SPANS_TYPE = "array<struct<start:int,end:int,kind:string,replacement:string>>"
_WORD = f"[{WORD_CHARACTERS}]++"
_WORD_SEPARATOR = f"[^{WORD_CHARACTERS}]++"


@dataclass(frozen=True)
class SanitisationPolicy:
    """What to protect, and how strictly.

    ``detectors`` find the protected entities. A term is sanitised if it occurs with the same entity in
    ``min_documents`` documents or more, and its disclosure exceeds ``max_disclosure``.
    Its generalisation keeps ``stem_length`` code points.
    """

    detectors: Sequence[Detector] = IDENTIFIERS
    max_disclosure: float = 0.85
    min_documents: int = 2
    stem_length: int = 3


def sanitise(
    documents: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Add ``spans`` (``start``, ``end``, ``kind`` and ``replacement``, by start) and ``sanitised_text``.

    A span's kind is that of its detector, or ``term``. Mentions of different kinds may overlap; terms overlap
    nothing. Documents without a mention count in the statistics, but are neither changed nor shuffled.

    Texts are searched whole. A null or empty one gives no spans and an empty text. Every row is answered
    and counted, repeated ones and those with a null id too. Columns with the two names are replaced. An
    empty table gives no rows.
    """
    text = F.col("text")
    mentions = F.array_sort(
        F.concat(*(detector.mentions(text) for detector in policy.detectors))
    )
    searched = with_column_evaluated_once(
        documents.select(pack_columns(documents), normalise_text()),
        "mentions",
        mentions,
    )
    exposed = (
        searched.filter(F.size("mentions") > 0)
        .drop("text")
        .withColumn("row", F.monotonically_increasing_id())
    )
    exposed = stage(exposed).withColumn("text", normalise_text(f"{DOCUMENT}.text"))
    without_mentions = replaced(
        text, F.col("mentions"), lambda _, width: F.repeat(F.lit(" "), width)
    )

    all_documents = documents.count()
    suspects = stage(
        _find_candidate_pairs(
            exposed,
            without_mentions,
            _count_document_frequencies(documents, policy),
            all_documents,
            policy,
        )
    )
    revealing = stage(_find_high_risk_pairs(suspects, all_documents, policy))
    with_verdicts = exposed.join(
        stage(_build_term_replacements(suspects, revealing, policy)), "row", "left"
    )

    def tagged(mention: Column) -> Column:
        tag = F.concat(F.lit("["), F.upper(mention["kind"]), F.lit("]"))
        return F.struct(mention["start"], mention["end"], mention["kind"], tag)

    no_spans = F.array().cast(_SPANS_TYPE)
    term_spans = F.when(
        F.isnotnull("verdicts"), _find_term_spans(without_mentions, F.col("verdicts"))
    ).otherwise(no_spans)
    spans = F.concat(F.transform("mentions", tagged).cast(_SPANS_TYPE), term_spans)
    changed = with_column_evaluated_once(
        with_verdicts, "spans", F.array_sort(spans)
    ).select(
        DOCUMENT,
        "spans",
        replaced(text, F.col("spans"), lambda span, _: span["replacement"]).alias(
            "sanitised_text"
        ),
    )
    unchanged = searched.filter(F.size("mentions") == 0).select(
        DOCUMENT, no_spans, text
    )
    return unpack_columns(changed.union(unchanged), "spans", "sanitised_text")


def disclosure_risk(
    together: Column,
    term_documents: Column,
    entity_documents: Column,
    all_documents: int,
) -> Column:
    """``PMI(c; t) / IC(c)`` from counts of documents.

    One unseen document that has the term but not the entity is added, so that little evidence is never
    taken for certainty.
    """
    information = -F.log(entity_documents / (all_documents + 1))
    return 1 + F.log(together / (term_documents + 1)) / information


def _generalise_term(term: Column, policy: SanitisationPolicy) -> Column:
    """A longer term's first code points and a star, which no term contains. Null for a short term."""
    return F.when(
        F.length(term) > policy.stem_length,
        F.concat(F.left(term, F.lit(policy.stem_length)), F.lit("*")),
    )


def _terms_and_stems(words: Column, policy: SanitisationPolicy) -> Column:
    """The distinct lower-cased words and their generalisations."""

    def with_stems(terms: Column) -> Column:
        both = F.array_distinct(
            F.concat(
                terms, F.transform(terms, lambda term: _generalise_term(term, policy))
            )
        )
        return F.filter(both, lambda term: term != "")

    return bind_once(
        F.transform(F.array_distinct(words), lambda word: F.lower(word)), with_stems
    )


def _count_document_frequencies(
    documents: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Each ``term`` that enough documents have, with their number. Staged, so that a join can split a common key."""
    terms = F.explode(
        _terms_and_stems(F.split(normalise_text(), _WORD_SEPARATOR), policy)
    ).alias("term")
    counts = (
        documents.select(terms)
        .groupBy("term")
        .agg(F.count("*").alias("term_documents"))
    )
    return stage(counts.filter(F.col("term_documents") >= policy.min_documents))


def _find_frequent_entities(
    exposed: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Each ``row`` and ``entity`` that enough documents mention, with their number.

    Entities with the very same documents are given away by the same terms, so one stands for them all. That way
    copies of a directory do not cost its addresses times its words. A set of documents is known by 128 bits.
    """
    mentioned = exposed.select(
        "row", F.explode(F.array_distinct("mentions.entity")).alias("entity")
    )
    digest = F.array(*(F.bit_xor(F.xxhash64(F.lit(half), "row")) for half in range(2)))
    entities = (
        mentioned.groupBy("entity")
        .agg(F.count("*").alias("entity_documents"), digest.alias("digest"))
        .filter(F.col("entity_documents") >= policy.min_documents)
        .groupBy("entity_documents", "digest")
        .agg(F.min("entity").alias("entity"))
    )
    return stage(mentioned.join(stage(entities.drop("digest")), "entity"))


def _find_candidate_pairs(
    exposed: DataFrame,
    text: Column,
    terms: DataFrame,
    all_documents: int,
    policy: SanitisationPolicy,
) -> DataFrame:
    """Each ``row`` with every ``entity`` of it and every ``term`` of its ``text`` that could reveal that entity.

    A term occurs with an entity in all of the entity's documents at most. Only a term so common that even this
    would disclose too little is left out. That bound is loosest for the row's most common entity.
    """

    def could_reveal(entity_documents: Column) -> Column:
        most = disclosure_risk(
            entity_documents, F.col("term_documents"), entity_documents, all_documents
        )
        return most > policy.max_disclosure

    entities = _find_frequent_entities(exposed, policy)
    rows = exposed.join(
        entities.groupBy("row").agg(F.max("entity_documents").alias("most_documents")),
        "row",
    )
    term = F.explode(_terms_and_stems(F.split(text, _WORD_SEPARATOR), policy)).alias(
        "term"
    )
    counted = rows.select("row", "most_documents", term).join(terms, "term")
    rare = stage(
        counted.filter(could_reveal(F.col("most_documents"))).drop("most_documents")
    )
    return rare.join(entities, "row").filter(could_reveal(F.col("entity_documents")))


def _find_high_risk_pairs(
    suspects: DataFrame, all_documents: int, policy: SanitisationPolicy
) -> DataFrame:
    """The pairs of ``entity`` and ``term`` whose disclosure is too high."""
    pairs = suspects.groupBy(
        "entity", "term", "entity_documents", "term_documents"
    ).count()
    share = disclosure_risk(
        F.col("count"),
        F.col("term_documents"),
        F.col("entity_documents"),
        all_documents,
    )
    too_high = (F.col("count") >= policy.min_documents) & (
        share > policy.max_disclosure
    )
    return pairs.filter(too_high).select("entity", "term")


def _build_term_replacements(
    suspects: DataFrame, revealing: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Per ``row`` that has any, its ``verdicts``: each of its terms that must go, with the replacement."""
    risky = suspects.join(revealing, ["entity", "term"], "left_semi")
    is_stem = F.col("term").endswith("*")
    family = F.when(is_stem, F.col("term")).otherwise(
        _generalise_term(F.col("term"), policy)
    )
    families = risky.groupBy("row", family.alias("stem")).agg(
        F.collect_set(F.when(~is_stem, F.col("term"))).alias("terms"),
        F.bool_or(is_stem).alias("stem_is_risky"),
    )
    replacement = F.coalesce(
        F.when(~F.col("stem_is_risky"), F.col("stem")), F.lit(REMOVED)
    )
    terms = families.select(
        "row", F.explode("terms").alias("term"), replacement.alias("replacement")
    )
    return terms.groupBy("row").agg(
        F.collect_list(F.struct("term", "replacement")).alias("verdicts")
    )


def _find_term_spans(text: Column, verdicts: Column) -> Column:
    """The spans of all words of ``text`` that have a verdict.

    Verdicts and words are sorted together by term, so that a word need only look at the last verdict before it.
    """
    entries = "array<struct<term:string,start:int,end:int,replacement:string>>"
    leading = F.transform(
        verdicts,
        lambda verdict: F.struct(
            verdict.term, F.lit(-1), F.lit(-1), verdict.replacement
        ),
    )
    words = F.transform(
        find_match_spans(text, _WORD),
        lambda one: F.struct(F.lower(one.value), one.start, one.end, F.lit("")),
    )

    def span(word: Column, verdict: Column) -> Column:
        applies = (word.start >= 0) & (word.term == verdict.term)
        return F.when(
            applies, F.struct(word.start, word.end, F.lit(TERM), verdict.replacement)
        )

    def spans(in_order: Column) -> Column:
        verdict_places = F.transform(
            in_order, lambda entry, at: F.when(entry.start < 0, at + 1).otherwise(0)
        )
        last_verdicts = prefix_scan(verdict_places, F.greatest)
        return F.zip_with(
            in_order,
            last_verdicts,
            lambda entry, last: span(entry, F.get(in_order, last - 1)),
        )

    found = bind_once(
        F.sort_array(F.concat(leading.cast(entries), words.cast(entries))), spans
    )
    return F.filter(found, F.isnotnull).cast(_SPANS_TYPE)
