"""E-mail addresses, IPv4 addresses, card numbers and phone numbers in a text, by built-in functions."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmirror.functions.columns import bind_once
from feedmirror.llm.spans import find_match_spans

WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"

_MENTIONS_TYPE = "array<struct<start:int,end:int,kind:string,entity:string>>"


@dataclass(frozen=True)
class Detector:
    """Finds mentions of one ``kind``.

    Only a text that matches the cheap ``clue`` is searched for ``pattern``. A match that is not ``valid`` is
    dropped, and no part of it is tried again. ``canonical`` gives all spellings of an entity one name.
    """

    kind: str
    clue: str
    pattern: str
    valid: Callable[[Column], Column] = F.isnotnull
    canonical: Callable[[Column], Column] = F.lower

    def mentions(self, text: Column) -> Column:
        """The mentions in text order, as spans with their ``kind`` and ``entity``."""

        def mention(match: Column) -> Column:
            entity = F.concat(F.lit(f"{self.kind}:"), self.canonical(match["value"]))
            return F.struct(match["start"], match["end"], F.lit(self.kind), entity)

        found = F.filter(
            find_match_spans(text, self.pattern),
            lambda match: self.valid(match["value"]),
        )
        return F.when(
            text.rlike(self.clue), F.transform(found, mention).cast(_MENTIONS_TYPE)
        ).otherwise(F.array())


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda part: (part.try_cast("int") <= 255).eqNullSafe(True),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, from_right: Column) -> Column:
        weighted = digit.cast("int") * (1 + from_right % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def passes(digits: Column) -> Column:
        terms = F.transform(
            F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), luhn_term
        )
        total = F.aggregate(terms, F.lit(0), lambda so_far, term: so_far + term)
        return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(
            False
        )

    return bind_once(_extract_digits(value), passes)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# The look-behinds and possessive quantifiers change no match. They keep the search linear, and its stack
# flat, on very long runs of letters or digits.
EMAIL = Detector(
    "email",
    "@",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
)
IP = Detector(
    "ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address
)
CARD = Detector(
    "card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number, _extract_digits
)
PHONE = Detector(
    "phone",
    r"\+[0-9]",
    r"\+[0-9][\x20().0-9-]+[0-9]",
    _is_phone_number,
    _extract_digits,
)

IDENTIFIERS = (EMAIL, IP, CARD, PHONE)


def build_phrase_detector(kind: str, names: Sequence[str]) -> Detector:
    """A detector for listed names or topics, as whole words in any case."""
    if not names or not all(names):
        raise ValueError("give one or more names, none of them empty")
    any_name = "|".join(map(re.escape, sorted(names, key=len, reverse=True)))
    return Detector(
        kind,
        f"(?iu){any_name}",
        f"(?iu)(?<![{WORD_CHARACTERS}])(?:{any_name})(?![{WORD_CHARACTERS}])",
    )
