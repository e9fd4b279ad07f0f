"""Convert texts to templates by replacing numbers, names and units with typed placeholders."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from feedmirror.llm.runs import RaggedArray, lengths_to_bounds
from feedmirror.llm.words import TokenizedTexts, hash_words

WINDOW_SCHEMA = "window bigint, place bigint, width bigint, verbatim boolean, slots array<bigint>, fixed array<bigint>"

_TOKEN = regex.compile(r"\p{N}+(?:[.,:/]\p{N}+)*|\p{L}[\p{L}\p{M}]*|[\p{Sc}%°]")

# English words for numbers and units. Units also match with a trailing "s".
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion dozen half twice thrice
""".split()
_UNIT_WORDS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches ft foot
    feet yd yard mi mile acre hectare mg g kg milligram gram kilogram kilo oz ounce lb pound ton tonne ml l
    milliliter millilitre liter litre cup pint quart gallon sec second min minute h hr hour day week month year
    mph kph celsius fahrenheit kelvin degree ° watt kw kwh volt joule calorie kb mb gb tb percent % cent dollar
    euro yen rupee usd eur gbp $ € £ ¥ ₹
""".split()
# Common sentence-initial English words that should not be treated as names.
_NAME_STOPWORDS = """
    a after all an and as at before but by calculate each every find for from given how i if in it of on so
    suppose that the then there these this to we what when where which while who why with you
""".split()
# Pronouns can change when a name is substituted, so they are all normalised to one token.
_PRONOUNS = (
    "he she they him her them his hers their theirs himself herself themselves".split()
)

_NUMBER, _NAME, _UNIT, _PRONOUN = hash_words(
    ["<number>", "<name>", "<unit>", "<pronoun>"]
)


@dataclass(frozen=True)
class Templates:
    """Case-folded word hashes for a batch of texts, before (``words``) and after (``shapes``) templating."""

    words: RaggedArray
    shapes: RaggedArray

    @classmethod
    def of(cls, texts: pa.StringArray) -> Templates:
        """Build templates, ignoring punctuation and spacing. Capitalised words in no other category count as names."""
        tokens = TokenizedTexts.matching(texts, _TOKEN)
        word_hashes = hash_words(map(str.casefold, tokens.distinct()))

        def is_in(word_list: list[str]) -> np.ndarray:
            return _to_numpy_mask(
                pc.is_in(word_hashes, pa.array(hash_words(word_list)))
            )

        word_hashes[is_in(_PRONOUNS)] = _PRONOUN
        template_hashes = word_hashes.copy()
        template_hashes[
            _to_numpy_mask(pc.utf8_is_title(tokens.vocabulary))
            & ~is_in([*_NAME_STOPWORDS, "<pronoun>"])
        ] = _NAME
        template_hashes[
            is_in([*_UNIT_WORDS, *(f"{unit}s" for unit in _UNIT_WORDS)])
        ] = _UNIT
        is_numeral = _to_numpy_mask(
            pc.utf8_is_numeric(pc.utf8_slice_codeunits(tokens.vocabulary, 0, 1))
        )
        template_hashes[is_numeral | is_in(_NUMBER_WORDS)] = _NUMBER
        return cls(tokens.replaced_by(word_hashes), tokens.replaced_by(template_hashes))

    def windows(
        self, width: int, hash_filter: Callable[[RaggedArray], np.ndarray]
    ) -> Iterator[tuple[np.ndarray, dict[str, pa.Array | np.ndarray]]]:
        """Yield the windows of ``width`` words whose hashes pass ``hash_filter``, first verbatim, then templated.

        Each result holds the text index of each window and the ``WINDOW_SCHEMA`` columns. ``slots`` contains the
        hashes of the words replaced by placeholders, and ``fixed`` the text positions of non-placeholder words.
        """
        for is_verbatim, tokens in ((True, self.words), (False, self.shapes)):
            hashes = tokens.window_hashes(width)
            window_indices = np.flatnonzero(hash_filter(hashes))
            text_indices = (
                np.searchsorted(hashes.bounds, window_indices, side="right") - 1
            )
            positions = window_indices - hashes.bounds[text_indices]
            token_indices = (tokens.bounds[text_indices] + positions)[
                :, None
            ] + np.arange(width)
            is_slot = tokens.values[token_indices] != self.words.values[token_indices]
            slots = RaggedArray(
                self.words.values[token_indices[is_slot]],
                lengths_to_bounds(is_slot.sum(axis=1)),
            )
            is_fixed = (
                self.shapes.values[token_indices] == self.words.values[token_indices]
            )
            fixed_positions = RaggedArray(
                (positions[:, None] + np.arange(width))[is_fixed],
                lengths_to_bounds(is_fixed.sum(axis=1)),
            )
            yield (
                text_indices,
                {
                    "window": hashes.values[window_indices].view(np.int64),
                    "place": positions,
                    "width": np.full(len(slots), width),
                    "verbatim": np.full(len(slots), is_verbatim),
                    "slots": slots.to_lists(),
                    "fixed": fixed_positions.to_lists(),
                },
            )


def _to_numpy_mask(column: pa.BooleanArray) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)
