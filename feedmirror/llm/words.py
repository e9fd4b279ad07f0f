"""Tokenize batches of texts with a shared vocabulary, so expensive work runs once per distinct word."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash

from feedmirror.llm.runs import RaggedArray, lengths_to_bounds

_LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def hash_words(words: Iterable[str]) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, map(str.encode, words)), np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts: a ``vocabulary`` of distinct words, and each text as a sequence of token ids."""

    vocabulary: pa.StringArray
    texts: RaggedArray

    @classmethod
    def between_spaces(cls, texts: pa.StringArray) -> TokenizedTexts:
        """Tokenize on Unicode whitespace."""
        tokens = pc.utf8_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        token_ids = encoded.indices.to_numpy()
        is_non_empty = token_ids != encoded.dictionary.index("").as_py()
        return cls(
            encoded.dictionary,
            RaggedArray(
                token_ids[is_non_empty],
                lengths_to_bounds(is_non_empty)[tokens.offsets.to_numpy()],
            ),
        )

    @classmethod
    def of_letters(cls, texts: pa.StringArray) -> TokenizedTexts:
        """Tokenize into lowercase sequences of letters."""
        return cls.matching(pc.utf8_lower(texts), _LETTERS)

    @classmethod
    def matching(cls, texts: pa.StringArray, pattern: regex.Pattern) -> TokenizedTexts:
        """Tokenize into matches of ``pattern``, which must match letter sequences in full and never whitespace."""
        pretokenized = cls.between_spaces(texts)
        matches = [
            [word] if word.isalpha() else pattern.findall(word)
            for word in pretokenized.distinct()
        ]
        tokens = pa.array(matches, pa.list_(pa.string()))
        encoded = tokens.flatten().dictionary_encode()
        token_ids = pa.ListArray.from_arrays(tokens.offsets, encoded.indices).take(
            pretokenized.texts.values
        )
        bounds = token_ids.offsets.to_numpy()[pretokenized.texts.bounds].astype(
            np.int64
        )
        return cls(
            encoded.dictionary, RaggedArray(token_ids.flatten().to_numpy(), bounds)
        )

    def distinct(self) -> list[str]:
        """Return the vocabulary as Python strings."""
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()

    def replaced_by(self, values_by_token_id: np.ndarray) -> RaggedArray:
        """Return the texts with each token mapped to its entry in ``values_by_token_id``."""
        return RaggedArray(values_by_token_id[self.texts.values], self.texts.bounds)
