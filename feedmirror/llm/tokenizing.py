"""Encode batches of texts as token ids, using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from feedmirror.llm.runs import RaggedArray, lengths_to_bounds

_PIECES_PER_CHUNK = 200
_CHUNKS_PER_CALL = 40
_TEXTS_PER_CALL = 16

# Character class flags for each UTF-8 byte. Non-ASCII whitespace starts with C2, E1, E2 or E3.
_LETTER, _STOP, _NO_SPACE = 1, 2, 4
_BYTE_KINDS = np.zeros(256, np.uint8)
_BYTE_KINDS[list(string.ascii_letters.encode())] = _LETTER | _NO_SPACE
_BYTE_KINDS[[*string.digits.encode(), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = (
    _NO_SPACE
)
_BYTE_KINDS[list(b".,:;!?")] = _STOP


class TextEncoder:
    """Batch encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges across the start of a word or between a word and its punctuation.
    Texts are pre-split at those boundaries and each distinct piece is tokenized once per call, which is
    several times faster. Other tokenizers fall back to encoding whole texts. Truncation and padding are disabled.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = (
            _token_bytes(self._tokenizer)
            if _supports_presplitting(self._tokenizer)
            else None
        )

    def encode(self, texts: pa.StringArray) -> RaggedArray:
        """Return the token ids of each text."""
        return next(self.encode_slices([texts]))

    def encode_slices(self, slices: Sequence[pa.StringArray]) -> Iterator[RaggedArray]:
        """Encode each slice, deduplicating pieces across slices while limiting working arrays to one slice."""
        if self._token_bytes is None:
            yield from (self._encode_whole(texts.to_pylist()) for texts in slices)
            return
        pieces, bounds_by_slice = zip(*map(_pieces, slices), strict=True)
        dict_array = pa.chunked_array(pieces).dictionary_encode().combine_chunks()
        del pieces
        ids_by_piece = self._encode_pieces(dict_array.dictionary).to_lists()
        piece_indices = dict_array.indices
        for text_bounds in bounds_by_slice:
            ids = ids_by_piece.take(piece_indices[: text_bounds[-1]])
            piece_indices = piece_indices[text_bounds[-1] :]
            yield RaggedArray(
                ids.flatten().to_numpy(),
                ids.offsets.to_numpy()[text_bounds].astype(np.int64),
            )

    def _encode_whole(self, texts: list[str]) -> RaggedArray:
        ids = [
            np.array(encoding.ids, np.uint32)
            for batch in batched(texts, _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        return RaggedArray(
            np.concatenate(ids), lengths_to_bounds([len(text_ids) for text_ids in ids])
        )

    def _encode_pieces(self, pieces: pa.BinaryArray) -> RaggedArray:
        """Encode pieces in batches, then recover each piece's ids from the token byte lengths.

        The tokenizer always splits before a space followed by a word, so pieces that start that way can safely
        be concatenated with the previous piece.
        """
        utf8 = RaggedArray.from_binary(pieces, "u1")
        first_byte, second_byte = (
            np.pad(utf8.values, (0, 2))[utf8.bounds + offset] for offset in (0, 1)
        )
        joins_previous = (
            (first_byte == ord(" "))
            & (_BYTE_KINDS[second_byte] >= _NO_SPACE)
            & (np.append(utf8.lengths, 0) > 1)
        )
        joins_previous[::_PIECES_PER_CHUNK] = False
        chunks = (
            RaggedArray(utf8.values, utf8.bounds[~joins_previous])
            .to_binary()
            .cast(pa.string())
            .to_pylist()
        )

        id_batches = [np.empty(0, np.uint32)]
        for batch in batched(chunks, _CHUNKS_PER_CALL):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )
            id_batches.append(np.array(encoding.ids, np.uint32))
        ids = np.concatenate(id_batches)
        return RaggedArray(
            ids, np.searchsorted(lengths_to_bounds(self._token_bytes[ids]), utf8.bounds)
        )


def _pieces(texts: pa.StringArray) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts into pieces. Also return the index of each text's first piece, followed by the total piece count."""
    utf8 = RaggedArray.from_binary(texts, "u1")
    split_points = _find_split_points(utf8)
    return RaggedArray(utf8.values, split_points).to_binary(), np.searchsorted(
        split_points, utf8.bounds
    )


def _find_split_points(utf8: RaggedArray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of positions where the byte-level pre-tokenizer always splits."""
    data = utf8.values
    byte_kinds = _BYTE_KINDS[utf8.values]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[utf8.bounds] = True
    precedes_word = (byte_kinds[1:] >= _NO_SPACE) & ~is_split[1:-1]
    is_line_end = precedes_word & (data[:-1] == ord("\n"))
    is_split[:-2] |= is_line_end | (precedes_word & (data[:-1] == ord(" ")))
    is_split[1:-1] |= is_line_end | (
        (byte_kinds[1:] == _STOP) & (byte_kinds[:-1] == _LETTER | _NO_SPACE)
    )
    return np.flatnonzero(is_split)


def _supports_presplitting(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is plain byte-level BPE whose added tokens look like ``<...>`` and are never split."""
    pre_tokenizer = tokenizer.pre_tokenizer
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    space_prefixed = RaggedArray.from_binary(
        pa.array([f" {token.content}" for token in added_tokens], pa.string()), "u1"
    )
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not any(
            getattr(tokenizer.model, option, True) for option in unsupported_options
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word or token.content[0] != "<"
            for token in added_tokens
        )
        and len(_find_split_points(space_prefixed)) == len(added_tokens) + 1
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length, indexed by id. A byte-level vocabulary represents each byte as one character."""
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(added_token.content.encode())
    length_lookup = np.zeros(max(lengths) + 1, np.int32)
    length_lookup[list(lengths)] = list(lengths.values())
    return length_lookup
