"""Word-level Order MinHash, a locality-sensitive hash for edit similarity (Marçais et al., 2019)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedmirror.llm.runs import RaggedArray, lengths_to_bounds, mix64
from feedmirror.llm.words import TokenizedTexts, hash_words

_POSITION_MASK = np.uint64(0xFFFFFFFF)
_RANK_MASK = ~_POSITION_MASK


def hash_word_sequences(texts: pa.StringArray) -> RaggedArray:
    """Lowercase each text, split it on whitespace and hash each word to 32 bits."""
    tokens = TokenizedTexts.between_spaces(pc.utf8_lower(texts))
    return tokens.replaced_by(hash_words(tokens.distinct()).astype("<u4"))


def hash_labelled_kmers(sequences: RaggedArray, k: int) -> RaggedArray:
    """Hash each window of ``k`` words, labelled with its number of previous occurrences in the same text.

    Labels make k-mers unique within a text, so repeats are counted. Texts under ``k`` words are padded to one k-mer.
    """
    pad_lengths = np.maximum(k - sequences.lengths, 0)
    padded = np.insert(
        sequences.values, np.repeat(sequences.bounds[1:], pad_lengths), 0
    )
    kmers = RaggedArray(
        padded, lengths_to_bounds(sequences.lengths + pad_lengths)
    ).window_hashes(k)

    salted_hashes = kmers.values + np.repeat(
        mix64(np.arange(len(kmers))), kmers.lengths
    )
    order = np.argsort(salted_hashes, kind="stable")
    ranks = np.arange(len(order))
    sorted_hashes = salted_hashes[order]
    is_first = np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
    occurrence = ranks - np.maximum.accumulate(ranks * is_first)
    repeat_indices = order[~is_first]
    kmers.values[repeat_indices] = mix64(
        kmers.values[repeat_indices] + occurrence[~is_first].astype(np.uint64)
    )
    return kmers


def sketches(kmers: RaggedArray, count: int, picks: int) -> RaggedArray:
    """Compute ``count`` sketches per text. Each hashes a permutation's ``picks`` lowest k-mers in text order."""
    positions = np.arange(len(kmers.values), dtype=np.uint64)
    starts = kmers.bounds[:-1]
    hashes = np.empty((len(kmers), count), np.uint64)
    min_positions = np.empty((picks, len(kmers)), np.int64)
    for sketch_index, multiplier in enumerate(mix64(np.arange(count)) | np.uint64(1)):
        # Pack each k-mer's permutation rank into the high bits and position into the low bits, so one min gives both.
        packed = kmers.values * multiplier
        packed &= _RANK_MASK
        packed |= positions
        for pick in range(picks):
            min_positions[pick] = np.minimum.reduceat(packed, starts) & _POSITION_MASK
            packed[min_positions[pick]] |= _RANK_MASK
        sketch = np.full(len(kmers), multiplier)
        for kmer in kmers.values[np.sort(min_positions, axis=0)]:
            sketch = mix64(sketch ^ kmer)
        hashes[:, sketch_index] = sketch
    return RaggedArray(hashes.ravel(), np.arange(len(kmers) + 1) * count)
