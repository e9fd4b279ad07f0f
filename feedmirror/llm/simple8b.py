"""Simple-8b word-aligned integer encoding (Anh and Moffat, 2010), extended with escapes and blocks.

The top four bits of each 64-bit word hold a selector, which gives the number of values packed into the other
60, least significant bits first. A value of 2**60 - 1 or more is encoded as three values: 2**60 - 1 as an
escape marker, then its high and low 32 bits. Words never cross block boundaries, so each block can be decoded
independently from its offset.
"""

from __future__ import annotations

import numpy as np

from feedmirror.llm.runs import RaggedArray

BLOCK_VALUES = 1024

# Values per word and bits per value, indexed by selector. The first two selectors encode runs of zeros.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_PAYLOAD_BITS = 60
_ESCAPE = 2**_PAYLOAD_BITS - 1


def encode(values: np.ndarray, block_size: int = BLOCK_VALUES) -> RaggedArray:
    """Pack unsigned integers into one sequence of words per block of ``block_size`` values."""
    block_bounds = np.append(np.arange(0, len(values), block_size), len(values))
    values, block_bounds = _escape_values(values, block_bounds)
    best_selectors = _densest_selectors(values, block_bounds)
    starts = _word_starts(best_selectors, block_bounds)
    selectors = best_selectors[starts]
    words = selectors.astype("<u8") << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors, minlength=len(BITS)) * BITS):
        word_indices = np.flatnonzero(selectors == selector)
        value_offsets = starts[word_indices]
        packed = words[word_indices]
        for i in range(COUNTS[selector]):
            packed |= values[value_offsets + i].astype(np.uint64) << int(
                i * BITS[selector]
            )
        words[word_indices] = packed
    return RaggedArray(words, np.searchsorted(starts, block_bounds))


def decode(words: np.ndarray) -> np.ndarray:
    """Decode the words of one or more complete blocks. Unpacking is vectorised per selector."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    counts = COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    values = np.zeros(counts.sum(), np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors, minlength=len(BITS)) * BITS):
        word_indices = np.flatnonzero(selectors == selector)
        bit_width = int(BITS[selector])
        value_offsets = starts[word_indices]
        packed = words[word_indices]
        for i in range(COUNTS[selector]):
            values[value_offsets + i] = (packed >> (i * bit_width)) & (2**bit_width - 1)
    return _unescape_values(values)


def _escape_values(
    values: np.ndarray, block_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    escape_indices = np.flatnonzero(values >= _ESCAPE)
    if not len(escape_indices):
        return values, block_bounds
    halves = np.column_stack(
        [values[escape_indices] >> 32, values[escape_indices] & 0xFFFFFFFF]
    ).ravel()
    escaped = np.insert(
        np.minimum(values, _ESCAPE), np.repeat(escape_indices + 1, 2), halves
    )
    return escaped, block_bounds + 2 * np.searchsorted(escape_indices, block_bounds)


def _unescape_values(values: np.ndarray) -> np.ndarray:
    escape_indices = np.flatnonzero(values == _ESCAPE)
    if not len(escape_indices):
        return values
    values[escape_indices] = (values[escape_indices + 1] << 32) | values[
        escape_indices + 2
    ]
    return np.delete(values, np.concatenate([escape_indices + 1, escape_indices + 2]))


def _densest_selectors(values: np.ndarray, block_bounds: np.ndarray) -> np.ndarray:
    """Return, for each position, the selector that packs the most values into a word starting there."""
    best_selectors = np.full(len(values), len(COUNTS) - 1, np.uint8)
    is_block_end = np.zeros(len(values), bool)
    is_block_end[block_bounds[1:] - 1] = True
    # If a selector fits, so do all higher ones, so decrement the result once for each selector that fits.
    for count, bit_width in zip(COUNTS[-2::-1], BITS[-2::-1], strict=True):
        value_fits = values < 2 ** int(bit_width)
        can_extend = value_fits & ~is_block_end
        selector_fits = value_fits[count - 1 :].copy()
        for i in range(count - 1):
            selector_fits &= can_extend[i : i + len(selector_fits)]
        if not selector_fits.any():
            break
        best_selectors[: len(selector_fits)] -= selector_fits
    return best_selectors


def _word_starts(best_selectors: np.ndarray, block_bounds: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value under greedy packing, vectorised across blocks."""
    is_word_start = np.zeros(len(best_selectors), bool)
    cursors = block_bounds[:-1]
    ends = block_bounds[1:]
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + COUNTS[best_selectors[cursors]]
        is_active = cursors < ends
        cursors = cursors[is_active]
        ends = ends[is_active]
    return np.flatnonzero(is_word_start)
