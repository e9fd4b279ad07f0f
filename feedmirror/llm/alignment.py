"""Bit-parallel banded edit distance, based on Myers (1999) and Hyyrö (2003)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_FIRST_MARGIN, _WIDENING = 12, 8
_CELLS_PER_CHUNK = 1 << 20


def is_within_edit_distance(
    first: np.ndarray, second: np.ndarray, max_distance: int
) -> bool:
    """Check whether the Levenshtein distance between two sequences is at most ``max_distance``.

    A narrow band is enough for most near duplicates. The band is widened as needed until it covers every
    alignment within ``max_distance``, so the result is exact.
    """
    shorter, longer = sorted((first, second), key=len)
    remaining_edits = max_distance - (len(longer) - len(shorter))
    if remaining_edits < 0:
        return False
    margin = min(_FIRST_MARGIN, remaining_edits // 2)
    while banded_edit_distance(longer, shorter, margin) > max_distance:
        if margin == remaining_edits // 2:
            return False
        margin = min(margin * _WIDENING, remaining_edits // 2)
    return True


def banded_edit_distance(longer: np.ndarray, shorter: np.ndarray, margin: int) -> int:
    """Return an upper bound on the edit distance, no greater than the cost of the best alignment in the band.

    The band extends ``margin`` diagonals beyond those through the start and end corners of the DP matrix.
    Each column is encoded as two bit vectors marking the positive and negative vertical deltas.
    """
    distance = len(longer) - len(shorter)
    width = distance + 2 * margin + 1
    band_mask = (1 << width) - 1
    end_diagonal_bit = 1 << (margin + distance)
    vert_neg = (1 << margin) - 1
    vert_pos = band_mask ^ vert_neg
    for match_mask in _iter_match_masks(longer, shorter, margin, width):
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        ) & band_mask
        distance += not diag_zero & end_diagonal_bit
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        diag_zero >>= 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & band_mask
        vert_neg = diag_zero & horiz_pos
    return distance


def _iter_match_masks(
    longer: np.ndarray, shorter: np.ndarray, margin: int, width: int
) -> Iterator[int]:
    """Yield a bitmask for each element of ``shorter``, marking the matching elements of ``longer`` in its band."""
    padded = np.full(len(longer) + 2 * margin + 1, -1, np.int64)
    padded[margin : margin + len(longer)] = longer
    bands = sliding_window_view(padded, width)[: len(shorter)]
    step = max(_CELLS_PER_CHUNK // width, 1)
    for start in range(0, len(shorter), step):
        bits = np.packbits(
            bands[start : start + step] == shorter[start : start + step, None],
            1,
            "little",
        )
        buffer, mask_size = bits.tobytes(), bits.shape[1]
        yield from (
            int.from_bytes(buffer[i : i + mask_size], "little")
            for i in range(0, len(buffer), mask_size)
        )
