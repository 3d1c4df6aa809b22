"""Vectorised banded local alignment of one word sequence against many candidate positions in other texts."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell packs its path's score, match count and band-relative start offset into one integer. Taking the maximum
# then propagates all three, so no traceback matrix is needed.
_FIELD_BITS = 20
_FIELD_MASK = (1 << _FIELD_BITS) - 1
_ONE_MATCH = 1 << _FIELD_BITS
_ONE_POINT = 1 << 2 * _FIELD_BITS

MAX_PATTERN_WORDS = _FIELD_MASK // 2


class Alignments(NamedTuple):
    """The best alignment for each candidate: its score, matched word count and word range in the text."""

    score: np.ndarray
    matches: np.ndarray
    start: np.ndarray
    stop: np.ndarray


def banded_smith_waterman(
    pattern: np.ndarray,
    words: np.ndarray,
    diagonals: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
    reach: int,
) -> Alignments:
    """Run Smith-Waterman, restricting pattern word i to positions in [low, high) within `reach` of `diagonal + i`.

    The cost per candidate is O(pattern length * band width), independent of the text length.
    """
    band_offsets = np.arange(2 * reach + 1)
    origins = diagonals - reach
    gap_penalties = band_offsets * GAP * _ONE_POINT
    prev_row = np.zeros((len(diagonals), len(band_offsets) + 1), np.int64)
    best = np.zeros_like(origins)
    stop = np.zeros_like(origins)
    for row, word in enumerate(pattern):
        indices = origins[:, None] + row + band_offsets
        is_match = (
            (words.take(indices, mode="clip") == word)
            & (indices >= lows[:, None])
            & (indices < highs[:, None])
        )
        prev_diagonal = np.where(
            prev_row[:, :-1] >= _ONE_POINT, prev_row[:, :-1], row + band_offsets
        )
        from_diagonal = prev_diagonal + np.where(
            is_match, MATCH * _ONE_POINT + _ONE_MATCH, MISMATCH * _ONE_POINT
        )
        cells = np.maximum(from_diagonal, prev_row[:, 1:] + GAP * _ONE_POINT)
        # With a linear gap penalty, the best path from the left reduces to a cumulative maximum.
        prev_row[:, :-1] = cells = (
            np.maximum.accumulate(cells - gap_penalties, axis=1) + gap_penalties
        )
        row_max = cells.max(axis=1)
        improved = row_max >> _FIELD_BITS > best >> _FIELD_BITS
        best[improved], stop[improved] = (
            row_max[improved],
            (origins + row + cells.argmax(axis=1) + 1)[improved],
        )
    return Alignments(
        best >> 2 * _FIELD_BITS,
        best >> _FIELD_BITS & _FIELD_MASK,
        origins + (best & _FIELD_MASK),
        stop,
    )
