"""Edit distance threshold checks using banded sequence alignment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_INITIAL_BAND_MARGIN = 12
_MAX_CELLS_PER_BATCH = 1 << 22


def is_within_edit_distance(
    first: np.ndarray, second: np.ndarray, max_distance: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_distance``.

    Any alignment within that distance lies in a band around the diagonals between the start and
    end cells. Most need a much narrower band, so start small and widen until the result is certain.
    """
    short, long = sorted(_strip_common_affixes(first, second), key=len)
    max_margin = (max_distance - (len(long) - len(short))) // 2
    if max_margin < 0 or not len(short):
        return max_margin >= 0
    margin = min(_INITIAL_BAND_MARGIN, max_margin)
    while _banded_edit_distance(short, long, margin, max_distance) > max_distance:
        if margin == max_margin:
            return False
        margin = min(8 * margin, max_margin)
    return True


def _strip_common_affixes(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for _ in range(2):
        size = min(len(first), len(second))
        prefix_len = np.append(first[:size] != second[:size], True).argmax()
        first = first[prefix_len:][::-1]
        second = second[prefix_len:][::-1]
    return first, second


def _banded_edit_distance(
    short: np.ndarray, long: np.ndarray, margin: int, max_distance: int
) -> int:
    """Return the best alignment cost within ``margin`` diagonals, or a cost above ``max_distance``.

    Each column of the band is stored as two bit vectors marking the positive and negative deltas
    between adjacent cells (Myers 1999, in Hyyrö's 2003 diagonal formulation). The cost is tracked
    along the diagonal ending in the last cell, where it is non-decreasing.
    """
    cost = len(long) - len(short)
    width = cost + 2 * margin + 1
    band_mask = (1 << width) - 1
    last_diagonal = 1 << (cost + margin)
    vert_neg = (1 << margin) - 1
    vert_pos = band_mask ^ vert_neg
    for match_mask in _iter_match_masks(short, long, margin, width):
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        ) & band_mask
        if not diag_zero & last_diagonal:
            cost += 1
            if cost > max_distance:
                break
        horiz_pos = vert_neg | band_mask ^ (diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        diag_zero >>= 1
        vert_pos = horiz_neg | band_mask ^ (diag_zero | horiz_pos)
        vert_neg = diag_zero & horiz_pos
    return cost


def _iter_match_masks(
    short: np.ndarray, long: np.ndarray, margin: int, width: int
) -> Iterator[int]:
    """Yield a bitmask per symbol of ``short``, marking its matches in ``long`` within the band."""
    padded, valid = np.zeros((2, len(long) + 2 * margin), long.dtype)
    padded[margin : margin + len(long)], valid[margin : margin + len(long)] = long, 1
    windows = sliding_window_view(padded, width)
    in_bounds = sliding_window_view(valid == 1, width)
    batch_size = max(1, _MAX_CELLS_PER_BATCH // width)
    for start in range(0, len(short), batch_size):
        batch = slice(start, start + batch_size)
        matches = (windows[batch] == short[batch, None]) & in_bounds[batch]
        packed = np.packbits(matches, axis=1, bitorder="little")[:, ::-1].copy()
        yield from map(
            int.from_bytes, packed.view(f"V{packed.shape[1]}").ravel().tolist()
        )
