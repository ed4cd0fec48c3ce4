"""Build suffix and longest common prefix (LCP) arrays for a text shard, and merge sorted strings."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tieout.llm.arrays import LANE_BYTES, changes, read_uint64_lanes
from tieout.llm.texts import Texts

# Pack two ranks and a position into one 64-bit integer so each pass is a single integer sort.
_POSITION_BITS = 21
MAX_SHARD_BYTES = 1 << _POSITION_BITS
_INITIAL_SORT_DEPTH = 5


class SuffixArray(NamedTuple):
    """Suffix positions in lexicographic ``order``, and the ``rank`` of each position."""

    order: np.ndarray
    rank: np.ndarray


def build_suffix_array(texts: Texts) -> SuffixArray:
    """Build a generalized suffix array. Suffixes end at text boundaries; ties break by position.

    Uses the prefix doubling of Larsson and Sadakane, "Faster Suffix Sorting" (2007). Suffixes that
    match up to the current depth form a group. Sorting a group by the rank of the suffixes that many
    bytes ahead doubles the depth, and singleton groups are skipped in later passes. Each pass sorts
    all groups at once.
    """
    if len(texts.data) > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes")
    positions, is_group_start = _sort_by_prefix(texts)
    slots = np.arange(len(positions))
    rank = np.empty_like(slots)
    depth = _INITIAL_SORT_DEPTH
    while len(positions):
        group_ranks = np.maximum.accumulate(slots * is_group_start)
        rank[positions] = group_ranks
        unsorted = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        slots = slots[unsorted]
        positions = positions[unsorted]
        group_ranks = group_ranks[unsorted]
        keys = np.sort(
            (group_ranks << _POSITION_BITS | rank[positions + depth]) << _POSITION_BITS
            | positions
        )
        positions = keys & (MAX_SHARD_BYTES - 1)
        is_group_start = changes(keys >> _POSITION_BITS)
        depth *= 2
    order = np.empty_like(rank)
    order[rank] = np.arange(len(rank))
    return SuffixArray(order, rank)


def compute_lcp_array(
    texts: Texts, suffix_array: SuffixArray, length: int
) -> np.ndarray:
    """Return each suffix's LCP with its predecessor, indexed by rank and capped at ``length`` bytes.

    Suffixes shorter than ``length`` get 0. As in Kasai et al. (2001), each text is scanned from left
    to right, and the LCP decreases by at most one byte per position. The scan is vectorized across
    texts and compares eight bytes at a time.
    """
    order, rank = suffix_array
    lanes = read_uint64_lanes(texts.data)
    suffix_lengths = _suffix_lengths(texts)
    lcp = np.zeros(len(order), np.int64)
    positions = texts.offsets[:-1][texts.lengths >= length]
    n_matched = np.zeros_like(positions)
    while len(positions):
        ranks = rank[positions]
        predecessors = order[ranks - 1]
        limit = np.where(ranks > 0, np.minimum(suffix_lengths[predecessors], length), 0)
        active = np.flatnonzero(n_matched < limit)
        while len(active):
            offsets = n_matched[active]
            diff_bits = (
                lanes[positions[active] + offsets]
                ^ lanes[predecessors[active] + offsets]
            )
            n_matched[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
            active = active[(diff_bits == 0) & (n_matched[active] < limit[active])]
        lcp[ranks] = n_matched = np.minimum(n_matched, limit)
        has_next = suffix_lengths[positions] > length
        positions = positions[has_next] + 1
        n_matched = np.maximum(n_matched[has_next] - 1, 0)
    return lcp


class SortedStrings(NamedTuple):
    """Distinct equal-length strings in ascending order, with the minimum id for each."""

    strings: np.ndarray
    ids: np.ndarray


def merge_sorted(parts: Sequence[SortedStrings]) -> SortedStrings:
    """Merge ``parts`` pairwise in a balanced tree, using binary search to find insertion points."""
    if len(parts) == 1:
        return parts[0]
    left = merge_sorted(parts[::2])
    right = merge_sorted(parts[1::2])
    positions = np.searchsorted(left.strings, right.strings)
    is_duplicate = left.strings.take(positions, mode="clip") == right.strings
    ids = left.ids.copy()
    ids[positions[is_duplicate]] = np.minimum(
        ids[positions[is_duplicate]], right.ids[is_duplicate]
    )
    return SortedStrings(
        np.insert(left.strings, positions[~is_duplicate], right.strings[~is_duplicate]),
        np.insert(ids, positions[~is_duplicate], right.ids[~is_duplicate]),
    )


def _suffix_lengths(texts: Texts) -> np.ndarray:
    """Return the length of the suffix at each position."""
    return np.repeat(texts.offsets[1:], texts.lengths) - np.arange(len(texts.data))


def _sort_by_prefix(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix positions sorted by their leading bytes, and a mask of group starts.

    A suffix that ends within those bytes forms a singleton group. Suffixes in larger groups are
    therefore always longer than the sort depth, so lookahead never crosses a text boundary.
    """
    capped_lengths = np.minimum(_suffix_lengths(texts), _INITIAL_SORT_DEPTH + 1).view(
        np.uint64
    )
    unused_bits = 8 * (LANE_BYTES - np.minimum(capped_lengths, _INITIAL_SORT_DEPTH))
    leading_bytes = (
        read_uint64_lanes(texts.data)[:-1].copy().byteswap(inplace=True)
        >> unused_bits
        << unused_bits
    )
    keys = np.sort(
        leading_bytes
        | capped_lengths << _POSITION_BITS
        | np.arange(len(leading_bytes), dtype=np.uint64)
    ).view(np.int64)
    prefixes = keys >> _POSITION_BITS
    return keys & (MAX_SHARD_BYTES - 1), changes(prefixes) | (
        prefixes & 0b111 <= _INITIAL_SORT_DEPTH
    )
