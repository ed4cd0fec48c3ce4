"""NumPy building blocks for work inside tasks: hashes, ragged ranges, runs and spans."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator. All three are odd.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

LANE_BYTES = 8
_POSITION_BITS = 32


def mix(values: np.ndarray) -> np.ndarray:
    """Integers scrambled one to one into unsigned 64-bit hashes."""
    values = values.astype(np.uint64)
    values += np.uint64(GOLDEN_RATIO_64)
    for shift, multiplier in zip((30, 27), HASH_MULTIPLIERS):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive slices starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of several consecutive slices, the number of its slice."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for every slice, joined."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_by_group(
    owners: np.ndarray, values: np.ndarray | None, n_owners: int
) -> np.ndarray:
    """The total of ``values`` for each owner, or without values the number of its elements."""
    return np.bincount(owners, values, n_owners).astype(np.int64)


def changes(*keys: np.ndarray) -> np.ndarray:
    """True at the first element and wherever one of ``keys`` differs from the element before."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def find_runs(opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs whose first elements ``opens`` marks."""
    starts = np.flatnonzero(opens)
    return starts, np.diff(starts, append=len(opens))


def find_duplicates(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element, whether its value occurs more than once and how often it came before."""
    order = np.argsort(hashes)
    follows = np.flatnonzero(~changes(hashes[order]))
    repeated = np.zeros(len(hashes), bool)
    repeated[order[follows]] = repeated[order[follows - 1]] = True

    # Only the repeated values need the slower stable sort.
    order = np.flatnonzero(repeated)[np.argsort(hashes[repeated], kind="stable")]
    n_before = np.zeros(len(hashes), np.int64)
    n_before[order] = concat_ranges(0, find_runs(changes(hashes[order]))[1])
    return repeated, n_before


def merge_spans(
    owners: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The maximal spans, in order, that each owner's touching or overlapping spans form."""
    bases = owners.astype(np.int64) << _POSITION_BITS
    starts = np.sort(bases + starts)
    ends = np.sort(bases + ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    starts = starts[opens]
    ends = ends[np.roll(opens, -1)]
    owners = starts >> _POSITION_BITS
    return (
        owners,
        starts - (owners << _POSITION_BITS),
        ends - (owners << _POSITION_BITS),
    )


def read_uint64_lanes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position of ``data`` as a little-endian integer, zero-padded."""
    padded = np.concatenate([data, np.zeros(LANE_BYTES, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty slice of the bytes ``data``."""
    lengths = ends - starts
    n_lanes = -(-lengths // LANE_BYTES)
    offsets = lengths_to_offsets(n_lanes)
    within = concat_ranges(0, n_lanes) * LANE_BYTES
    values = read_uint64_lanes(data)[np.repeat(starts, n_lanes) + within]
    values[offsets[1:] - 1] <<= (-lengths % LANE_BYTES * 8).view(np.uint64)
    values += within.view(np.uint64) * np.uint64(GOLDEN_RATIO_64)
    return mix(np.add.reduceat(mix(values), offsets[:-1]) + lengths.view(np.uint64))


class RollingHash:
    """Rabin-Karp hashes, modulo 2**64, of the windows of a sequence of 64-bit symbols.

    A window's hash is its polynomial in an odd ``base``. Prefix sums take the place of the
    rolling update, so one pass serves windows of every length.
    """

    def __init__(self, symbols: np.ndarray, base: int = GOLDEN_RATIO_64):
        self._powers = np.cumprod(np.full(len(symbols), base, np.uint64))
        inverses = np.cumprod(np.full(len(symbols), pow(base, -1, 1 << 64), np.uint64))
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * inverses, out=self._sums[1:])

    def at(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """The hashes of the windows of ``length`` symbols that begin at ``starts``."""
        ends = starts + length
        return (self._sums[ends] - self._sums[starts]) * self._powers[ends - 1]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values
