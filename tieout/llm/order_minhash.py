"""Edit similarity and locality-sensitive hashing for texts as sequences of word shingles.

Implements Order MinHash from Marçais et al., "Locality-sensitive hashing for the edit
distance" (2019).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tieout.llm.alignment import is_within_edit_distance
from tieout.llm.arrays import (
    GOLDEN_RATIO_64,
    RollingHash,
    mix,
    find_duplicates,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from tieout.llm.texts import NORMALIZED_WORD_PATTERN, Texts

ROUNDING_TOLERANCE = 1e-6
_MAX_VALUES_PER_BATCH = 1 << 20


class Shingles(NamedTuple):
    """A text's shingle hashes in text order, both plain and labelled with an occurrence number."""

    plain: np.ndarray
    labelled: np.ndarray


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity measure and sketching parameters for near-duplicate detection.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. Texts with
    ``m`` and ``n`` shingles at edit distance ``d`` have similarity ``1 - 2d / (m + n + d)``
    (Li and Liu, 2007). If their shared shingles appear in the same order, this is at least their
    multiset Jaccard similarity: a change to a repeated line counts as an edit per occurrence.
    With the defaults, worst-case pairs at the threshold share no sketch with a probability of
    about 1 in 14,000, and those at a multiset Jaccard similarity of 0.8 about 1 in 10**10.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text with at least one word produces
            a single shingle.
        threshold: Minimum similarity for two texts to be near duplicates.
        sketch_size: Number of shingles per sketch. Larger values give fewer false candidates.
        n_sketches: Number of sketches per text. Texts are compared if any sketch matches.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 3
    n_sketches: int = 32

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.sketch_size, self.n_sketches) < 1:
            raise ValueError("shingles and sketches need a size of at least 1")
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def shingles(self, texts: Texts) -> list[Shingles]:
        """Compute the shingle hashes of each text."""
        words = texts.lower().split(NORMALIZED_WORD_PATTERN)
        shingle_sizes = np.minimum(words.counts, self.shingle_words)
        shingle_counts = np.where(
            shingle_sizes > 0, words.counts - shingle_sizes + 1, 0
        )
        starts = concat_ranges(words.offsets[:-1], shingle_counts)
        plain = RollingHash(words.hashes()).at(
            starts, np.repeat(shingle_sizes, shingle_counts)
        )
        _, occurrence_indices = find_duplicates(
            plain + mix(lengths_to_parent_indices(shingle_counts))
        )
        labelled = mix(plain + occurrence_indices.view(np.uint64))
        return [
            Shingles(plain[start:end], labelled[start:end])
            for start, end in pairwise(lengths_to_offsets(shingle_counts))
        ]

    def sketches(self, shingles: Shingles) -> np.ndarray:
        """Return a text's sketch hashes, or an empty array if it has no words.

        Each sketch ranks the labelled shingles with a different hash function, selects the lowest
        ``sketch_size`` and combines them in text order.
        """
        if not len(shingles.plain):
            return np.zeros(0, np.int64)
        sketches = mix(np.arange(self.n_sketches)) | 1
        batch_size = max(1, _MAX_VALUES_PER_BATCH // len(shingles.plain))
        min_positions = [
            self._lowest_places(
                np.outer(sketches[start : start + batch_size], shingles.labelled)
            )
            for start in range(0, self.n_sketches, batch_size)
        ]
        for positions in np.sort(np.hstack(min_positions), axis=0):
            sketches = (sketches ^ shingles.plain[positions]) * np.uint64(
                GOLDEN_RATIO_64
            )
        return sketches.view(np.int64)

    @property
    def edit_share(self) -> float:
        """Maximum edit distance of near duplicates, as a fraction of their total shingle count."""
        return (1 - self.threshold) / (1 + self.threshold)

    def max_edits(self, m: np.ndarray | int, n: int) -> np.ndarray:
        """Return the maximum edit distance for near duplicates with ``m`` and ``n`` shingles."""
        return np.floor((m + n) * self.edit_share + ROUNDING_TOLERANCE).astype(np.int64)

    def least_overlap(self, m: np.ndarray | int, n: int) -> np.ndarray:
        """Return the minimum shingle overlap for near duplicates with ``m`` and ``n`` shingles."""
        return np.maximum(m, n) - self.max_edits(m, n)

    def are_similar(self, left: Shingles, right: Shingles) -> bool:
        """Return whether two texts meet the threshold, skipping alignment if overlap is too low."""
        lengths = len(left.plain), len(right.plain)
        shared_shingles = np.intersect1d(
            left.labelled, right.labelled, assume_unique=True
        )
        if len(shared_shingles) < self.least_overlap(*lengths):
            return False
        return is_within_edit_distance(
            left.plain, right.plain, int(self.max_edits(*lengths))
        )

    def _lowest_places(self, hashes: np.ndarray) -> np.ndarray:
        """Return the positions of each row's smallest values, with one column per input row."""
        row_indices = np.arange(len(hashes))
        positions = np.empty(
            (min(self.sketch_size, hashes.shape[1]), len(row_indices)), np.int64
        )
        for min_positions in positions:
            hashes.argmin(axis=1, out=min_positions)
            hashes[row_indices, min_positions] = np.iinfo(np.uint64).max
        return positions
