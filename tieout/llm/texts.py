"""Flat byte and token arrays for chunks of text, with conversion to and from Arrow."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tieout.llm.arrays import (
    hash_slices,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    sum_by_group,
)

CHUNK_BYTES = 1 << 20

# Word patterns that behave the same on characters and UTF-8 bytes. The first matches anything
# between ASCII whitespace; the second matches runs of digits, lowercase letters and non-ASCII.
WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NORMALIZED_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Texts:
    """Byte strings in one contiguous buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Create a view of an Arrow string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each text."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def owners_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the given positions in ``data``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def matching(self, pattern: str) -> np.ndarray:
        """Return a boolean mask of the bytes that match the character class ``pattern``."""
        match = re.compile(pattern.encode()).match
        lookup_table = bytes(match(bytes([value])) is not None for value in range(256))
        return np.frombuffer(self.data.tobytes().translate(lookup_table), bool)

    def lower(self) -> Texts:
        """Return the texts with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def split(self, pattern: str = WHITESPACE_WORD_PATTERN) -> Tokens:
        """Tokenize each text into maximal runs of bytes matching the character class ``pattern``."""
        in_token = self.matching(pattern)
        continues_token = np.zeros(len(in_token) + 1, bool)
        continues_token[1:-1] = in_token[1:] & in_token[:-1]
        continues_token[self.offsets] = False
        starts = np.flatnonzero(in_token & ~continues_token[:-1])
        ends = np.flatnonzero(in_token & ~continues_token[1:]) + 1
        return Tokens(self.data, starts, ends, np.searchsorted(starts, self.offsets))

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Extract each of the given byte ranges of ``data`` as a separate text."""
        return Texts(
            self.data[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Return the texts with the given byte ranges of ``data`` removed.

        The ranges must be disjoint and non-empty, and must not cross text boundaries.
        """
        deltas = np.zeros(len(self.data) + 1, np.int8)
        deltas[starts] += 1
        deltas[ends] -= 1
        n_removed = sum_by_group(self.owners_at(starts), ends - starts, len(self))
        keep_mask = np.cumsum(deltas[:-1], dtype=np.int8) == 0
        return Texts(self.data[keep_mask], lengths_to_offsets(self.lengths - n_removed))


@dataclass(frozen=True)
class Tokens:
    """The words or lines of a chunk. Text ``i`` contains tokens ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each token."""
        return lengths_to_parent_indices(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        return hash_slices(self.data, self.starts, self.ends)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first token index of every ``length``-token window within a text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return lengths_to_parent_indices(counts), concat_ranges(
            self.offsets[:-1], counts
        )


def iter_chunk_slices(
    column: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of a text column, each at most ``max_bytes`` or one oversized text."""
    offsets = Texts.of(column).offsets
    start = 0
    while start < len(column):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield the rows of ``batches`` and their ``text`` column in chunks of about ``max_bytes``."""
    for batch in batches:
        for bounds in iter_chunk_slices(batch["text"], max_bytes):
            yield batch[bounds], Texts.of(batch["text"][bounds])


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(np.full(len(matrix), matrix.shape[1]), matrix.ravel())
