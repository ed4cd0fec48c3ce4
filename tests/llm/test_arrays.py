"""Tests for array helpers, suffix arrays and banded alignment against naive implementations."""

import os
import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import whitespace_tokens, contiguous_spans, windows
from tieout.llm import arrays
from tieout.llm.alignment import is_within_edit_distance
from tieout.llm.suffix_array import (
    SortedStrings,
    build_suffix_array,
    compute_lcp_array,
    merge_sorted,
)
from tieout.llm.texts import Texts, iter_chunk_slices

thorough_settings = settings(max_examples=300, deadline=None)
small_int_lists = st.lists(st.integers(0, 3), max_size=60)
small_alphabet_bytes = st.lists(st.sampled_from(b"\x00a\xff"), max_size=40).map(bytes)
periodic_bytes = st.builds(
    lambda unit, n: unit * n, small_alphabet_bytes, st.integers(1, 4)
)


def make_texts(values):
    return Texts.of(pa.array(values, pa.binary()))


def edit_distance(first, second):
    row = np.arange(len(second) + 1)
    offsets, second = row.copy(), np.asarray(second)
    for i, symbol in enumerate(first, 1):
        costs = np.minimum(row[:-1] + (second != symbol), row[1:] + 1)
        row = np.minimum.accumulate(np.append(i, costs) - offsets) + offsets
    return int(row[-1])


@thorough_settings
@given(st.lists(st.text(" \n\x00abé語", max_size=30), max_size=6))
def test_split_respects_text_boundaries_and_hashes_match_only_for_equal_words(values):
    words = make_texts([value.encode() for value in values]).split()
    expected = [word for value in values for word in whitespace_tokens(value)]
    assert [
        bytes(words.data[a:b]).decode() for a, b in zip(words.starts, words.ends)
    ] == expected
    assert list(words.counts) == [len(whitespace_tokens(value)) for value in values]
    hashes = words.hashes()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_chunks_cover_all_texts_and_isolate_oversized_text():
    column = pa.array([b"skipped", b"ab", b"", b"cd", b"x" * 9, b"", b"e"])[1:]
    assert [(chunk.start, chunk.stop) for chunk in iter_chunk_slices(column, 4)] == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]


@thorough_settings
@given(small_int_lists, st.integers(1, 9))
def test_rolling_hashes_and_sliding_minima(values, length):
    symbols = np.array(values, np.uint64)
    expected = windows(values, length)
    hashes = arrays.RollingHash(arrays.mix(symbols)).at(
        np.arange(len(expected)), length
    )
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))
    assert list(arrays.sliding_min(symbols, length)) == list(map(min, expected))


@thorough_settings
@given(small_int_lists)
def test_find_duplicates_flags_repeats_and_counts_prior_occurrences(values):
    is_duplicate, prior_counts = arrays.find_duplicates(np.array(values, np.uint64))
    assert list(is_duplicate) == [values.count(value) > 1 for value in values]
    assert list(prior_counts) == [
        values[:i].count(value) for i, value in enumerate(values)
    ]


@thorough_settings
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30), st.integers(1, 6))))
def test_spans_are_merged_per_document(spans):
    doc_indices, starts, lengths = np.array(spans, np.int64).reshape(-1, 3).T
    expected = [
        (doc_index, *span)
        for doc_index in range(3)
        for span in contiguous_spans(
            {s + i for d, s, n in spans if d == doc_index for i in range(n)}
        )
    ]
    assert (
        list(zip(*arrays.merge_spans(doc_indices, starts, starts + lengths)))
        == expected
    )


@thorough_settings
@given(st.lists(periodic_bytes, max_size=5), st.integers(1, 20), st.booleans())
def test_suffix_and_lcp_arrays_match_brute_force(values, length, with_duplicates):
    values = values * (1 + with_duplicates)
    suffixes = [value[i:] for value in values for i in range(len(value))]
    suffix_array = build_suffix_array(make_texts(values))
    assert list(suffix_array.order) == sorted(
        range(len(suffixes)), key=suffixes.__getitem__
    )

    sorted_suffixes = sorted(suffixes)
    expected = [
        (
            len(os.path.commonprefix([previous, suffix[:length]]))
            if len(suffix) >= length
            else 0
        )
        for previous, suffix in zip([b"", *sorted_suffixes], sorted_suffixes)
    ]
    assert list(compute_lcp_array(make_texts(values), suffix_array, length)) == expected


@thorough_settings
@given(
    st.lists(
        st.dictionaries(small_alphabet_bytes, st.integers(0, 9), min_size=1), min_size=1
    )
)
def test_merge_sorted_deduplicates_strings_and_keeps_lowest_id(shards):
    shards = [
        {key[:3].ljust(3, b"\0"): id_ for key, id_ in shard.items()} for shard in shards
    ]
    columns = [zip(*sorted(shard.items())) for shard in shards]
    merged = merge_sorted(
        [SortedStrings(np.array(s, "S3"), np.array(ids)) for s, ids in columns]
    )
    strings = sorted(set().union(*shards))
    assert merged.strings.tobytes() == b"".join(strings)
    assert list(merged.ids) == [
        min(shard.get(key, 99) for shard in shards) for key in strings
    ]


@thorough_settings
@given(small_int_lists, small_int_lists)
def test_banded_alignment_matches_full_edit_distance(first, second):
    distance = edit_distance(first, second)
    first = np.array(first, np.uint64)
    second = np.array(second, np.uint64)
    assert is_within_edit_distance(first, second, distance)
    assert not is_within_edit_distance(first, second, distance - 1)


def test_alignment_band_widens_for_moved_block():
    rng = random.Random(1)
    first = np.array([rng.randrange(50) for _ in range(900)], np.uint64)
    second = np.roll(first, 130)
    distance = edit_distance(first, second)
    assert is_within_edit_distance(first, second, distance)
    assert not is_within_edit_distance(first, second, distance - 1)
