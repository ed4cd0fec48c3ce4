"""Use suffix arrays to remove byte strings that already occur in an earlier document.

Sharding by whole document would require merging every pair of shards, so text is partitioned by
content instead. A string's *anchor* (minimizer) is the minimum hash among its substrings of about
half its length, so equal strings have the same anchor and adjacent strings usually share one.

1. Filter out strings whose anchor occurs only once in the corpus, since they cannot be duplicates.
2. Split the remaining text into pieces with one anchor each, sort them by anchor, and group them
   into fixed-size shards. A frequent anchor spans several shards on several machines.
3. Group equal strings within each shard using its suffix and longest common prefix (LCP) arrays.
   Remove all occurrences except those in each group's earliest document.
4. Only a shard's first and last anchors can also appear in another shard. Merge their remaining
   strings, still in suffix order, across shards using binary search.

Hashes are used only for partitioning. Every removal is verified by a byte-for-byte comparison.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, pmod, xxhash64

from tieout.llm.arrays import (
    GOLDEN_RATIO_64,
    LANE_BYTES,
    changes,
    read_uint64_lanes,
    merge_spans,
    mix,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
    sliding_min,
    sum_by_group,
)
from tieout.llm.documents import MAX_ID, apply_text_udf, unpack_rows
from tieout.llm.repeats import (
    DOC_KEY,
    SPANS_TYPE,
    Corpus,
    Fingerprints,
    flatten_spans,
    merge_document_spans,
    find_repeated_spans,
)
from tieout.llm.suffix_array import (
    MAX_SHARD_BYTES,
    SortedStrings,
    build_suffix_array,
    compute_lcp_array,
    merge_sorted,
)
from tieout.llm.texts import Texts, iter_text_chunks, to_list_array, to_struct_array
from tieout.operators.skew import find_hot_keys, salted_join
from tieout.sources.workspace import ScratchSpace

_CACHED_STRINGS = 1 << 14
_MAX_PIECE_STRINGS = 30
_STRINGS_PER_MERGE = 1_000
_POSITION_SCHEMA = "id long, version long, start long"
_RUN_SCHEMA = f"{_POSITION_SCHEMA}, length long"


def remove_seen_strings(
    docs: DataFrame, length: int = 50, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Deduplicate substrings, adding ``n_bytes``, ``n_removed``, ``removed_spans`` and ``kept_bytes``.

    A UTF-8 byte is removed if it is part of a ``length``-byte string that also occurs in a document
    with a smaller ``doc_id``. ``removed_spans`` holds maximal, zero-based, half-open intervals of
    removed bytes. A removal may split a character, so the remaining text is returned as binary.

    Repeats within a document, or between rows with the same ``doc_id``, are kept. Null ids sort
    last. Nothing is removed from text that is null or shorter than ``length``.

    Args:
        shard_bytes: Maximum bytes of text per shard. Bounds memory use without affecting the result.
    """
    if not LANE_BYTES <= length <= shard_bytes <= MAX_SHARD_BYTES - _MAX_PIECE_STRINGS:
        raise ValueError(
            f"need {LANE_BYTES} <= length <= shard_bytes, and shards under 2 MiB"
        )
    corpus = Corpus(docs)
    scratch = ScratchSpace(docs.sparkSession, "suffixes")

    strings_per_anchor = (length - _anchor_bytes(length)) // 2 + 1
    candidates_df = find_repeated_spans(
        corpus.texts,
        partial(_compute_fingerprints, length=length),
        corpus.n_bytes // strings_per_anchor,
    )
    span_texts_df = corpus.texts_under(
        scratch.table("suspects", candidates_df)
    ).mapInArrow(
        partial(_extract_span_texts, length=length), f"{_POSITION_SCHEMA}, text binary"
    )
    shard_results_df = (
        scratch.table("stretches", span_texts_df)
        .mapInArrow(
            partial(_split_span_texts, length=length),
            f"{_POSITION_SCHEMA}, anchor long, text binary",
        )
        .orderBy("anchor", *DOC_KEY, "start")
        .mapInArrow(
            partial(_search_shards, length=length, shard_bytes=shard_bytes),
            f"{_RUN_SCHEMA}, anchor long, shard long, rank long, string binary",
        )
    )
    shard_results_df = scratch.table("searched", shard_results_df)
    intra_shard_df = shard_results_df.filter(col("string").isNull()).select(
        *DOC_KEY, "start", "length"
    )
    cross_shard_df = scratch.table(
        "across",
        _find_cross_shard_duplicates(
            shard_results_df.filter(col("string").isNotNull())
        ),
    )
    duplicates_df = intra_shard_df.unionByName(cross_shard_df)
    duplicate_spans_df = scratch.table(
        "seen", merge_document_spans(duplicates_df, duplicates_df.count())
    )
    scratch.discard("suspects", "stretches", "searched", "across")

    dedup_col = apply_text_udf(
        partial(_remove_duplicate_substrings, length=length),
        f"n_bytes long, n_removed long, removed_spans {SPANS_TYPE}, kept_bytes binary",
        col("row.text"),
        "spans",
    )
    deduped_df = (
        corpus.with_spans(duplicate_spans_df)
        .select("row", dedup_col.alias("cut"))
        .select("row", "cut.*")
    )
    return unpack_rows(deduped_df, *deduped_df.columns[1:])


def _anchor_bytes(length: int) -> int:
    return max(1, length // 2 // LANE_BYTES) * LANE_BYTES


def _compute_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Compute the anchor of the string at each position, in blocks that fit in the CPU cache."""
    lanes = read_uint64_lanes(data)
    width = _anchor_bytes(length)
    anchors = np.empty(max(0, len(data) - length + 1), np.uint64)
    for start in range(0, len(anchors), _CACHED_STRINGS):
        block = anchors[start : start + _CACHED_STRINGS]
        hashes = np.zeros(len(block) + length - width, np.uint64)
        for offset in range(start, start + width, LANE_BYTES):
            hashes ^= hashes >> 32
            hashes += lanes[offset : offset + len(hashes)]
            hashes *= np.uint64(GOLDEN_RATIO_64)
        block[:] = sliding_min(hashes, length - width + 1)
    return anchors


def _compute_fingerprints(texts: Texts, length: int) -> Fingerprints:
    """Return one fingerprint per run of consecutive strings with the same anchor."""
    anchors = _compute_anchors(texts.data, length)
    is_run_start = changes(anchors)
    boundaries = np.concatenate([texts.offsets, texts.offsets - length + 1])
    is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(is_run_start))]] = (
        True
    )
    starts, counts = find_runs(is_run_start)
    text_indices = texts.owners_at(starts)
    in_bounds = starts + length <= texts.offsets[text_indices + 1]
    starts = starts[in_bounds]
    counts = counts[in_bounds]
    text_indices = text_indices[in_bounds]
    hashes = mix(anchors[starts])
    return Fingerprints(
        hashes, hashes, text_indices, starts - texts.offsets[text_indices], counts
    )


def _take_document_keys(
    rows: pa.RecordBatch, indices: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: rows[name].to_numpy()[indices] for name in DOC_KEY}


def _extract_span_texts(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Extract the text covered by the strings that start in each span."""
    for rows, texts in iter_text_chunks(batches):
        text_indices, starts, ends = flatten_spans(rows["spans"])
        text_offsets = texts.offsets[text_indices]
        text = texts.slices(
            text_offsets + starts, text_offsets + ends + length - 1
        ).to_arrow()
        yield pa.record_batch(
            _take_document_keys(rows, text_indices) | {"start": starts, "text": text}
        )


def _split_span_texts(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Split span texts into overlapping pieces so that each string is in exactly one piece."""
    for rows, texts in iter_text_chunks(batches, 1 << 18):
        fingerprints = _compute_fingerprints(texts, length)
        # Cap the piece size, since periodic text can have the same anchor for its entire length.
        n_pieces = -(-fingerprints.lengths // _MAX_PIECE_STRINGS)
        run_indices = lengths_to_parent_indices(n_pieces)
        piece_offsets = concat_ranges(0, n_pieces) * _MAX_PIECE_STRINGS
        n_strings = np.minimum(
            fingerprints.lengths[run_indices] - piece_offsets, _MAX_PIECE_STRINGS
        )
        text_indices = fingerprints.owners[run_indices]
        starts = fingerprints.starts[run_indices] + piece_offsets
        buffer_starts = texts.offsets[text_indices] + starts
        pieces = {
            "start": rows["start"].to_numpy()[text_indices] + starts,
            "anchor": fingerprints.hashes[run_indices].view(np.int64),
            "text": texts.slices(
                buffer_starts, buffer_starts + n_strings + length - 1
            ).to_arrow(),
        }
        yield pa.record_batch(_take_document_keys(rows, text_indices) | pieces)


def _search_shards(
    batches: Iterable[pa.RecordBatch], length: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    for chunk_index, (rows, pieces) in enumerate(
        iter_text_chunks(batches, shard_bytes)
    ):
        yield from _search_shard(
            rows, pieces, length, partition_id << 32 | chunk_index
        ).to_batches()


def _search_shard(
    rows: pa.RecordBatch, pieces: Texts, length: int, shard: int
) -> pa.Table:
    """Return this shard's runs of duplicate strings, plus boundary strings to check across shards."""
    ids = rows["id"].to_numpy()
    anchors = rows["anchor"].to_numpy()
    # Deduplicate identical pieces before building the suffix array, keeping the minimum id of each.
    encoded = rows["text"].dictionary_encode()
    distinct_pieces = Texts.of(encoded.dictionary)
    dictionary_indices = encoded.indices.to_numpy()
    piece_min_ids = np.full(len(distinct_pieces), MAX_ID)
    np.minimum.at(piece_min_ids, dictionary_indices, ids)

    suffix_array = build_suffix_array(distinct_pieces)
    group_starts, group_sizes = find_runs(
        compute_lcp_array(distinct_pieces, suffix_array, length) < length
    )
    ids_by_rank = np.repeat(piece_min_ids, distinct_pieces.lengths)[suffix_array.order]
    group_min_ids = np.repeat(
        np.minimum.reduceat(ids_by_rank, group_starts), group_sizes
    )

    n_strings = pieces.lengths - length + 1
    piece_indices = lengths_to_parent_indices(n_strings)
    string_offsets = concat_ranges(0, n_strings)
    ranks = suffix_array.rank[
        distinct_pieces.offsets[dictionary_indices][piece_indices] + string_offsets
    ]
    is_duplicate = group_min_ids[ranks] < ids[piece_indices]

    def build_run_columns(
        run_starts: np.ndarray, run_lengths: np.ndarray
    ) -> dict[str, np.ndarray]:
        starts = (
            rows["start"].to_numpy()[piece_indices[run_starts]]
            + string_offsets[run_starts]
        )
        return _take_document_keys(rows, piece_indices[run_starts]) | {
            "start": starts,
            "length": run_lengths,
        }

    run_starts, run_lengths = find_runs(changes(is_duplicate, piece_indices))
    duplicate_runs = build_run_columns(
        run_starts[is_duplicate[run_starts]], run_lengths[is_duplicate[run_starts]]
    )

    boundary_indices = np.flatnonzero(
        np.isin(anchors, anchors[[0, -1]])[piece_indices] & ~is_duplicate
    )
    positions = suffix_array.order[ranks[boundary_indices]]
    boundary_strings = build_run_columns(
        boundary_indices, np.ones_like(boundary_indices)
    ) | {
        "anchor": anchors[piece_indices[boundary_indices]],
        "shard": np.full(len(boundary_indices), shard),
        "rank": ranks[boundary_indices],
        "string": distinct_pieces.slices(positions, positions + length).to_arrow(),
    }
    return pa.concat_tables(
        [pa.table(duplicate_runs), pa.table(boundary_strings)],
        promote_options="default",
    )


def _find_cross_shard_duplicates(boundary_df: DataFrame) -> DataFrame:
    """Find boundary strings that also occur in an earlier document in another shard.

    Each shard contributes a string to the merge only once, regardless of how often it occurs.
    Anchors with many strings are hash-partitioned by string and merged in several parts.
    """
    split_anchors_df = (
        boundary_df.groupBy("anchor")
        .agg(
            (F.min("shard") < F.max("shard")).alias("is_split"),
            ceil(count("*") / _STRINGS_PER_MERGE).alias("n_parts"),
        )
        .filter("is_split")
    )
    strings_df = boundary_df.select(
        "anchor", "shard", "rank", "string", "id"
    ).distinct()
    duplicates_df = (
        salted_join(
            strings_df,
            split_anchors_df,
            "anchor",
            "inner",
            find_hot_keys(boundary_df, "anchor"),
        )
        .withColumn("part", pmod(xxhash64("string"), "n_parts"))
        .groupBy("anchor", "part")
        .applyInArrow(_merge_shards, "shard long, rank long")
    )
    return boundary_df.join(duplicates_df, ["shard", "rank"], "left_semi").select(
        *DOC_KEY, "start", "length"
    )


def _merge_shards(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("shard", "ascending"), ("rank", "ascending")])
    texts = Texts.of(rows["string"])
    ids = rows["id"].to_numpy()
    strings = texts.data.view(f"S{texts.lengths[0]}")
    shards = rows["shard"].to_numpy()
    # A string has one rank per distinct piece that contains it, but the merge needs it only once.
    # Any copy works, since all copies that survive deduplication within a shard have the same id.
    distinct_indices = np.flatnonzero(changes(shards, strings))
    indices_by_shard = np.split(
        distinct_indices, np.flatnonzero(changes(shards[distinct_indices]))[1:]
    )
    merged = merge_sorted(
        [SortedStrings(strings[indices], ids[indices]) for indices in indices_by_shard]
    )
    is_duplicate = merged.ids[np.searchsorted(merged.strings, strings)] < ids
    return rows.select(["shard", "rank"]).filter(is_duplicate)


def _remove_duplicate_substrings(
    texts: Texts, seen: pa.ListArray, length: int
) -> pa.StructArray:
    """Remove duplicate substrings from each text. ``seen`` holds spans of their start offsets."""
    text_indices, starts, ends = flatten_spans(seen)
    text_indices, starts, ends = merge_spans(text_indices, starts, ends + length - 1)
    text_offsets = texts.offsets[text_indices]
    return to_struct_array(
        n_bytes=texts.lengths,
        n_removed=sum_by_group(text_indices, ends - starts, len(texts)),
        removed_spans=to_list_array(
            sum_by_group(text_indices, None, len(texts)),
            to_struct_array(start=starts, end=ends),
        ),
        kept_bytes=texts.without(text_offsets + starts, text_offsets + ends).to_arrow(),
    )
