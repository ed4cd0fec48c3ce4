"""Remove every passage that occurs more than once in a corpus by hashing sliding word windows."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tieout.llm.arrays import HASH_MULTIPLIERS, RollingHash, merge_spans, sum_by_group
from tieout.llm.documents import apply_text_udf, unpack_rows
from tieout.llm.repeats import (
    SPANS_TYPE,
    Corpus,
    Fingerprints,
    flatten_spans,
    find_repeated_spans,
)
from tieout.llm.texts import Texts, to_list_array, to_struct_array
from tieout.sources.workspace import ScratchSpace

_TYPICAL_WORD_BYTES = 6


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove repeated passages, adding ``n_words``, ``n_removed``, ``removed_spans`` and ``kept_text``.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    is part of ``window`` consecutive words that also occur at another position, in the same or
    another document. All occurrences are removed, so no tie-breaking is needed and duplicate rows
    count as repeats of each other. ``removed_spans`` holds maximal, zero-based, half-open intervals
    of word indices. ``kept_text`` is the text without those words and their trailing whitespace.
    Text shorter than the window is unchanged, and null text becomes an empty string.

    Windows are compared using two Rabin-Karp hashes: one selects a fixed-size bucket, and the other
    is a 64-bit fingerprint within it. The false positive rate is about 1 in 10**13 per window.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    corpus = Corpus(docs)
    repeats_df = find_repeated_spans(
        corpus.texts,
        partial(_hash_windows, window=window),
        corpus.n_bytes // _TYPICAL_WORD_BYTES,
    )
    repeats_df = ScratchSpace(docs.sparkSession, "passages").table(
        "repeats", repeats_df
    )
    dedup_col = apply_text_udf(
        partial(_remove_repeated_windows, window=window),
        f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept binary",
        col("row.text"),
        "spans",
    )
    deduped_df = (
        corpus.with_spans(repeats_df)
        .select("row", dedup_col.alias("cut"))
        .select("row", "cut.*")
    )
    kept_text = col("kept").cast("string")
    return unpack_rows(
        deduped_df, "n_words", "n_removed", "removed_spans", kept_text=kept_text
    )


def _hash_windows(texts: Texts, window: int) -> Fingerprints:
    words = texts.split()
    word_hashes = words.hashes()
    text_indices, starts = words.windows(window)
    hashes, bucket_hashes = (
        RollingHash(word_hashes, base).at(starts, window) for base in HASH_MULTIPLIERS
    )
    return Fingerprints(
        hashes,
        bucket_hashes,
        text_indices,
        starts - words.offsets[text_indices],
        np.ones(len(starts), np.int32),
    )


def _remove_repeated_windows(
    texts: Texts, repeats: pa.ListArray, window: int
) -> pa.StructArray:
    """Remove repeated word windows from each text. ``repeats`` holds spans of their start indices."""
    words = texts.split()
    text_indices, starts, ends = flatten_spans(repeats)
    text_indices, starts, ends = merge_spans(text_indices, starts, ends + window - 1)

    word_starts = np.append(words.starts, len(texts.data))
    byte_starts = word_starts[words.offsets[text_indices] + starts]
    byte_ends = np.minimum(
        word_starts[words.offsets[text_indices] + ends], texts.offsets[text_indices + 1]
    )
    return to_struct_array(
        n_words=words.counts,
        n_removed=sum_by_group(text_indices, ends - starts, len(texts)),
        removed_spans=to_list_array(
            sum_by_group(text_indices, None, len(texts)),
            to_struct_array(start=starts, end=ends),
        ),
        kept=texts.without(byte_starts, byte_ends).to_arrow(),
    )
