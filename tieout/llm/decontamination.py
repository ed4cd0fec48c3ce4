"""Benchmark contamination detection for training documents, using winnowing.

Documents and benchmark items are fingerprinted by selecting the k-gram with the minimum hash in
each window of words (Schleimer, Wilkerson and Aiken, 2003). A shared window therefore produces the
same fingerprint at the same offset on both sides. The two sides are joined on the fingerprint, and
each match is extended using the context words stored with it.

Before the join, a fixed-size bitmap filters out document fingerprints that cannot be in the
benchmark. A larger benchmark only raises the false positive rate of this filter, so the benchmark
never has to fit on one machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from tieout.llm.arrays import RollingHash, mix, sliding_min
from tieout.llm.documents import (
    find_hot_document_keys,
    null_safe_id,
    pack_rows,
    apply_text_udf,
    text_bytes,
    unpack_rows,
)
from tieout.llm.texts import (
    NORMALIZED_WORD_PATTERN,
    Texts,
    iter_text_chunks,
    matrix_to_list_array,
)
from tieout.operators.skew import salted_join
from tieout.sources.workspace import ScratchSpace

_BITMAP_BYTES = 1 << 22
_DOC_KEY = ["id", "version"]
_FINGERPRINT_SCHEMA = (
    "fingerprint long, start long, end long, before array<long>, after array<long>"
)
# Padding values for out-of-bounds context words. They differ by side so padding never matches.
_OUTSIDE_DOCUMENT, _OUTSIDE_ITEM = 0, 1


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 6
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated`` to ``docs``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A word is a hit
    if it is part of ``window`` consecutive words that also occur in a benchmark item; shorter items
    must match in full. There are no false negatives. ``hit_spans`` holds the maximal runs of hit
    words as zero-based, end-exclusive ranges, and ``item_ids`` the sorted, distinct matching ids.

    Null texts and texts without words produce no hits on either side. Duplicate rows get the same
    result. An item with a null id still produces hits but is omitted from ``item_ids``.

    Args:
        benchmark: The benchmark items, with columns ``item_id`` and ``text``.
        gram: Number of words per fingerprint, at most ``window``. It does not affect the result:
            smaller values produce fewer fingerprints but more spurious candidate matches.
    """
    n_words = apply_text_udf(
        lambda texts: pa.array(_TokenizedChunk(texts).counts), "long", "text"
    )
    hits = _find_benchmark_hits(docs, benchmark, window, gram)
    packed_df = pack_rows(docs, **_key(), n_words=n_words)
    return unpack_rows(
        salted_join(
            packed_df,
            hits,
            _DOC_KEY,
            "left",
            find_hot_document_keys(packed_df, _DOC_KEY),
        ),
        "n_words",
        n_hit=coalesce("n_hit", lit(0)),
        hit_spans=coalesce("hit_spans", array()),
        item_ids=coalesce("item_ids", array()),
        contaminated=col("n_hit").isNotNull(),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 6
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`find_contamination` would flag as contaminated."""
    hits = _find_benchmark_hits(docs, benchmark, window, gram)
    packed_df = pack_rows(docs, **_key())
    return unpack_rows(
        salted_join(
            packed_df,
            hits,
            _DOC_KEY,
            "left_anti",
            find_hot_document_keys(packed_df, _DOC_KEY),
        )
    )


def _key() -> dict[str, Column]:
    return {"id": null_safe_id(), "version": xxhash64(text_bytes())}


def _find_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> DataFrame:
    """Return the document key and ``n_hit, hit_spans, item_ids`` for each contaminated document."""
    if not 1 <= gram <= window:
        raise ValueError("a fingerprint has from one word up to a whole window")
    spark = docs.sparkSession
    scratch = ScratchSpace(spark, "contamination")

    items = benchmark.select("item_id", text_bytes().alias("text"))
    schema = f"item_id {items.dtypes[0][1]}, {_FINGERPRINT_SCHEMA}"
    items = scratch.table(
        "items",
        items.mapInArrow(partial(_fingerprint_benchmark_items, window, gram), schema),
    )
    full_match_lengths = items.filter(size("before") == 0).select(
        col("end") - col("start")
    )
    short_lengths = [
        n for (n,) in full_match_lengths.distinct().collect() if n < window
    ]
    bitmap = spark.sparkContext.broadcast(_build_fingerprint_bitmap(items))

    probes = pack_rows(docs, **_key(), text=text_bytes()).drop("row")
    probes = probes.mapInArrow(
        partial(_fingerprint_documents, window, gram, short_lengths, bitmap),
        f"id long, version long, {_FINGERPRINT_SCHEMA}",
    )
    item_fingerprints = items.select(
        "fingerprint", struct("item_id", "before", "after").alias("item")
    )
    candidates = salted_join(
        scratch.table("probes", probes),
        item_fingerprints.distinct(),
        "fingerprint",
        "inner",
    )
    hits = scratch.table("hits", _aggregate_hits_by_document(_extend_hits(candidates)))
    scratch.discard("items", "probes")
    bitmap.destroy()
    return hits


class _TokenizedChunk:
    """A chunk of texts tokenized into words, with methods to fingerprint them."""

    def __init__(self, texts: Texts):
        self._words = texts.lower().split(NORMALIZED_WORD_PATTERN)
        self.counts, self.offsets = self._words.counts, self._words.offsets

    @cached_property
    def _hashes(self) -> np.ndarray:
        return self._words.hashes()

    @cached_property
    def _rolling(self) -> RollingHash:
        return RollingHash(self._hashes)

    def grams(self, length: int) -> np.ndarray:
        """Return the start position of every k-gram of ``length`` words."""
        return self._words.windows(length)[1]

    def winnowed(self, gram: int, window: int) -> np.ndarray:
        """Return the start of each k-gram with the minimum hash in some window, including ties."""
        starts = self.grams(gram)
        grams_per_window = window - gram + 1
        hashes = np.zeros(len(self._hashes), np.uint64)
        hashes[starts] = self._rolling.at(starts, gram)
        window_starts = self.grams(window)
        window_mins = np.zeros(len(hashes) + grams_per_window - 1, np.uint64)
        window_mins[window_starts + grams_per_window - 1] = sliding_min(
            hashes, grams_per_window
        )[window_starts]
        max_window_mins = ~sliding_min(~window_mins, grams_per_window)
        return starts[max_window_mins[starts] == hashes[starts]]

    def fingerprints(self, starts: np.ndarray, gram: int, window: int) -> np.ndarray:
        """Hash the k-grams at ``starts``, salted with the window length."""
        return mix(self._rolling.at(starts, gram) + np.uint64(window)).view(np.int64)

    def describe(
        self,
        keys: pa.RecordBatch,
        starts: np.ndarray,
        gram: int,
        window: int,
        pad_value: int,
    ) -> pa.RecordBatch:
        """Build one fingerprint row per k-gram, with its text's ``keys`` and context word hashes.

        The context covers every word that can share a window with the k-gram, nearest first.
        """
        text_indices = np.searchsorted(self.offsets, starts, "right") - 1
        text_starts = self.offsets[text_indices]
        text_ends = self.offsets[text_indices + 1]

        def get_context_hashes(relative_offsets: np.ndarray) -> pa.ListArray:
            positions = starts[:, None] + relative_offsets
            in_bounds = (positions >= text_starts[:, None]) & (
                positions < text_ends[:, None]
            )
            hashes = self._hashes.view(np.int64)[positions * in_bounds]
            return matrix_to_list_array(np.where(in_bounds, hashes, pad_value))

        context_offsets = np.arange(window - gram)
        columns = {
            name: keys[name].take(text_indices) for name in keys.column_names
        } | {
            "fingerprint": self.fingerprints(starts, gram, window),
            "start": starts - text_starts,
            "end": starts - text_starts + gram,
            "before": get_context_hashes(-1 - context_offsets),
            "after": get_context_hashes(gram + context_offsets),
        }
        return pa.record_batch(columns)


def _fingerprint_benchmark_items(
    window: int, gram: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the winnowed fingerprints of each item. Items shorter than a window are hashed whole."""
    for batch, texts in iter_text_chunks(batches):
        chunk = _TokenizedChunk(texts)
        keys = batch.drop_columns("text")
        yield chunk.describe(
            keys, chunk.winnowed(gram, window), gram, window, _OUTSIDE_ITEM
        )
        for n in range(1, window):
            yield chunk.describe(
                keys, chunk.offsets[:-1][chunk.counts == n], n, n, _OUTSIDE_ITEM
            )


def _fingerprint_documents(
    window: int,
    gram: int,
    short_lengths: Sequence[int],
    bitmap: Broadcast,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the document fingerprints that pass the benchmark bitmap filter.

    Fingerprints cover the winnowed k-grams and every n-gram whose length is in ``short_lengths``.
    """
    for batch, texts in iter_text_chunks(batches):
        chunk, keys = _TokenizedChunk(texts), batch.drop_columns("text")
        gram_specs = [(chunk.winnowed(gram, window), gram, window)]
        gram_specs += [(chunk.grams(n), n, n) for n in short_lengths]
        for starts, *lengths in gram_specs:
            fingerprints = chunk.fingerprints(starts, *lengths)
            in_bitmap = (
                bitmap.value[(fingerprints >> 3) & (_BITMAP_BYTES - 1)]
                >> (fingerprints & 7)
                & 1
            )
            yield chunk.describe(
                keys, starts[in_bitmap == 1], *lengths, _OUTSIDE_DOCUMENT
            )


def _build_fingerprint_bitmap(items: DataFrame) -> np.ndarray:
    """Build a bitmap of ``_BITMAP_BYTES`` bytes with the bit for each benchmark fingerprint set."""
    bit_index = pmod("fingerprint", lit(8 * _BITMAP_BYTES))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    nonzero_blocks = (
        items.groupBy(shiftright(bit_index, 6)).agg(bit_or(bit_mask)).toArrow()
    )
    bitmap = np.zeros(_BITMAP_BYTES // 8, "<i8")
    bitmap[nonzero_blocks[0].to_numpy()] = nonzero_blocks[1].to_numpy()
    return bitmap.view(np.uint8)


def _extend_hits(candidates: DataFrame) -> DataFrame:
    """Extend candidates over matching context; emit a row per word for those spanning a window."""

    def count_matching_words(side: str) -> Column:
        matches = zip_with(
            side, f"item.{side}", lambda doc_word, item_word: doc_word == item_word
        )
        return array_position(array_append(matches, False), False) - 1

    n_before = count_matching_words("before")
    n_after = count_matching_words("after")
    positions = sequence(col("start") - n_before, col("end") + n_after - 1)
    return candidates.filter(n_before + n_after >= size("before")).select(
        *_DOC_KEY, "item.item_id", explode(positions).alias("word")
    )


def _aggregate_hits_by_document(hit_words: DataFrame) -> DataFrame:
    """Aggregate hit words into a count, spans and item ids for each document.

    The collected sets are bounded by the document length and the number of benchmark items.
    """
    positions = col("words")
    span_starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    spans = zip_with(
        span_starts,
        inclusive_ends,
        lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
    )
    return (
        hit_words.groupBy(*_DOC_KEY)
        .agg(
            sort_array(collect_set("word")).alias("words"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        .withColumns({"n_hit": size(positions).cast("long"), "hit_spans": spans})
        .drop("words")
    )
