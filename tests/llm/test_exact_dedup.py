"""Tests for exact deduplication of repeated word windows and previously seen byte strings."""

from collections import Counter
from contextlib import contextmanager
from hashlib import sha256

import numpy as np
import pytest

from tests.llm import corpora
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    random_text,
    whitespace_tokens,
    contiguous_spans,
    windows,
)
from tests.support import assert_same_rows, setting
from tieout.llm.queries import seen_strings
from tieout.llm.repeats import FAN_OUT_CONF, FINGERPRINTS_PER_BUCKET_CONF
from tieout.llm.substring_dedup import remove_repeated_passages
from tieout.llm.suffix_dedup import _compute_anchors, remove_seen_strings


def brute_force_remove_repeated_windows(rows, length):
    counts = Counter(
        w for _, text in rows for w in windows(whitespace_tokens(text), length)
    )
    for doc_id, text in rows:
        words = whitespace_tokens(text)
        starts = [
            i for i, window in enumerate(windows(words, length)) if counts[window] > 1
        ]
        removed_positions = {start + i for start in starts for i in range(length)}
        kept_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield doc_id, text, len(words), len(removed_positions), contiguous_spans(
            removed_positions
        ), kept_words


def brute_force_remove_seen_strings(rows, length):
    ranked_docs = [
        (2**63 if i is None else i, (text or "").encode()) for i, text in rows
    ]
    min_ranks = {
        w: rank
        for rank, data in sorted(ranked_docs, reverse=True)
        for w in windows(data, length)
    }
    for row, (rank, data) in zip(rows, ranked_docs):
        starts = [
            i
            for i, substring in enumerate(windows(data, length))
            if min_ranks[substring] < rank
        ]
        removed_positions = {start + i for start in starts for i in range(length)}
        kept_bytes = bytes(
            byte for i, byte in enumerate(data) if i not in removed_positions
        )
        yield *row, len(data), len(removed_positions), contiguous_spans(
            removed_positions
        ), kept_bytes


def collect_with_kept_words(result):
    return [(*row[:-1], whitespace_tokens(row.kept_text)) for row in result.collect()]


@contextmanager
def several_hops(spark):
    with setting(spark, FINGERPRINTS_PER_BUCKET_CONF, "1500"), setting(
        spark, FAN_OUT_CONF, "3"
    ):
        yield


@pytest.mark.parametrize("window", [1, 35])
def test_repeated_windows_match_brute_force_on_edge_cases(frame, window):
    rows = corpora.make_edge_case_rows()
    result = remove_repeated_passages(frame(DOCUMENTS_SCHEMA, *rows), window)
    assert_same_rows(
        collect_with_kept_words(result),
        brute_force_remove_repeated_windows(rows, window),
    )


def test_repeated_windows_match_brute_force_with_multi_stage_shuffle(spark, frame):
    rows = list(
        enumerate(
            [*corpora.make_overlapping_texts(5, 300), *[random_text(6, 12)] * 150]
        )
    )
    with several_hops(spark):
        result = remove_repeated_passages(
            frame(DOCUMENTS_SCHEMA, *rows).repartition(11), 12
        )
    assert_same_rows(
        collect_with_kept_words(result), brute_force_remove_repeated_windows(rows, 12)
    )


def test_passage_removal_preserves_remaining_whitespace(frame):
    docs = frame(
        DOCUMENTS_SCHEMA,
        (1, "head\n a b\tc  tail\n"),
        (2, "x\ta b c\n"),
        (3, "a b"),
        (4, "c"),
    )
    assert_same_rows(
        remove_repeated_passages(docs, 3).select("doc_id", "kept_text"),
        [(1, "head\n tail\n"), (2, "x\t"), (3, "a b"), (4, "c")],
    )


@pytest.mark.parametrize("length, shard_bytes", [(50, 1 << 18), (50, 300), (8, 2000)])
def test_seen_strings_match_brute_force_on_edge_cases_at_any_shard_size(
    frame, length, shard_bytes
):
    rows = corpora.make_edge_case_rows(1)
    result = remove_seen_strings(frame(DOCUMENTS_SCHEMA, *rows), length, shard_bytes)
    assert_same_rows(result, brute_force_remove_seen_strings(rows, length))


def test_high_frequency_substring_is_deduplicated_across_shards(spark, frame):
    shared_text = random_text(7, 14)
    texts = [
        f"{random_text(i, 3)} {shared_text * (i % 3 == 1)} {random_text(-i, 3)}"
        for i in range(100, 700)
    ]
    rows = list(enumerate(texts))
    with several_hops(spark), setting(spark, "spark.sql.adaptive.enabled", "false"):
        result = remove_seen_strings(frame(DOCUMENTS_SCHEMA, *rows), 50, 1000)
    assert_same_rows(result, brute_force_remove_seen_strings(rows, 50))


@pytest.mark.parametrize("n_shards", [6, 14])
def test_substring_repeated_within_later_document_is_kept_only_in_earliest(
    frame, n_shards
):
    # Synthetic data: each segment is pseudorandom hex digits around one 24-byte anchor with a low hash.
    text = random_text(9, 2000).encode()
    offset = _compute_anchors(np.frombuffer(text, np.uint8), 50).argmin()
    anchor = text[offset + 26 : offset + 50].decode()

    def make_segment(*seeds):
        return anchor.join(
            sha256(str(seed).encode()).hexdigest()[:26] for seed in seeds
        )

    # Two segments fill a shard. The rare substring is in the last three shards, twice in the final one.
    last_id = 2 * (n_shards - 1)
    texts = [
        make_segment("rare" if i in (last_id - 4, last_id - 2) else i, -i - 1)
        for i in range(last_id)
    ]
    rows = list(
        enumerate(
            [*texts, make_segment("rare", "once") + make_segment("rare", "twice")]
        )
    )
    result = remove_seen_strings(frame(DOCUMENTS_SCHEMA, *rows), 50, 2 * len(texts[0]))
    assert_same_rows(result, brute_force_remove_seen_strings(rows, 50))


def test_matches_respect_document_boundaries_and_minimum_length(frame):
    text = random_text(8, 40)
    rows = [
        (1, text[:49]),
        (2, text[49:98]),
        (3, text),
        (4, text[10:59]),
        (5, text[10:60]),
    ]
    result = remove_seen_strings(frame(DOCUMENTS_SCHEMA, *rows).coalesce(1))
    assert_same_rows(
        result.filter("n_removed > 0").select("doc_id", "n_removed"), [(5, 50)]
    )


def test_seen_strings_report_matches_brute_force(spark, tiny_dir):
    rows = corpora.read_table_rows(tiny_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, n_bytes, n_removed, len(spans), sha256(kept_bytes).hexdigest())
        for doc_id, _, n_bytes, n_removed, spans, kept_bytes in brute_force_remove_seen_strings(
            rows, 50
        )
    ]
    assert_same_rows(seen_strings(spark, tiny_dir), expected)


def test_rejects_invalid_lengths(frame):
    with pytest.raises(ValueError):
        remove_repeated_passages(frame(DOCUMENTS_SCHEMA), 0)
    with pytest.raises(ValueError):
        remove_seen_strings(frame(DOCUMENTS_SCHEMA), 7)
