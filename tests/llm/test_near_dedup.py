"""Tests for near-duplicate clustering and removal."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpora
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    apply_random_edits,
    normalized_tokens,
    random_text,
    windows,
)
from tests.llm.test_arrays import edit_distance
from tests.support import assert_same_rows, setting
from tieout.llm import near_dedup
from tieout.llm.documents import MAX_ID
from tieout.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from tieout.llm.order_minhash import OrderMinHash
from tieout.llm.queries import near_duplicates
from tieout.llm.texts import Texts
from tieout.operators.skew import ROWS_PER_SLICE


def brute_force_duplicate_classes(rows):
    """Return ``(doc_id, class_id, class_size)`` using exact edit distance on all overlapping pairs."""
    shingles = {}
    for _, text in rows:
        words = normalized_tokens(text)
        shingles[text or ""] = list(
            map(hash, windows(words, max(1, min(5, len(words)))))
        )
    counts = {text: Counter(hashes) for text, hashes in shingles.items()}
    labels = {text: text for text in shingles}
    for a, b in combinations(shingles, 2):
        max_length = max(len(shingles[a]), len(shingles[b]))
        overlap = sum(
            min(counts[a][key], counts[b][key])
            for key in counts[a].keys() & counts[b].keys()
        )
        if labels[a] == labels[b] or 2 * overlap <= max_length:
            continue
        distance = edit_distance(shingles[a], shingles[b])
        if 5 * 2 * distance <= len(shingles[a]) + len(shingles[b]) + distance:
            labels = {
                text: labels[a] if label == labels[b] else label
                for text, label in labels.items()
            }
    assignments = [(MAX_ID if i is None else i, labels[text or ""]) for i, text in rows]
    min_ids = {label: i for i, label in sorted(assignments, reverse=True)}
    sizes = Counter(label for _, label in assignments)
    return [
        (row[0], min_ids[label], sizes[label])
        for row, (_, label) in zip(rows, assignments)
    ]


def compute_duplicate_classes(docs, **settings):
    return cluster_near_duplicates(docs, OrderMinHash(**settings)).drop(
        "is_representative"
    )


def sketches(minhash, *texts):
    return map(minhash.sketches, minhash.shingles(Texts.of(pa.array(texts))))


def test_edge_cases_match_brute_force(frame):
    rows = [
        *corpora.make_edge_case_rows(),
        (70, "X!"),
        (71, "a " * 2500),
        (72, "a " * 1900),
        (73, "?"),
    ]
    assert_same_rows(
        compute_duplicate_classes(frame(DOCUMENTS_SCHEMA, *rows)),
        brute_force_duplicate_classes(rows),
    )


def test_report_matches_brute_force(spark, tiny_dir):
    rows = corpora.read_table_rows(tiny_dir, "documents", "doc_id", "text")
    assert_same_rows(
        near_duplicates(spark, tiny_dir).drop("is_representative"),
        brute_force_duplicate_classes(rows),
    )


def test_large_cluster_with_members_near_threshold(spark, frame, monkeypatch):
    monkeypatch.setattr(near_dedup, "_BLOCK_BYTES", 20_000)
    original = random_text(1, 120)
    texts = [apply_random_edits(original, i, 1 + i % 9) for i in range(120)] + [
        original + " end"
    ] * 60
    rows = list(enumerate(texts))
    with setting(spark, ROWS_PER_SLICE, "50"):
        assert_same_rows(
            compute_duplicate_classes(frame(DOCUMENTS_SCHEMA, *rows)),
            brute_force_duplicate_classes(rows),
        )


def test_finds_duplicate_pairs_that_do_not_match_bucket_leader(frame):
    minhash = OrderMinHash(sketch_size=1, n_sketches=1)
    template = random_text(2, 100)
    texts = [
        f"{template} {random_text(i + 10, 60)}{suffix}"
        for i in range(30)
        for suffix in ("", " end")
    ]
    buckets = [sketch[0] for sketch in sketches(minhash, *texts)]
    largest_bucket, size = Counter(buckets).most_common(1)[0]
    rows = [
        row
        for row, bucket in zip(enumerate(texts), buckets)
        if bucket == largest_bucket
    ]
    assert size > 20
    result = compute_duplicate_classes(
        frame(DOCUMENTS_SCHEMA, *rows), sketch_size=1, n_sketches=1
    )
    assert_same_rows(result, brute_force_duplicate_classes(rows))


def test_dedup_keeps_one_row_per_cluster_and_respects_word_order(frame):
    first = random_text(3, 100)
    second = random_text(4, 100)
    long_text = random_text(5, 200_000)
    text = f"{first} {second}"
    expected = [
        (1, text),
        (2, f"{second} {first}"),
        (5, long_text),
        (7, None),
        (None, first),
    ]
    duplicates = [
        (1, text),
        (3, apply_random_edits(text, 1, 3)),
        (None, text),
        (6, apply_random_edits(long_text, 1, 900)),
        (8, ""),
    ]
    assert_same_rows(
        drop_near_duplicates(frame(DOCUMENTS_SCHEMA, *expected, *duplicates)), expected
    )


def test_dedup_keeps_one_copy_of_heavily_duplicated_row(spark, frame):
    expected = [(i, random_text(i, 60)) for i in range(100)]
    duplicates = [expected[7]] * 50 + [(100, apply_random_edits(expected[7][1], 1, 1))]
    with setting(spark, ROWS_PER_SLICE, "10"):
        assert_same_rows(
            drop_near_duplicates(frame(DOCUMENTS_SCHEMA, *expected, *duplicates)),
            expected,
        )


def test_jaccard_similarity_threshold_is_inclusive():
    minhash = OrderMinHash()
    shared_text = random_text(1, 84)
    texts = [
        f"{random_text(2, 10)} {shared_text}",
        f"{shared_text} {random_text(3, 10)}",
        f"{shared_text} {random_text(3, 11)}",
    ]
    reference, at_threshold, below_threshold = minhash.shingles(
        Texts.of(pa.array(texts))
    )
    assert minhash.are_similar(reference, at_threshold) and not minhash.are_similar(
        reference, below_threshold
    )


def test_change_in_repeated_line_counts_as_edit_per_occurrence():
    minhash = OrderMinHash()
    shared_text = random_text(1, 80)
    line, changed_line = (
        f"{random_text(2, 7)} {word} {random_text(3, 7)}\n" for word in ("old", "new")
    )
    texts = [
        line * 12 + shared_text,
        changed_line + line * 11 + shared_text,
        changed_line * 12 + shared_text,
    ]
    original, changed_once, changed_throughout = minhash.shingles(
        Texts.of(pa.array(texts))
    )
    assert minhash.are_similar(original, changed_once)
    assert not minhash.are_similar(original, changed_throughout)


def test_sketches_are_sensitive_to_order_and_occurrence_count():
    minhash = OrderMinHash(n_sketches=1000)
    first = random_text(3, 300)
    second = random_text(4, 300)
    text = f"{first} {second}"
    reference, *variants = sketches(
        minhash,
        text,
        apply_random_edits(text, 1, 3),
        f"{second} {first}",
        f"{text} {text}",
    )
    edited_similarity, swapped_similarity, doubled_similarity = (
        np.mean(reference == variant) for variant in variants
    )
    assert edited_similarity > 0.8
    assert swapped_similarity == pytest.approx(1 / 4, abs=0.06)
    assert doubled_similarity < 1 / 8 + 0.04


def test_rejects_invalid_settings():
    with pytest.raises(ValueError):
        OrderMinHash(threshold=0)
