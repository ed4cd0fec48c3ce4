"""Tests for detecting and dropping documents contaminated with benchmark text."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm import corpora
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    normalized_tokens,
    random_text,
    contiguous_spans,
    windows,
)
from tests.support import assert_same_rows, setting
from tieout.llm.decontamination import drop_contaminated, find_contamination
from tieout.operators.skew import ROWS_PER_SLICE

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_contamination(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := normalized_tokens(text):
            for ngram in windows(words, min(10, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = normalized_tokens(text)
        positions = set()
        matched_ids = set()
        for length in lengths:
            for start, ngram in enumerate(windows(words, length)):
                if ngram in item_ids_by_ngram:
                    positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        yield doc_id, text, len(words), len(positions), contiguous_spans(
            positions
        ), sorted(matched_ids), bool(positions)


@pytest.mark.parametrize("gram", [1, 6, 10])
def test_edge_cases_match_brute_force_at_any_fingerprint_length(frame, gram):
    rows = corpora.make_edge_case_rows()
    passage = random_text(0, 90).replace("w1", "é").upper().split()
    items = [(n, ", ".join(passage[7 * n : 8 * n])) for n in (1, 3, 6, 9, 10, 11)]
    items += [
        (20, "a " * 50),
        (20, "a " * 50),
        (21, None),
        (22, "?!"),
        (None, random_text(100, 25)),
    ]
    items += [
        (23, corpora.apply_random_edits(random_text(101, 400), 1, 30)),
        (9, random_text(102, 10)),
    ]
    result = find_contamination(
        frame(DOCUMENTS_SCHEMA, *rows), frame(BENCHMARK_SCHEMA, *items), gram=gram
    )
    assert_same_rows(result, brute_force_contamination(rows, items))


def test_detects_every_shared_10gram_and_ignores_9grams(frame):
    item = random_text(1, 80)
    texts = [
        f"x {' '.join(ngram)} y" for n in (9, 10) for ngram in windows(item.split(), n)
    ]
    rows = list(enumerate(texts))
    clean_docs = drop_contaminated(
        frame(DOCUMENTS_SCHEMA, *rows, (None, None)), frame(BENCHMARK_SCHEMA, (1, item))
    )
    assert_same_rows(clean_docs, [*rows[:72], (None, None)])


def test_high_frequency_passage_matches_brute_force(spark, frame):
    items = [("q1", random_text(2, 30))]
    rows = [
        (i, random_text(i + 10, 20) + f" {items[0][1]}" * (i % 3 == 0))
        for i in range(300)
    ]
    benchmark = frame("item_id string, text string", *items)
    with setting(spark, ROWS_PER_SLICE, "20"):
        result = find_contamination(frame(DOCUMENTS_SCHEMA, *rows), benchmark)
    assert_same_rows(result, brute_force_contamination(rows, items))


def test_heavily_duplicated_row_is_spread_across_partitions(spark, frame):
    items = [(1, random_text(2, 30))]
    rows = [
        (i, random_text(i + 10, 20)) if i % 3 else (0, random_text(2, 12))
        for i in range(300)
    ]
    docs = frame(DOCUMENTS_SCHEMA, *rows).repartition(16)
    benchmark = frame(BENCHMARK_SCHEMA, *items)
    with (
        setting(spark, ROWS_PER_SLICE, "5"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        result = find_contamination(docs, benchmark).withColumn(
            "task", spark_partition_id()
        )
        result = result.collect()
        assert_same_rows(
            drop_contaminated(docs, benchmark), [row for row in rows if row[0]]
        )
    assert_same_rows(
        [row[:-1] for row in result], brute_force_contamination(rows, items)
    )
    assert len({row.task for row in result if row.doc_id == 0}) > 2


def test_empty_benchmark_drops_no_documents(frame):
    rows = [(1, random_text(1, 30))]
    assert_same_rows(
        drop_contaminated(frame(DOCUMENTS_SCHEMA, *rows), frame(BENCHMARK_SCHEMA)), rows
    )
