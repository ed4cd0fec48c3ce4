"""Tests for the repetition-based quality filters."""

from collections import Counter

import pytest

from tests.llm import corpora
from tests.llm.corpora import DOCUMENTS_SCHEMA, random_text, whitespace_tokens, windows
from tests.support import assert_same_rows, physical_plan
from tieout.llm.quality import RepetitionRules, drop_repetitive, judge_repetition


def brute_force_quality_metrics(text):
    words = whitespace_tokens(text)
    rules = RepetitionRules()
    n_chars = sum(map(len, words))
    lines = [line for line in (text or "").split("\n") if whitespace_tokens(line)]
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    shares = [
        sum(len(word) for line in duplicate_lines for word in whitespace_tokens(line))
        / max(n_chars, 1)
    ]
    for n in rules.max_ngram_shares:
        first_seen = {}
        repeat_starts = [
            i
            for i, ngram in enumerate(windows(words, n))
            if first_seen.setdefault(ngram, i) < i
        ]
        covered_positions = {i + j for i in repeat_starts for j in range(n)}
        shares.append(sum(len(words[i]) for i in covered_positions) / max(n_chars, 1))
    counts = Counter(windows(words, 8))
    repeated_positions = {
        i + j
        for i, w in enumerate(windows(words, 8))
        if counts[w] > 1
        for j in range(8)
    }
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    limits = [rules.max_line_share, *rules.max_ngram_shares.values()]
    passes_rules = not base_failed and all(
        share <= limit for share, limit in zip(shares, limits)
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    count_metrics = (
        len(words),
        n_chars,
        n_symbols,
        len(lines),
        len(duplicate_lines),
        len(repeated_positions),
    )
    return *count_metrics, *shares, base_failed, passes_rules


def test_edge_cases_match_brute_force(frame):
    rows = [*corpora.make_edge_case_rows(), (70, "a #\n\n \na #\na #\r\n \n<b>|")]
    result = judge_repetition(frame(DOCUMENTS_SCHEMA, *rows))
    assert_same_rows(
        result, [(*row, *brute_force_quality_metrics(row[1])) for row in rows]
    )


def test_each_rule_rejects_independently(frame):
    phrase = random_text(1, 6)
    rows = [
        (1, random_text(2, 20)),
        (2, random_text(3, 19)),
        (3, f"{random_text(4, 15)} {random_text(5, 70)} {random_text(4, 15)}"),
        (4, f"{random_text(4, 16)} {random_text(5, 68)} {random_text(4, 16)}"),
        (5, " ".join(f"{phrase} {random_text(i, 9)}" for i in range(10, 20))),
        (
            6,
            "\n".join(
                f"home about contact\n{random_text(i, 9)}" for i in range(10, 20)
            ),
        ),
    ]
    docs = frame(DOCUMENTS_SCHEMA, *rows)
    assert_same_rows(
        judge_repetition(docs).select("doc_id", "base_failed", "kept"),
        [(1, False, True), (2, True, False), (3, False, False), (4, True, False)]
        + [(5, False, False), (6, False, False)],
    )
    assert_same_rows(drop_repetitive(docs), rows[:1])


def test_filter_evaluates_udf_once_without_shuffle(frame):
    plan = physical_plan(drop_repetitive(frame(DOCUMENTS_SCHEMA, (1, "a"))))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_rejects_zero_ngram_length():
    with pytest.raises(ValueError):
        RepetitionRules(max_ngram_shares={0: 0.5})
