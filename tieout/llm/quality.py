"""Quality filters that reject highly repetitive documents.

Metrics are computed per document, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tieout.functions.logic import all_of
from tieout.llm.arrays import (
    RollingHash,
    merge_spans,
    mix,
    find_duplicates,
    lengths_to_offsets,
    sum_by_group,
)
from tieout.llm.documents import (
    pack_rows,
    apply_text_udf,
    unpack_rows,
    with_struct_fields,
)
from tieout.llm.texts import Texts, Tokens, to_struct_array

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_LINE_PATTERN = r"[^\n]+"
_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Maximum fraction of characters in duplicate n-grams, keyed by n. Taken from Rae et al.,
# "Scaling Language Models: Methods, Analysis & Insights from Training Gopher" (2021).
_DUP_NGRAM_THRESHOLDS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for repetition within a document. A value equal to its threshold passes.

    Attributes:
        min_words: Minimum word count. Shorter documents fail the base rule.
        repeat_window: Window size for the base rule, in words.
        max_repeat_percent: Maximum percentage of words in windows that occur more than once.
        max_ngram_shares: Maximum fraction of word characters in n-grams that duplicate an earlier
            one, keyed by n.
        max_line_share: Maximum fraction of word characters in lines that duplicate an earlier one.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_ngram_shares: Mapping[int, float] = field(
        default_factory=_DUP_NGRAM_THRESHOLDS.copy
    )
    max_line_share: float = 0.20

    def __post_init__(self) -> None:
        if min([self.repeat_window, *self.max_ngram_shares]) < 1:
            raise ValueError("windows and n-grams need at least one word")


def judge_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and pass/fail flags to ``docs``.

    Words are split on ASCII whitespace, and lines with no words are ignored. Added columns:

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` and ``n_lines``
    - ``n_dup_lines``: lines that duplicate an earlier line
    - ``n_repeat_words``: words in windows that occur more than once, including the first occurrence
    - ``dup_line_share``, ``dup_<n>gram_share``: fraction of word characters in later occurrences
    - ``base_failed``: the document is too short or has too many repeated words
    - ``kept``: the document passes the base rule and every duplication threshold

    A null or empty text gets 0 for every metric and fails as too short. Duplicate rows get the same
    result, and only the ``text`` column is read.
    """
    with_metrics = with_struct_fields(docs, _repetition_metrics_column(rules))
    return with_metrics.withColumns(
        {"base_failed": _fails_base_rule(rules), "kept": _kept(rules)}
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`judge_repetition`, without adding columns."""
    with_metrics = pack_rows(docs, measures=_repetition_metrics_column(rules)).select(
        "row", "measures.*"
    )
    return unpack_rows(with_metrics.filter(_kept(rules)))


def _fails_base_rule(rules: RepetitionRules) -> Column:
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    return (n_words < rules.min_words) | is_repetitive


def _kept(rules: RepetitionRules) -> Column:
    threshold_checks = [
        col(name) <= threshold
        for name, threshold in _get_duplication_thresholds(rules).items()
    ]
    return all_of([~_fails_base_rule(rules), *threshold_checks])


def _get_duplication_thresholds(rules: RepetitionRules) -> dict[str, float]:
    ngram_thresholds = {
        f"dup_{n}gram_share": threshold
        for n, threshold in sorted(rules.max_ngram_shares.items())
    }
    return {"dup_line_share": rules.max_line_share, **ngram_thresholds}


def _repetition_metrics_column(rules: RepetitionRules) -> Column:
    fields = [f"{name} long" for name in _COUNTS]
    fields += [f"{name} double" for name in _get_duplication_thresholds(rules)]
    return apply_text_udf(
        partial(_compute_repetition_metrics, rules=rules), ", ".join(fields), "text"
    )


def _compute_repetition_metrics(texts: Texts, rules: RepetitionRules) -> pa.StructArray:
    words = texts.split()
    char_offsets = lengths_to_offsets(_char_counts(words))
    word_chars = np.diff(char_offsets[words.offsets])

    def compute_char_fraction(
        doc_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        covered_chars = sum_by_group(
            doc_indices, char_offsets[ends] - char_offsets[starts], len(texts)
        )
        return covered_chars / np.maximum(word_chars, 1)

    lines = texts.split(_LINE_PATTERN)
    line_doc_indices = lines.owners()
    start_word, end_word = np.searchsorted(words.starts, [lines.starts, lines.ends])
    has_word = start_word < end_word
    is_dup_line = has_word & (
        find_duplicates(lines.hashes() + mix(line_doc_indices))[1] > 0
    )
    dup_fractions = {
        "dup_line_share": compute_char_fraction(
            line_doc_indices[is_dup_line],
            start_word[is_dup_line],
            end_word[is_dup_line],
        )
    }

    doc_indices = words.owners()
    ngram_sizes = sorted({rules.repeat_window, *rules.max_ngram_shares})
    dup_ngrams = dict(zip(ngram_sizes, _find_duplicate_ngrams(words, ngram_sizes)))
    for n in sorted(rules.max_ngram_shares):
        _, dup_starts = dup_ngrams[n]
        dup_fractions[f"dup_{n}gram_share"] = compute_char_fraction(
            *merge_spans(doc_indices[dup_starts], dup_starts, dup_starts + n)
        )
    all_starts, _ = dup_ngrams[rules.repeat_window]
    repeat_doc_indices, starts, ends = merge_spans(
        doc_indices[all_starts], all_starts, all_starts + rules.repeat_window
    )

    symbol_positions = np.flatnonzero(texts.matching(_SYMBOL_PATTERN))
    return to_struct_array(
        n_words=words.counts,
        word_chars=word_chars,
        n_symbols=sum_by_group(texts.owners_at(symbol_positions), None, len(texts)),
        n_lines=sum_by_group(line_doc_indices, has_word, len(texts)),
        n_dup_lines=sum_by_group(line_doc_indices, is_dup_line, len(texts)),
        n_repeat_words=sum_by_group(repeat_doc_indices, ends - starts, len(texts)),
        **dup_fractions,
    )


def _char_counts(words: Tokens) -> np.ndarray:
    """Count each word's code points as its byte length minus its UTF-8 continuation bytes."""
    continuation_positions = np.flatnonzero(words.data >> 6 == 0b10)
    word_indices = np.searchsorted(words.starts, continuation_positions, "right") - 1
    return (
        words.ends - words.starts - sum_by_group(word_indices, None, len(words.starts))
    )


def _find_duplicate_ngrams(
    words: Tokens, ngram_sizes: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield duplicate n-gram start positions for each size, with and without first occurrences.

    ``ngram_sizes`` must be ascending. An n-gram can only be a duplicate if its prefixes are, so
    each size after the first only needs to hash a few positions.
    """
    doc_indices = words.owners()
    rolling_hash = RollingHash(words.hashes())
    starts = np.arange(len(doc_indices))
    for n in ngram_sizes:
        starts = starts[starts + n <= words.offsets[doc_indices[starts] + 1]]
        is_duplicate, occurrence_indices = find_duplicates(
            rolling_hash.at(starts, n) + mix(doc_indices[starts])
        )
        yield starts[is_duplicate], starts[occurrence_indices > 0]
        starts = starts[is_duplicate]
