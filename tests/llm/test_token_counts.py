"""Tests for WordPiece token counts."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from tests.llm import corpora
from tests.llm.corpora import DOCUMENTS_SCHEMA, whitespace_tokens
from tests.support import assert_same_rows
from tieout.llm.queries import VOCABULARY_FILE, word_piece_counts
from tieout.llm.token_counts import (
    UNKNOWN,
    TokenizerAutomaton,
    count_tokens,
    read_vocabulary,
)

short_strings = st.text("abc", min_size=1, max_size=5)


def greedy_count(word, pieces):
    word, start, n_pieces = b" " + word, 0, 0
    while start < len(word):
        ends = range(min(len(word), start + 128), start, -1)
        start = next((end for end in ends if word[start:end] in pieces), None)
        if start is None:
            return UNKNOWN
        n_pieces += 1
    return n_pieces


def brute_force_token_counts(text, pieces):
    counts = [greedy_count(word.encode(), pieces) for word in whitespace_tokens(text)]
    return len(counts), sum(max(count, 1) for count in counts), counts.count(UNKNOWN)


@pytest.fixture(scope="module")
def byte_pieces():
    return set(
        read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    )


@settings(max_examples=500, deadline=None)
@given(
    st.sets(short_strings),
    st.sets(short_strings),
    st.text("abc", min_size=1, max_size=12),
)
def test_automaton_count_matches_wordpiece_tokenizer(prefixes, continuations, word):
    vocab = ["[UNK]", *prefixes, *(f"##{piece}" for piece in continuations)]
    tokens = WordPiece(
        {token: i for i, token in enumerate(vocab)}, unk_token="[UNK]"
    ).tokenize(word)
    pieces = [f" {piece}".encode() for piece in prefixes] + [
        piece.encode() for piece in continuations
    ]
    expected = UNKNOWN if tokens[0].id == 0 else len(tokens)
    assert TokenizerAutomaton.build(pieces).count(word.encode()) == expected


def test_edge_case_rows_match_greedy_reference(frame, byte_pieces):
    rows = corpora.make_edge_case_rows()
    result = count_tokens(frame(DOCUMENTS_SCHEMA, *rows), byte_pieces)
    assert_same_rows(
        result, [(*row, *brute_force_token_counts(row[1], byte_pieces)) for row in rows]
    )


def test_word_piece_counts_match_greedy_reference(spark, tiny_dir, byte_pieces):
    rows = corpora.read_table_rows(tiny_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, *brute_force_token_counts(text, byte_pieces)) for doc_id, text in rows
    ]
    assert_same_rows(word_piece_counts(spark, tiny_dir), expected)


def test_out_of_vocabulary_word_counts_as_one_token(frame, tmp_path):
    (tmp_path / "vocab.txt").write_text("un\nunaff\n##aff\n##able\n##a\n")
    docs = frame(DOCUMENTS_SCHEMA, (1, "unaffable una able unaffx"))
    result = count_tokens(docs, read_vocabulary(tmp_path / "vocab.txt")).drop("text")
    assert_same_rows(result, [(1, 4, 6, 2)])


def test_rejects_unknown_formats_and_oversized_vocabularies(frame):
    with pytest.raises(ValueError, match="neither"):
        read_vocabulary("pieces.model")
    with pytest.raises(ValueError, match="more than"):
        count_tokens(frame(DOCUMENTS_SCHEMA), [b"a" * 10_000_000])
