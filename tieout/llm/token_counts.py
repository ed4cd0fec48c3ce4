"""Count greedy WordPiece tokens in linear time without materializing them.

Implements the LinMaxMatch automaton of Song et al., "Fast WordPiece Tokenization" (2021), storing
the number of popped tokens instead of the tokens themselves. No shuffle is required.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Collection, Iterable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tieout.llm.arrays import sum_by_group
from tieout.llm.documents import apply_text_udf, with_struct_fields
from tieout.llm.texts import Texts, to_struct_array

MAX_VOCABULARY_BYTES = 8 << 20
WORD_START = b" "
UNKNOWN = -1

_ROOT = 0
_NO_LINK = -1
# Each distinct word is tokenized once per chunk, so larger chunks save work.
_CHUNK_BYTES = 4 << 20


def read_vocabulary(path: str | os.PathLike) -> list[bytes]:
    """Read the word pieces from a vocabulary file. Word-initial pieces start with a space.

    A ``.tiktoken`` file has a base64 piece and its rank on each line. A ``.txt`` file has one word
    piece per line, with continuation pieces prefixed by ``##``.
    """
    path = Path(path)
    if path.suffix not in (".tiktoken", ".txt"):
        raise ValueError(f"{path.name} is neither a .tiktoken nor a .txt vocabulary")
    lines = [line for line in path.read_bytes().splitlines() if line]
    if path.suffix == ".tiktoken":
        return [base64.b64decode(line.partition(b" ")[0]) for line in lines]
    return [line[2:] if line.startswith(b"##") else WORD_START + line for line in lines]


class TokenizerAutomaton(NamedTuple):
    """A byte-level vocabulary trie with failure links, for matching without backtracking.

    Attributes:
        edges: Trie transitions, mapping ``node << 8 | byte`` to the child node.
        links: Each node's failure link, followed when no edge matches. It points to the node for
            the suffix that remains after popping the longest matching pieces from the front.
        pops: The number of pieces popped when following each node's failure link.
    """

    edges: dict[int, int]
    links: list[int]
    pops: list[int]

    @classmethod
    def build(cls, pieces: Iterable[bytes]) -> TokenizerAutomaton:
        """Build the automaton for a vocabulary, computing failure links in breadth-first order."""
        pieces = set(pieces)
        prefixes = {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}
        nodes = {b"": _ROOT}
        edges = {}
        links = [_NO_LINK]
        pops = [0]
        for prefix in sorted(prefixes, key=lambda prefix: (len(prefix), prefix)):
            parent, byte = nodes[prefix[:-1]], prefix[-1]
            if prefix in pieces:
                link, n_popped = _ROOT, 1
            else:
                link, n_popped = links[parent], pops[parent]
                while link != _NO_LINK and (link << 8 | byte) not in edges:
                    link, n_popped = links[link], n_popped + pops[link]
                link = edges.get(link << 8 | byte, _NO_LINK)
            nodes[prefix] = edges[parent << 8 | byte] = len(links)
            links.append(link)
            pops.append(n_popped)
        return cls(edges, links, pops)

    def count(self, word: bytes) -> int:
        """Return the number of greedy longest-match pieces in ``word``, or ``UNKNOWN``."""
        edges, links, pops = self
        node, n_pieces = _ROOT, 0
        for byte in WORD_START + word:
            while (child := edges.get(node << 8 | byte)) is None:
                node, n_pieces = links[node], n_pieces + pops[node]
                if node == _NO_LINK:
                    return UNKNOWN
            node = child
        while node > _ROOT:
            node, n_pieces = links[node], n_pieces + pops[node]
        return n_pieces if node == _ROOT else UNKNOWN


def count_tokens(docs: DataFrame, pieces: Collection[bytes]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown_words`` columns to ``docs``.

    Words are split on ASCII whitespace and matched without normalization or a length limit. Apply
    case folding or split off punctuation first if the vocabulary expects it. A word that cannot be
    tokenized counts as one token. Null or empty text has no tokens, duplicate rows get the same
    counts, and only the ``text`` column is read.

    Args:
        pieces: The vocabulary, as returned by :func:`read_vocabulary`. Limited to
            ``MAX_VOCABULARY_BYTES`` because its automaton is broadcast.
    """
    if sum(map(len, pieces)) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"the vocabulary holds more than {MAX_VOCABULARY_BYTES} bytes")
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(
        tuple(TokenizerAutomaton.build(pieces))
    )
    counts = apply_text_udf(
        lambda texts: _count_chunk_tokens(
            texts, TokenizerAutomaton(*broadcast_tables.value)
        ),
        "n_words long, n_tokens long, n_unknown_words long",
        "text",
        chunk_bytes=_CHUNK_BYTES,
    )
    return with_struct_fields(docs, counts)


def _count_chunk_tokens(texts: Texts, automaton: TokenizerAutomaton) -> pa.StructArray:
    words = texts.split()
    encoded = texts.slices(words.starts, words.ends).to_arrow().dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    counts = np.fromiter(map(automaton.count, distinct_words), np.int64)[
        encoded.indices.to_numpy()
    ]
    text_indices = words.owners()
    is_unknown = counts == UNKNOWN
    return to_struct_array(
        n_words=words.counts,
        n_tokens=sum_by_group(
            text_indices, np.where(is_unknown, 1, counts), len(texts)
        ),
        n_unknown_words=sum_by_group(text_indices, is_unknown, len(texts)),
    )
