"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "id",
    "version",
    "spans",
    "digest",
    "node",
    "group",
    "block",
    "result",
    "a.b",
]


def random_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random words. Texts from different seeds share no passage."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with random word substitutions, insertions and deletions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [f"e{rng.randrange(10**6)}"][
            : rng.randrange(1, 3)
        ]
        if rng.random() < 0.3:
            del words[pos]
    return " ".join(words)


def make_overlapping_texts(seed: int, n_texts: int) -> list[str]:
    """Generate texts that combine slices of a few shared passages with random filler words."""
    rng = random.Random(seed)
    passages = [random_text(seed + i, 90).replace("w1", "é").split() for i in range(5)]

    def make_segment() -> str:
        if rng.random() < 0.4:
            return random_text(rng.random(), rng.randrange(30))
        start = rng.randrange(60)
        return rng.choice(" \t").join(
            rng.choice(passages)[start : start + rng.randrange(70)]
        )

    return [
        rng.choice([" ", "\n", " \r\n"]).join(
            make_segment() for _ in range(rng.randrange(5))
        )
        for _ in range(n_texts)
    ]


def make_edge_case_rows(seed: int = 0) -> list[tuple[int | None, str | None]]:
    """Build documents with null and duplicate ids, duplicate rows, and empty, periodic and long texts."""
    duplicate_text = random_text(seed + 100, 60)
    texts = [None, "", " \n\t ", "x", "a " * 3000, "z" * 5000, "\x00" * 70]
    texts += [
        "語 😀 é\xa0b " * 40,
        random_text(seed + 101, 30_000),
        *make_overlapping_texts(seed, 60),
    ]
    rows = list(enumerate(texts, start=-3))
    rows += [
        (900, duplicate_text),
        (900, duplicate_text),
        (901, random_text(seed + 102, 50)),
        (901, rows[20][1]),
    ]
    rows += [
        (None, random_text(seed + 103, 50)),
        (None, rows[25][1]),
        (None, None),
        (2**62, "z" * 60),
    ]
    random.Random(seed).shuffle(rows)
    return rows


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS``, each set to its own name, and an unhashable map column."""
    extra_columns = [lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return docs.select("*", *extra_columns, create_map(lit("k"), lit(1)).alias("tags"))


def assert_conflicting_columns_intact(result: DataFrame) -> None:
    rows = result.collect()
    assert rows and len(set(result.columns)) == len(result.columns)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    assert all(row.tags == {"k": 1} for row in rows)


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def whitespace_tokens(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def normalized_tokens(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def windows(items: list | bytes, length: int) -> list:
    items = items if isinstance(items, bytes) else tuple(items)
    return [items[i : i + length] for i in range(len(items) - length + 1)]


def contiguous_spans(positions: set[int]) -> list[tuple[int, int]]:
    """Group consecutive ``positions`` into maximal half-open ``(start, end)`` spans."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )
