"""Helpers for column names and keys.

Names come from the caller's schemas and may contain dots, spaces or backticks, so they are quoted
wherever Spark would parse them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col

Key = str | Sequence[str]


def to_name_list(names: str | Iterable[str]) -> list[str]:
    """Return ``names`` as a list, wrapping a single string instead of iterating over it."""
    return [names] if isinstance(names, str) else list(names)


def key_names(key: Key) -> list[str]:
    """Return the column names of a single-column or composite key."""
    names = to_name_list(key)
    if not names:
        raise ValueError("a key needs at least one column")
    return names


def quote(name: str) -> str:
    """Quote ``name`` with backticks so that Spark parses it as a single identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> list[str]:
    """Quote each name as a single identifier."""
    return [quote(name) for name in names]


def quoted_col(*path: str) -> Column:
    """Return the column or nested struct field at ``path``, quoting each name."""
    return col(".".join(quote_all(path)))
