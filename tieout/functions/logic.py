"""Combine many conditions without building a deep expression tree."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, lit

from tieout.functions.names import Key, key_names, quote


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with SQL ``AND``; return true if there are none."""
    return _tree_reduce(operator.and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with SQL ``OR``; return false if there are none."""
    return _tree_reduce(operator.or_, list(conditions) or [lit(False)])


def key_is_complete(key: Key) -> Column:
    """Check that all key columns are non-null. A key containing a null never matches."""
    return all_of(isnotnull(quote(name)) for name in key_names(key))


def _tree_reduce(
    combine: Callable[[Column, Column], Column], terms: list[Column]
) -> Column:
    # A left-deep chain over a thousand columns overflows the analyzer's stack.
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return combine(
        _tree_reduce(combine, terms[:middle]), _tree_reduce(combine, terms[middle:])
    )
