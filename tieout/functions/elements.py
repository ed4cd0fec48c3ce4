"""Predicates, filters, field renaming and aggregations for arrays of structs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    isnotnull,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tieout.functions.logic import all_of, any_of
from tieout.functions.types import find_field
from tieout.modes import Mode

ElementPredicate = Callable[[Column], Column]


def element_count(array: Column) -> Column:
    """Return the number of elements, including nulls, as a bigint; 0 for a null array."""
    return coalesce(array_size(array), lit(0)).cast("bigint")


def is_empty(array: Column) -> Column:
    """Check whether the array is null or empty. Never returns null."""
    return element_count(array) == 0


def element_total(array: Column, field: str) -> Column:
    """Sum an integer field as a decimal to avoid overflow, treating nulls as 0."""
    zero = lit(0).cast("decimal(38,0)")
    total = aggregate(array[field], zero, lambda acc, x: acc + coalesce(x, zero))
    return coalesce(total, zero)


def qualifier(
    element_type: StructType,
    any_not_null: Sequence[str],
    equals: Mapping[str, object],
    case_sensitive: bool = False,
) -> ElementPredicate:
    """Build a predicate: some ``any_not_null`` field is non-null and all ``equals`` fields match.

    Fields missing from ``element_type`` are ignored, so the same rule works with older schemas.
    If no ``any_not_null`` field remains, no element qualifies. The predicate returns null when
    the result depends on a null ``equals`` field.
    """

    def exists(name: str) -> bool:
        return find_field(element_type, name, case_sensitive) is not None

    def qualifies(element: Column) -> Column:
        has_value = any_of(
            isnotnull(element[name]) for name in any_not_null if exists(name)
        )
        matches = [
            element[name] == lit(value)
            for name, value in equals.items()
            if exists(name)
        ]
        return all_of([has_value, *matches])

    return qualifies


def any_element(
    array: Column, predicate: ElementPredicate, mode: Mode | str = Mode.STRICT
) -> Column:
    """Check whether any element satisfies ``predicate``.

    If none does and the array or any predicate result is null, strict mode returns false and
    lenient mode returns null.
    """
    has_match = F.exists(array, predicate)
    return coalesce(has_match, lit(False)) if Mode(mode) is Mode.STRICT else has_match


def filter_elements(array: Column, predicate: ElementPredicate) -> Column:
    """Return the elements that satisfy ``predicate``, including duplicates."""
    return F.filter(array, predicate)


def remap_elements(array: Column, mapping: Mapping[str, str]) -> Column:
    """Rename element fields using an old-to-new ``mapping`` and drop the rest. Nulls stay null."""

    def rename_fields(element: Column) -> Column:
        fields = [element[old].alias(new) for old, new in mapping.items()]
        return when(isnotnull(element), struct(*fields))

    return transform(array, rename_fields)


def select_element_fields(array: Column, fields: Sequence[str]) -> Column:
    """Select ``fields`` from each element, in the given order."""
    return remap_elements(array, {name: name for name in fields})
