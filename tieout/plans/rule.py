"""Backfill rules: whether an array of structs is kept, derived from another, or left empty."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, lit, when
from pyspark.sql.types import (
    ArrayType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tieout.errors import SchemaError
from tieout.functions.canonical import conform
from tieout.functions.elements import (
    any_element,
    filter_elements,
    is_empty,
    qualifier,
    remap_elements,
)
from tieout.functions.names import quoted_col
from tieout.functions.types import (
    common_type,
    find_field,
    is_case_sensitive,
    is_struct_array,
)
from tieout.modes import Mode

KEEP = "keep"
DERIVE = "derive"
EMPTY = "empty"
UNCHECKED = "unchecked"
CASES = (KEEP, DERIVE, EMPTY)


@dataclass(frozen=True)
class BackfillRule:
    """Defines the expected value of the target's ``column`` for each source row.

    ``keep``
        The source's ``column`` is non-empty: the target contains the same multiset.
    ``derive``
        Otherwise, if elements of ``derive_from`` qualify: the target contains those elements with
        their fields renamed.
    ``empty``
        Otherwise the target's array is null or empty.

    Attributes:
        column: The array-of-struct column to validate. May be missing from the source.
        derive_from: The source array-of-struct column to backfill from.
        mapping: Maps field names in ``derive_from`` to field names in ``column``.
        any_not_null: An element qualifies only if at least one of these fields is non-null.
        equals: An element qualifies only if each of these fields has the given value.
    """

    column: str
    derive_from: str
    mapping: Mapping[str, str]
    any_not_null: Sequence[str]
    equals: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.mapping:
            raise ValueError(f"{self.column}: the mapping is empty")
        if len(set(self.mapping.values())) < len(self.mapping):
            raise ValueError(f"{self.column}: two fields are mapped to the same name")
        if isinstance(self.any_not_null, str):
            raise TypeError(f"{self.column}: any_not_null takes a list of field names")

    def on(self, source: DataFrame, within: str | None = None) -> ResolvedRule:
        """Resolve this rule against the schema of ``source``, or its struct column ``within``."""
        return ResolvedRule(self, source, within)


class StructArrayColumn(NamedTuple):
    """An array-of-struct column with its type."""

    value: Column
    dtype: ArrayType


class ResolvedRule:
    """A rule resolved to column expressions for one source schema.

    The ``keep`` case never applies if the source lacks the rule's column. Mapped fields missing
    from the source are derived as null, and missing filter fields are omitted from the predicate.
    """

    def __init__(
        self, rule: BackfillRule, source: DataFrame, within: str | None = None
    ):
        self.rule = rule
        self.kept = find_struct_array(source, rule.column, "source", within)
        self.origin = require_struct_array(source, rule.derive_from, "source", within)

        case_sensitive = is_case_sensitive(source)
        element_type = self.origin.dtype.elementType
        self.qualifies = qualifier(
            element_type, rule.any_not_null, rule.equals, case_sensitive
        )
        self.can_derive = any(
            find_field(element_type, n, case_sensitive) for n in rule.any_not_null
        )
        source_fields = {
            old: find_field(element_type, old, case_sensitive) for old in rule.mapping
        }
        self._mapping = {
            old: new
            for old, new in rule.mapping.items()
            if source_fields[old] is not None
        }
        self.derived_type = ArrayType(
            StructType(
                [
                    StructField(new, source_fields[old].dataType)
                    for old, new in self._mapping.items()
                ]
            )
        )

    @cached_property
    def keeps(self) -> Column:
        """Whether the rule's column is non-empty in the source row. Never null."""
        return lit(False) if self.kept is None else ~is_empty(self.kept.value)

    @cached_property
    def qualifying(self) -> Column:
        """The qualifying elements with their original source fields."""
        return filter_elements(self.origin.value, self.qualifies)

    @cached_property
    def derived(self) -> Column:
        """The qualifying elements with the field mapping applied, as ``derived_type``."""
        return self.renamed(self.qualifying)

    def renamed(self, elements: Column) -> Column:
        """Apply the field mapping to elements of ``derive_from``, producing ``derived_type``."""
        return remap_elements(elements, self._mapping)

    def has_qualifying(self, mode: Mode | str = Mode.STRICT) -> Column:
        """Return whether any element qualifies. In lenient mode, an unknown result is null."""
        return any_element(self.origin.value, self.qualifies, mode)

    def case(self, mode: Mode | str = Mode.STRICT) -> Column:
        """Return the row's rule case, or ``unchecked`` in lenient mode if ``derive`` is unknown."""
        has_qualifying = self.has_qualifying(Mode.LENIENT)
        case_expr = when(self.keeps, KEEP).when(has_qualifying, DERIVE)
        if Mode(mode) is Mode.STRICT:
            return case_expr.otherwise(EMPTY)
        return case_expr.when(~has_qualifying, EMPTY).otherwise(UNCHECKED)

    @cached_property
    def expected_type(self) -> ArrayType:
        """The merged array type for kept and derived elements: kept fields, then mapped fields.

        A mapped field missing from both source columns defaults to string type.
        """
        kept_fields = [] if self.kept is None else self.kept.dtype.elementType.fields
        types = {item.name: item.dataType for item in kept_fields}
        for name in self.rule.mapping.values():
            kept_field = find_field(StructType(kept_fields), name)
            derived_field = find_field(self.derived_type.elementType, name)
            if kept_field is None:
                types[name] = (
                    StringType() if derived_field is None else derived_field.dataType
                )
            elif derived_field is not None:
                path = f"{self.rule.column}.{name}"
                widened_type = common_type(
                    kept_field.dataType, derived_field.dataType, path
                )
                if isinstance(widened_type, NumericType):
                    types[kept_field.name] = widened_type
        return ArrayType(StructType([StructField(*item) for item in types.items()]))

    def expected(self, dtype: ArrayType | None = None) -> Column:
        """Return the expected target array as ``dtype`` (default ``expected_type``). Never null."""
        dtype = self.expected_type if dtype is None else dtype
        candidates = [
            conform(self.derived, dtype, self.derived_type),
            array().cast(dtype),
        ]
        if self.kept is not None:
            kept = conform(self.kept.value, dtype, self.kept.dtype)
            candidates.insert(0, when(self.keeps, kept))
        return coalesce(*candidates)


def find_struct_array(
    df: DataFrame, name: str, side: str, within: str | None = None
) -> StructArrayColumn | None:
    """Return an array-of-struct column, or None if missing. Raise SchemaError for other types."""
    schema = df.schema if within is None else df.schema[within].dataType
    array_field = find_field(schema, name, is_case_sensitive(df))
    if array_field is None:
        return None
    if not is_struct_array(array_field.dataType):
        raise SchemaError(
            f"the {side}'s {name} is {array_field.dataType.simpleString()}, not an array of structs"
        )
    return StructArrayColumn(
        quoted_col(name) if within is None else quoted_col(within, name),
        array_field.dataType,
    )


def require_struct_array(
    df: DataFrame, name: str, side: str, within: str | None = None
) -> StructArrayColumn:
    """Return an array-of-struct column required by a rule, or raise SchemaError if missing."""
    column = find_struct_array(df, name, side, within)
    if column is None:
        raise SchemaError(f"the {side} lacks {name}, which a rule needs")
    return column
