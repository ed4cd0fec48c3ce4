"""Column and rule checks, each expressed as one source value and one target value.

Column checks and rule cases share a representation: an expression over the source row and an
expression over the target row that must be equal. Both are evaluated before the shuffle, so only
canonical values are shuffled, never the columns that a rule derives from.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, struct, when
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from tieout.errors import SchemaError
from tieout.functions.canonical import conform
from tieout.functions.forms import ComparisonForm, lenient_record_form, typed_form
from tieout.functions.names import quoted_col
from tieout.functions.types import (
    common_type,
    find_field,
    is_case_sensitive,
    is_struct_array,
    match_fields,
    same_type,
)
from tieout.modes import Mode
from tieout.plans.rule import DERIVE, EMPTY, KEEP, ResolvedRule, require_struct_array

KEYS = "keys"
CONTENT = "content"
RULE = "rule"
STAGES = (KEYS, CONTENT, RULE)


@dataclass(frozen=True, eq=False)
class ValueCheck:
    """An equality check between a canonical source value and a canonical target value.

    In the rule stage, ``source`` is null for rows that belong to another case and ``target`` is
    never null. ``null_passes`` marks a lenient column that may be null on either side.
    """

    stage: str
    name: str
    source: Column
    target: Column
    dtype: DataType
    null_passes: bool = False


def _resolve_canonical_form(
    source_type: DataType,
    target_type: DataType,
    path: str,
    mode: Mode,
    case_sensitive: bool,
) -> ComparisonForm:
    """Return the canonical form used to compare values of the two types."""
    lenient = mode is Mode.LENIENT
    if (
        lenient
        and isinstance(source_type, StructType)
        and isinstance(target_type, StructType)
    ):
        return lenient_record_form(
            match_fields(source_type, target_type, path, case_sensitive)
        )
    if lenient and is_struct_array(source_type) and is_struct_array(target_type):
        return _resolve_canonical_form(
            source_type.elementType, target_type.elementType, path, mode, case_sensitive
        ).multiset()
    return typed_form(
        source_type,
        target_type,
        common_type(source_type, target_type, path, case_sensitive, lenient),
    )


def build_column_check(
    source: StructField, target: StructField, mode: Mode, case_sensitive: bool
) -> ValueCheck:
    """Build the check for one shared column based on its data type."""
    form = _resolve_canonical_form(
        source.dataType, target.dataType, source.name, mode, case_sensitive
    )
    values = [
        form.of_source(quoted_col(source.name)),
        form.of_target(quoted_col(target.name)),
    ]
    if mode is Mode.LENIENT and isinstance(source.dataType, MapType):
        # Nulls pass only for scalars and arrays. Wrap maps in a struct so a null map is compared.
        wrapped = [struct(value.alias("entries")) for value in values]
        return ValueCheck(
            CONTENT, source.name, *wrapped, StructType().add("entries", form.dtype)
        )
    null_passes = mode is Mode.LENIENT and not isinstance(source.dataType, StructType)
    return ValueCheck(CONTENT, source.name, *values, form.dtype, null_passes)


def build_rule_checks(
    resolved: ResolvedRule, target: DataFrame, mode: Mode, within: str | None = None
) -> list[ValueCheck]:
    """Build the ``keep``, ``derive`` and ``empty`` checks for one rule.

    Kept elements are compared on the source fields and derived elements on the mapped fields, so
    target-only fields are ignored. A null target array is treated as empty.
    """
    target_array = require_struct_array(target, resolved.rule.column, "target", within)
    case_sensitive = is_case_sensitive(target)

    def canonicalize_target(source_type: ArrayType) -> tuple[ComparisonForm, Column]:
        form = _resolve_canonical_form(
            source_type, target_array.dtype, resolved.rule.column, mode, case_sensitive
        )
        return form, coalesce(
            form.of_target(target_array.value), array().cast(form.dtype)
        )

    mapped_type = _build_mapped_type(resolved, target_array.dtype.elementType)
    form, actual = canonicalize_target(mapped_type)
    derived = form.of_source(
        conform(resolved.derived, mapped_type, resolved.derived_type)
    )
    empty_array = array().cast(form.dtype)
    needs_backfill = ~resolved.keeps
    has_qualifying = resolved.has_qualifying(mode)
    derive_check = ValueCheck(
        RULE, DERIVE, when(needs_backfill & has_qualifying, derived), actual, form.dtype
    )
    empty_check = ValueCheck(
        RULE,
        EMPTY,
        when(needs_backfill & ~has_qualifying, empty_array),
        actual,
        form.dtype,
    )

    # Kept and derived elements usually share a schema, so the target value is shuffled only once.
    if resolved.kept is not None and not same_type(resolved.kept.dtype, mapped_type):
        form, actual = canonicalize_target(resolved.kept.dtype)
    kept = empty_array if resolved.kept is None else form.of_source(resolved.kept.value)
    return [
        ValueCheck(RULE, KEEP, when(resolved.keeps, kept), actual, form.dtype),
        derive_check,
        empty_check,
    ]


def _build_mapped_type(resolved: ResolvedRule, target_type: StructType) -> ArrayType:
    """Build the array type of the mapped fields, using target types for any the source lacks."""
    element_type = StructType()
    for name in resolved.rule.mapping.values():
        target_field = find_field(target_type, name)
        if target_field is not None:
            element_type.add(
                name,
                (
                    find_field(resolved.derived_type.elementType, name) or target_field
                ).dataType,
            )
        elif resolved.can_derive:
            raise SchemaError(f"{resolved.rule.column}: the target lacks {name}")
    return ArrayType(element_type)
