"""Plan which columns to compare, and how, from the source and target schemas."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructField, StructType

from tieout.errors import SchemaError
from tieout.functions.canonical import conform
from tieout.functions.names import Key, key_names, to_name_list, quoted_col, quote_all
from tieout.functions.types import (
    NESTED_TYPES,
    common_type,
    find_field,
    is_case_sensitive,
    find_type_losing_precision,
    same_type,
)
from tieout.modes import Mode
from tieout.plans.checks import ValueCheck, build_column_check, build_rule_checks
from tieout.plans.rule import BackfillRule


@dataclass(frozen=True)
class ColumnOverlap:
    """The shared, source-only and target-only columns of two tables."""

    shared: tuple[tuple[StructField, StructField], ...]
    source_only: tuple[str, ...]
    target_only: tuple[str, ...]


def get_column_overlap(
    source: StructType, target: StructType, ignore: Iterable[str], case_sensitive: bool
) -> ColumnOverlap:
    """Match columns by name, excluding those in ``ignore`` from the shared columns."""
    normalize = str if case_sensitive else str.lower
    ignored = {normalize(name) for name in ignore}
    source_fields = {normalize(field.name): field for field in source}
    target_fields = {normalize(field.name): field for field in target}
    return ColumnOverlap(
        shared=tuple(
            (source_fields[n], target_fields[n])
            for n in source_fields
            if n in target_fields and n not in ignored
        ),
        source_only=tuple(
            field.name
            for name, field in source_fields.items()
            if name not in target_fields
        ),
        target_only=tuple(
            field.name
            for name, field in target_fields.items()
            if name not in source_fields
        ),
    )


def key_schema(
    source: DataFrame, target: DataFrame, key: Key, implicit_casts: bool = True
) -> StructType:
    """Return the key schema, using the common source and target type for each column."""
    case_sensitive = is_case_sensitive(source)
    schema = StructType()
    for name in key_names(key):
        types = []
        for side, df in (("source", source), ("target", target)):
            key_field = find_field(df.schema, name, case_sensitive)
            if key_field is None:
                raise SchemaError(f"the {side} lacks the key column {name}")
            types.append(key_field.dataType)
        if isinstance(types[0], NESTED_TYPES) and not same_type(*types):
            raise SchemaError(
                f"the nested key column {name} must have one type on both sides"
            )
        if not implicit_casts and (exact_type := find_type_losing_precision(*types)):
            raise SchemaError(
                f"{name}: a float key cannot tell {exact_type.simpleString()} keys apart"
            )
        schema.add(name, common_type(*types, name, implicit_casts=implicit_casts))
    return schema


def require_comparable_keys(
    source: DataFrame, target: DataFrame, key: Key, mode: Mode | str
) -> None:
    """Raise a SchemaError if comparing the keys requires a cast that ``mode`` does not allow."""
    key_schema(source, target, key, implicit_casts=Mode(mode) is Mode.LENIENT)


def cast_key_columns(df: DataFrame, schema: StructType) -> list[Column]:
    """Return the key columns of ``df``, cast and aliased to match a :func:`key_schema`."""
    input_fields = [find_field(df.schema, name) for name in schema.names]
    return [
        conform(quoted_col(field.name), key_field.dataType, field.dataType).alias(
            key_field.name
        )
        for field, key_field in zip(input_fields, schema)
    ]


@dataclass(frozen=True)
class Comparison:
    """The checks between one source and one target. Build it with :func:`plan_comparison`.

    ``mode`` controls how values are compared. With ``repeats_pass``, which lenient mode sets, a
    duplicate key is evaluated on all its rows instead of failing automatically.
    """

    key_schema: StructType
    checks: tuple[ValueCheck, ...]
    mode: Mode
    repeats_pass: bool
    source_only: tuple[str, ...]
    target_only: tuple[str, ...]

    @property
    def key(self) -> list[str]:
        """The names of the key columns."""
        return self.key_schema.fieldNames()

    def limited_to(self, stages: Collection[str]) -> Comparison:
        """Return a copy with only the value checks in ``stages``, so fewer columns are read."""
        return replace(self, checks=tuple(c for c in self.checks if c.stage in stages))

    def source_slot(self, check: ValueCheck) -> str:
        """Return the check's column name in :meth:`source_values`."""
        return f"_value_{self.checks.index(check)}"

    def target_slot(self, check: ValueCheck) -> str:
        """Return the check's column name in :meth:`target_values`.

        Checks that reference the same target expression object share a column.
        """
        first_index = next(
            i for i, other in enumerate(self.checks) if other.target is check.target
        )
        return f"_value_{first_index}"

    def source_values(
        self, source: DataFrame, passthrough_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Select the key, ``passthrough_cols`` and the source value of every check."""
        values = [check.source.alias(self.source_slot(check)) for check in self.checks]
        return source.select(*quote_all([*self.key, *passthrough_cols]), *values)

    def target_values(
        self, target: DataFrame, passthrough_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Select the key, ``passthrough_cols`` and the target value of every check."""
        values_by_alias = {
            self.target_slot(check): check.target for check in self.checks
        }
        values = [value.alias(alias) for alias, value in values_by_alias.items()]
        return target.select(*quote_all([*self.key, *passthrough_cols]), *values)


def plan_comparison(
    source: DataFrame,
    target: DataFrame,
    key: Key,
    rules: Sequence[BackfillRule] = (),
    exclude: Collection[str] = (),
    mode: Mode | str = Mode.STRICT,
    columns: Sequence[str] | None = None,
) -> Comparison:
    """Plan the checks between two tables using only their schemas.

    All shared columns are compared, except the key, those in ``exclude`` and those referenced by
    a rule. ``columns`` overrides this selection with an explicit list. With multiple rules, rule
    check names are prefixed with the rule's column, as in ``assets.keep``.

    Raises:
        SchemaError: if a key, a listed column or a rule's column is missing, or types conflict.
    """
    mode = Mode(mode)
    lenient = mode is Mode.LENIENT
    case_sensitive = is_case_sensitive(source)
    keys = key_schema(source, target, key, implicit_casts=lenient)
    rule_cols = [name for rule in rules for name in (rule.column, rule.derive_from)]
    excluded_cols = [*keys.names, *to_name_list(exclude), *rule_cols]
    excluded_fields = [
        find_field(source.schema, name, case_sensitive) for name in excluded_cols
    ]
    overlap = get_column_overlap(
        source.schema,
        target.schema,
        ignore=[field.name for field in excluded_fields if field is not None],
        case_sensitive=case_sensitive or lenient,
    )
    if columns is None:
        checks = [
            build_column_check(*fields, mode, case_sensitive)
            for fields in overlap.shared
        ]
    else:
        checks = build_column_checks(source, target, columns, mode)
    for rule in rules:
        prefix = f"{rule.column}." if len(rules) > 1 else ""
        rule_checks = build_rule_checks(rule.on(source), target, mode)
        checks += [replace(check, name=prefix + check.name) for check in rule_checks]
    return Comparison(
        keys, tuple(checks), mode, lenient, overlap.source_only, overlap.target_only
    )


def build_column_checks(
    source: DataFrame,
    target: DataFrame,
    columns: Sequence[str],
    mode: Mode = Mode.STRICT,
) -> list[ValueCheck]:
    """Build checks for ``columns``, which must exist in both tables. No key is required."""
    case_sensitive = is_case_sensitive(source)
    checks = []
    for name in columns:
        fields = [
            find_field(df.schema, name, case_sensitive) for df in (source, target)
        ]
        if None in fields:
            raise SchemaError(f"{name} is not a column of both tables")
        checks.append(build_column_check(*fields, mode, case_sensitive))
    return checks
