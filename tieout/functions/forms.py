"""Pairs of conversions that normalize source and target values to a common comparable type."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import sort_array, struct, to_json, transform, unix_millis
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tieout.functions.canonical import LOSSY_JSON, canonical
from tieout.functions.times import millisecond_number
from tieout.functions.types import orderable_type

Conversion = Callable[[Column], Column]

_LOSSLESS_JSON_TYPES = (BinaryType, BooleanType, DateType, DecimalType)


@dataclass(frozen=True)
class ComparisonForm:
    """Source and target conversions to ``dtype``. Values match when the results are equal."""

    dtype: DataType
    of_source: Conversion
    of_target: Conversion

    def multiset(self) -> ComparisonForm:
        """Return an order-insensitive array form that applies this form to each element."""
        return ComparisonForm(
            ArrayType(self.dtype),
            lambda array: sort_array(transform(array, self.of_source)),
            lambda array: sort_array(transform(array, self.of_target)),
        )


def typed_form(
    source: DataType, target: DataType, common_type: DataType
) -> ComparisonForm:
    """Build a form that converts both sides to canonical values of ``common_type``."""
    return ComparisonForm(
        orderable_type(common_type),
        lambda value: canonical(value, source, common_type),
        lambda value: canonical(value, target, common_type),
    )


def lenient_record_form(
    fields: Sequence[tuple[StructField, StructField]],
) -> ComparisonForm:
    """Build a struct form equivalent to comparing ``canonical_json``; results are never null.

    The JSON strings are equal if each serialized field is, and most types can be compared without
    serializing them. This is faster and avoids shuffling field names.
    """
    forms = [
        _json_field_form(source.dataType, target.dataType) for source, target in fields
    ]
    dtype = StructType(
        [StructField(f"_{i}", form.dtype) for i, form in enumerate(forms)]
    )

    def build_conversion(side: int, conversions: list[Conversion]) -> Conversion:
        return lambda record: struct(
            *[
                convert(record[pair[side].name])
                for convert, pair in zip(conversions, fields)
            ]
        ).cast(dtype)

    return ComparisonForm(
        dtype,
        build_conversion(0, [form.of_source for form in forms]),
        build_conversion(1, [form.of_target for form in forms]),
    )


def _json_field_form(source: DataType, target: DataType) -> ComparisonForm:
    if isinstance(source, IntegralType) and isinstance(target, IntegralType):
        return typed_form(source, target, LongType())
    if source == target:
        if source == StringType() or isinstance(source, _LOSSLESS_JSON_TYPES):
            return typed_form(source, target, source)
        if isinstance(source, TimestampType):
            return ComparisonForm(LongType(), unix_millis, unix_millis)
        if isinstance(source, TimestampNTZType):
            return ComparisonForm(LongType(), millisecond_number, millisecond_number)
    return ComparisonForm(StringType(), _json_text, _json_text)


def _json_text(value: Column) -> Column:
    return to_json(struct(value.alias("value")), LOSSY_JSON)
