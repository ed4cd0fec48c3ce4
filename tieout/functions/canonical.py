"""Normalize values to canonical forms so that equality ignores differences in representation.

Spark compares structs by position and arrays in order, and cannot compare maps at all. Once both
sides are in canonical form they can be compared, grouped, joined and hashed like any scalar.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    equal_null,
    isnotnull,
    lit,
    map_entries,
    map_from_entries,
    regexp_replace,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tieout.functions.types import (
    FLOAT_TYPES,
    NESTED_TYPES,
    map_entries_type,
    find_field,
    is_struct_array,
    orderable_type,
    same_type,
)

LOSSY_JSON = {"ignoreNullFields": "true"}
_LOSSLESS_JSON = {
    **LOSSY_JSON,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def conform(
    value: Column, to_type: DataType, from_type: DataType | None = None
) -> Column:
    """Convert ``value`` to ``to_type``, recursively matching struct fields by name.

    Null structs stay null, and a map converted to an array becomes its sorted entries.
    If ``from_type`` is given, parts that already match are left unchanged, scalars are
    cast, and missing fields become null. Otherwise every nesting level is rebuilt.
    """
    if from_type is not None and same_type(from_type, to_type):
        return value
    if isinstance(from_type, NullType):
        return lit(None).cast(to_type)
    if isinstance(to_type, MapType):
        entries_type = None if from_type is None else map_entries_type(from_type)
        return map_from_entries(
            conform(map_entries(value), map_entries_type(to_type), entries_type)
        )
    if isinstance(from_type, MapType):
        return sort_array(
            conform(map_entries(value), to_type, map_entries_type(from_type))
        )
    if isinstance(to_type, ArrayType):
        element_type = None if from_type is None else from_type.elementType
        return transform(
            value, lambda item: conform(item, to_type.elementType, element_type)
        )
    if isinstance(to_type, StructType) and isinstance(from_type, NumericType):
        return _lossless_number(value, from_type, to_type["exact"].dataType)
    if isinstance(to_type, StructType):
        fields = [
            _conform_field(value, field, from_type).alias(field.name)
            for field in to_type
        ]
        return when(isnotnull(value), struct(*fields))
    if (
        isinstance(from_type, DecimalType)
        and from_type.scale > 0
        and isinstance(to_type, StringType)
    ):
        # try_cast avoids scientific notation. Strip trailing zeros so the scale does not matter.
        return regexp_replace(value.try_cast(to_type), r"\.?0+$", "")
    return value if from_type is None else value.cast(to_type)


def _lossless_number(
    value: Column, from_type: NumericType, exact_type: DataType
) -> Column:
    """Encode a number as its ``nearest`` double, plus its ``exact`` value if that cast is lossy."""
    nearest = value.cast("double")
    exact = lit(None).cast(exact_type)
    if not isinstance(from_type, FLOAT_TYPES):
        # Casting 2**63 back to a long saturates to 2**63 - 1, which would falsely appear lossless.
        round_trips = equal_null(nearest.try_cast(from_type), value) & (
            value != 2**63 - 1
        )
        exact = when(~round_trips, value)
    return when(
        isnotnull(value), struct(nearest.alias("nearest"), exact.alias("exact"))
    )


def _conform_field(
    record: Column, to_field: StructField, from_type: StructType | None
) -> Column:
    if from_type is None:
        return conform(record[to_field.name], to_field.dataType)
    from_field = find_field(from_type, to_field.name)
    if from_field is None:
        return lit(None).cast(to_field.dataType)
    return conform(record[from_field.name], to_field.dataType, from_field.dataType)


def canonical(
    value: Column, dtype: DataType, common_type: DataType | None = None
) -> Column:
    """Convert a ``dtype`` column to strict canonical form, using ``common_type`` if given.

    A top-level array is treated as a multiset and sorted. Nested arrays keep
    their order. Maps become sorted entries.
    """
    conformed = conform(
        value, orderable_type(dtype if common_type is None else common_type), dtype
    )
    return sort_array(conformed) if isinstance(dtype, ArrayType) else conformed


def canonical_json(value: Column, dtype: DataType, sort_fields: bool = True) -> Column:
    """Serialize a struct to a JSON string, or an array of structs to sorted JSON strings.

    Includes the fields of ``dtype``, sorted by name unless ``sort_fields`` is false. This is lossy:
    null fields are omitted, a null struct becomes ``{}``, and timestamps truncate to milliseconds.
    """
    if is_struct_array(dtype):
        return sort_array(
            transform(
                value, lambda item: canonical_json(item, dtype.elementType, sort_fields)
            )
        )
    if not isinstance(dtype, StructType):
        raise TypeError(
            f"expected a struct or an array of structs, not {dtype.simpleString()}"
        )
    names = sorted(dtype.names) if sort_fields else dtype.names
    record = struct(*[value[name].alias(name) for name in names])
    return to_json(record, LOSSY_JSON)


def exact_text(value: Column, dtype: DataType) -> Column:
    """Serialize a canonical value to a lossless, equality-preserving string. Nulls stay null."""
    value = _normalize_negative_zero(value, dtype)
    if isinstance(dtype, NESTED_TYPES):
        return to_json(value, _LOSSLESS_JSON)
    if isinstance(dtype, BinaryType):
        return F.hex(value)
    if isinstance(dtype, TimestampType):
        # The UTC offset disambiguates local times that repeat when daylight saving time ends.
        return date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
    return value.cast("string")


def _normalize_negative_zero(value: Column, dtype: DataType) -> Column:
    if not _contains_floats(dtype):
        return value
    if isinstance(dtype, ArrayType):
        return transform(
            value, lambda item: _normalize_negative_zero(item, dtype.elementType)
        )
    if isinstance(dtype, StructType):
        fields = [
            _normalize_negative_zero(value[f.name], f.dataType).alias(f.name)
            for f in dtype
        ]
        return when(isnotnull(value), struct(*fields))
    return when(value == 0, F.abs(value)).otherwise(value)


def _contains_floats(dtype: DataType) -> bool:
    if isinstance(dtype, ArrayType):
        return _contains_floats(dtype.elementType)
    if isinstance(dtype, StructType):
        return any(_contains_floats(field.dataType) for field in dtype)
    return isinstance(dtype, FLOAT_TYPES)
