"""Type resolution for comparing source and target values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    CharType,
    DataType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
    VariantType,
    YearMonthIntervalType,
)

from tieout.errors import SchemaError

_MAX_DECIMAL_DIGITS = 38
_DOUBLE_DIGITS = 15
_INTEGER_DIGITS = {ByteType: 3, ShortType: 5, IntegerType: 10, LongType: 19}
_STRING_TYPES = (StringType, CharType, VarcharType)
_DATETIME_TYPES_WIDEST_FIRST = (TimestampType, TimestampNTZType, DateType)
FLOAT_TYPES = (FloatType, DoubleType)
NESTED_TYPES = (ArrayType, MapType, StructType)


def is_case_sensitive(df: DataFrame) -> bool:
    """Return whether ``spark.sql.caseSensitive`` is enabled in the DataFrame's session."""
    return df.sparkSession.conf.get("spark.sql.caseSensitive").lower() == "true"


def find_field(
    schema: StructType, name: str, case_sensitive: bool = False
) -> StructField | None:
    """Return the field called ``name``, preferring an exact-case match, or None if not found."""
    if name in schema.names:
        return schema[name]
    if case_sensitive:
        return None
    return next((field for field in schema if field.name.lower() == name.lower()), None)


def same_type(left: DataType, right: DataType) -> bool:
    """Return whether two types are equal, ignoring nullability and field comments."""
    return left.simpleString() == right.simpleString()


def is_struct_array(dtype: DataType) -> bool:
    """Return whether ``dtype`` is an array of structs."""
    return isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StructType)


def is_hashable(dtype: DataType) -> bool:
    """Return whether Spark can hash ``dtype``, meaning it contains no maps or variants."""
    if isinstance(dtype, ArrayType):
        return is_hashable(dtype.elementType)
    if isinstance(dtype, StructType):
        return all(is_hashable(field.dataType) for field in dtype)
    return not isinstance(dtype, (MapType, VariantType))


def map_entries_type(dtype: MapType) -> ArrayType:
    """Return the result type of ``map_entries`` for ``dtype``."""
    return ArrayType(
        StructType().add("key", dtype.keyType).add("value", dtype.valueType)
    )


def orderable_type(dtype: DataType, sort_fields: bool = False) -> DataType:
    """``dtype`` with each map as an array of entries, since Spark cannot compare or sort maps."""
    if isinstance(dtype, MapType):
        return orderable_type(map_entries_type(dtype), sort_fields)
    if isinstance(dtype, ArrayType):
        return ArrayType(orderable_type(dtype.elementType, sort_fields))
    if isinstance(dtype, StructType):
        fields = (
            sorted(dtype, key=lambda field: field.name) if sort_fields else dtype.fields
        )
        return StructType(
            [
                StructField(f.name, orderable_type(f.dataType, sort_fields))
                for f in fields
            ]
        )
    return dtype


def common_type(
    source: DataType,
    target: DataType,
    path: str,
    case_sensitive: bool = False,
    implicit_casts: bool = False,
) -> DataType:
    """Return a type that can represent both source and target values.

    Structs follow the source's fields and field order. Fields are matched by name, and target-only
    fields are dropped. Numeric types are widened, falling back to strings when no single decimal
    type fits both sides. When a float is compared with a type that exceeds double precision, the
    result is a struct of the ``nearest`` double and, if that conversion is lossy, the ``exact``
    value. With ``implicit_casts``, such values are rounded instead, strings are cast to the other
    side's type, and dates are widened to timestamps.

    Raises:
        SchemaError: If the types are incompatible. The message includes the conflicting ``path``.
    """

    def recurse(
        source_child: DataType, target_child: DataType, child_path: str
    ) -> DataType:
        return common_type(
            source_child, target_child, child_path, case_sensitive, implicit_casts
        )

    match source, target:
        case (VariantType(), _) | (_, VariantType()):
            raise SchemaError(
                f"{path}: variant values have no equality; extract typed columns"
            )
        case (NullType(), other) | (other, NullType()):
            return other
        case ArrayType(), ArrayType():
            return ArrayType(recurse(source.elementType, target.elementType, path))
        case MapType(), MapType():
            return MapType(
                recurse(source.keyType, target.keyType, f"{path}.key"),
                recurse(source.valueType, target.valueType, f"{path}.value"),
            )
        case StructType(), StructType():
            schema = StructType()
            for src, tgt in match_fields(source, target, path, case_sensitive):
                schema.add(
                    src.name, recurse(src.dataType, tgt.dataType, f"{path}.{src.name}")
                )
            return schema

    if not implicit_casts and (exact := find_type_losing_precision(source, target)):
        return StructType().add("nearest", DoubleType()).add("exact", exact)
    scalar_type = _lossless_type(source, target)
    if scalar_type is None and implicit_casts:
        scalar_type = _implicit_cast_type(source, target)
    if scalar_type is None:
        raise SchemaError(
            f"{path}: cannot compare {source.simpleString()} with {target.simpleString()}"
        )
    return scalar_type


def find_type_losing_precision(left: DataType, right: DataType) -> DataType | None:
    """Return the exact type of a float/exact pair if it exceeds double precision, else None."""
    for exact, other in ((left, right), (right, left)):
        is_decimal = isinstance(exact, DecimalType)
        precision = (
            exact.precision if is_decimal else _INTEGER_DIGITS.get(type(exact), 0)
        )
        if isinstance(other, FLOAT_TYPES) and precision > _DOUBLE_DIGITS:
            return exact
    return None


def match_fields(
    source: StructType, target: StructType, path: str, case_sensitive: bool = False
) -> list[tuple[StructField, StructField]]:
    """Match each source field to a target field by name, raising SchemaError if any is missing."""
    pairs = [
        (field, find_field(target, field.name, case_sensitive)) for field in source
    ]
    missing = [src.name for src, tgt in pairs if tgt is None]
    if missing:
        raise SchemaError(f"{path}: the target lacks {', '.join(missing)}")
    return pairs


def _lossless_type(left: DataType, right: DataType) -> DataType | None:
    if isinstance(left, _STRING_TYPES) and isinstance(right, _STRING_TYPES):
        # Plain StringType uses binary comparison, regardless of the columns' declared collation.
        return StringType()
    if same_type(left, right):
        return left
    if isinstance(left, NumericType) and isinstance(right, NumericType):
        return _wider_numeric_type(left, right)
    for interval_type in (DayTimeIntervalType, YearMonthIntervalType):
        if isinstance(left, interval_type) and isinstance(right, interval_type):
            return interval_type()
    return None


def _wider_numeric_type(left: NumericType, right: NumericType) -> DataType:
    if isinstance(left, FLOAT_TYPES) or isinstance(right, FLOAT_TYPES):
        return DoubleType()
    if isinstance(left, IntegralType) and isinstance(right, IntegralType):
        return max(left, right, key=lambda dtype: _INTEGER_DIGITS[type(dtype)])
    decimal_types = [
        (
            dtype
            if isinstance(dtype, DecimalType)
            else DecimalType(_INTEGER_DIGITS[type(dtype)])
        )
        for dtype in (left, right)
    ]
    scale = max(dtype.scale for dtype in decimal_types)
    precision = scale + max(dtype.precision - dtype.scale for dtype in decimal_types)
    return (
        DecimalType(precision, scale)
        if precision <= _MAX_DECIMAL_DIGITS
        else StringType()
    )


def _implicit_cast_type(left: DataType, right: DataType) -> DataType | None:
    if isinstance(left, NESTED_TYPES) or isinstance(right, NESTED_TYPES):
        return None
    if isinstance(left, _STRING_TYPES) or isinstance(right, _STRING_TYPES):
        other = right if isinstance(left, _STRING_TYPES) else left
        if isinstance(other, NumericType):
            return LongType() if isinstance(other, IntegralType) else DoubleType()
        return other
    if isinstance(left, _DATETIME_TYPES_WIDEST_FIRST) and isinstance(
        right, _DATETIME_TYPES_WIDEST_FIRST
    ):
        return min(
            left,
            right,
            key=lambda dtype: _DATETIME_TYPES_WIDEST_FIRST.index(type(dtype)),
        )
    return None
