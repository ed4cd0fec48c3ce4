"""Equality checks for two columns of the same DataFrame. Results are never null.

Columns of different types use Spark's implicit casts. The operators know both schemas, so they
first convert the columns to a lossless common type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, equal_null, lit, sort_array
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from tieout.functions.canonical import canonical, canonical_json, conform
from tieout.functions.types import NESTED_TYPES, is_struct_array
from tieout.modes import Mode


def scalar_equal(left: Column, right: Column, mode: Mode | str = Mode.STRICT) -> Column:
    """Check exact equality, with NaN equal to NaN. Null matches non-null only in lenient mode."""
    if Mode(mode) is Mode.STRICT:
        return equal_null(left, right)
    return coalesce(left == right, lit(True))


def array_equal(left: Column, right: Column, mode: Mode | str = Mode.STRICT) -> Column:
    """Compare arrays as multisets: ``[1, 2]`` equals ``[2, 1]`` but not ``[1, 2, 2]``."""
    return scalar_equal(sort_array(left), sort_array(right), mode)


def struct_equal(
    left: Column, right: Column, dtype: StructType, mode: Mode | str = Mode.STRICT
) -> Column:
    """Compare structs on the fields of ``dtype``, matched by name; other fields are ignored."""
    return _records_equal(left, right, dtype, Mode(mode))


def struct_array_equal(
    left: Column, right: Column, dtype: ArrayType, mode: Mode | str = Mode.STRICT
) -> Column:
    """Compare struct arrays as multisets on the fields of ``dtype``, ignoring field order."""
    return _records_equal(left, right, dtype, Mode(mode))


def values_equal(
    left: Column, right: Column, dtype: DataType, mode: Mode | str = Mode.STRICT
) -> Column:
    """Apply the equality check for ``dtype``. Maps compare strictly, ignoring entry order."""
    if isinstance(dtype, MapType):
        return _records_equal(left, right, dtype, Mode.STRICT)
    if isinstance(dtype, StructType):
        return struct_equal(left, right, dtype, mode)
    if is_struct_array(dtype):
        return struct_array_equal(left, right, dtype, mode)
    if isinstance(dtype, ArrayType):
        if isinstance(dtype.elementType, NESTED_TYPES):
            left, right = (
                canonical(conform(array, dtype), dtype) for array in (left, right)
            )
        return array_equal(left, right, mode)
    return scalar_equal(left, right, mode)


def _records_equal(left: Column, right: Column, dtype: DataType, mode: Mode) -> Column:
    def canonicalize(value: Column) -> Column:
        if mode is Mode.LENIENT:
            return canonical_json(value, dtype)
        return canonical(conform(value, dtype), dtype)

    return scalar_equal(canonicalize(left), canonicalize(right), mode)
