"""Encode values and their differences as feature tokens for a classifier."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat_ws,
    equal_null,
    floor,
    isnull,
    lit,
    log,
    regexp_replace,
    size,
    sort_array,
    startswith,
    trim,
    upper,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tieout.functions.changes import NON_ASCII, time_shift
from tieout.functions.types import is_struct_array


def build_feature_token(name: str, value: Column) -> Column:
    """Build a ``name=value`` token. A null value gets its own token, just ``name``."""
    return concat_ws("=", lit(name), value.cast("string"))


def order_of_magnitude(number: Column, base: float = 10.0) -> Column:
    """Return the order of magnitude of a number's absolute value, or null for zero."""
    return floor(log(base, F.abs(number.cast("double"))))


def classify_difference(source: Column, target: Column, dtype: DataType) -> Column:
    """Return a low-cardinality label describing how two unequal canonical values differ."""
    return (
        when(isnull(target), "lost")
        .when(isnull(source), "filled")
        .otherwise(_classify_value_change(source, target, dtype))
    )


def _classify_value_change(source: Column, target: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StringType):
        return (
            when(trim(source) == trim(target), "padding")
            .when(upper(source) == upper(target), "letter_case")
            .when(regexp_replace(source, NON_ASCII, "?") == target, "encoding")
            .when(startswith(source, target), "truncated")
            .when(source.rlike(NON_ASCII) & target.rlike(NON_ASCII), "accented")
            .otherwise("other")
        )
    if isinstance(dtype, NumericType):
        delta = target.cast("double") - source.cast("double")
        return when(target == 0, "zeroed").otherwise(
            build_feature_token("moved", order_of_magnitude(delta))
        )
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return time_shift(source, target)["kind"]
    if isinstance(dtype, StructType):
        change_types = [
            when(
                ~equal_null(source[field.name], target[field.name]),
                classify_difference(
                    source[field.name], target[field.name], field.dataType
                ),
            )
            for field in dtype
        ]
        return concat_ws("+", sort_array(array_distinct(array(*change_types))))
    if isinstance(dtype, ArrayType):
        size_delta = size(target) - size(source)
        size_label = when(size_delta < 0, "fewer").when(size_delta > 0, "more")
        if not is_struct_array(dtype):
            return size_label.otherwise("altered")
        changed_fields = [
            when(sort_array(source[name]) != sort_array(target[name]), name)
            for name in dtype.elementType.names
        ]
        return size_label.otherwise(concat_ws("+", *changed_fields))
    return lit("changed")
