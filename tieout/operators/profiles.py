"""Profile and compare two tables without row-level matching."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    bool_or,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    count_if,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sha2,
    struct,
    substring,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from tieout.functions.canonical import canonical, exact_text
from tieout.functions.names import Key, key_names, quoted_col, quote_all
from tieout.functions.times import TRUNCATION_UNITS, truncate_timestamp
from tieout.functions.types import is_struct_array, orderable_type
from tieout.operators.differences import COLUMN_NAME
from tieout.operators.pairing import SOURCE_ROWS, TARGET_ROWS
from tieout.plans.comparison import build_column_checks

SIDES = ("source", "target")
EMPTY_TABLE_FINGERPRINT = "0" * 64

_HEX_DIGITS_PER_LANE = 15
_FINGERPRINT_LANES = 3


def compare_schema_paths(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compare the type and non-null count of every column and nested field.

    Returns ``path, source_type, target_type, source_filled, target_filled``. Paths use dot
    notation through structs and arrays of structs. A field inside an array is counted once per
    element. Type and count are null on a side where the path is missing.
    """

    def profile_paths(df: DataFrame, side: str) -> DataFrame:
        entries = [
            struct(
                lit(path).alias("path"),
                lit(_type_label(dtype)).alias(f"{side}_type"),
                non_null_count.alias(f"{side}_filled"),
            )
            for field in df.schema
            for path, dtype, non_null_count in _iter_populated_counts(
                field.name, quoted_col(field.name), field.dataType
            )
        ]
        return df.agg(array(*entries).alias("paths")).select(inline("paths"))

    metric_columns = [
        f"{side}_{metric}" for metric in ("type", "filled") for side in SIDES
    ]
    return (
        profile_paths(source, "source")
        .unionByName(profile_paths(target, "target"), allowMissingColumns=True)
        .groupBy("path")
        .agg(*[F.max(name).alias(name) for name in metric_columns])
    )


def _iter_populated_counts(
    path: str, value: Column, dtype: DataType, in_array: bool = False
) -> Iterator[tuple[str, DataType, Column]]:
    """Yield the path, type and non-null count expression for this field and its nested fields.

    If ``in_array`` is true, ``value`` is an array of the field's values in each row.
    """
    if in_array:
        yield path, dtype, coalesce(F.sum(array_size(array_compact(value))), lit(0))
    else:
        yield path, dtype, count(value)
    if is_struct_array(dtype):
        value = flatten(array_compact(value)) if in_array else value
        dtype, in_array = dtype.elementType, True
    if isinstance(dtype, StructType):
        for field in dtype:
            yield from _iter_populated_counts(
                f"{path}.{field.name}", value[field.name], field.dataType, in_array
            )


def _type_label(dtype: DataType) -> str:
    if isinstance(dtype, StructType):
        return "struct"
    return "array<struct>" if is_struct_array(dtype) else dtype.simpleString()


def compare_profiles(
    source: DataFrame, target: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return exact ``nulls``, ``empties`` and ``distinct`` counts per column and side.

    Values are compared as in strict mode. Empty values are zero-length strings, binaries or arrays.
    All columns of both sides share one shuffle, with one row per distinct value per task.
    """
    checks = build_column_checks(source, target, columns)

    def unpivot_values(df: DataFrame, side: str) -> DataFrame:
        text_exprs = [exact_text(getattr(check, side), check.dtype) for check in checks]
        return df.select(
            lit(side == "source").alias("is_source"),
            posexplode(array(*text_exprs)).alias("position", "text"),
        )

    empty_texts = [
        "[]" if isinstance(check.dtype, ArrayType) else "" for check in checks
    ]
    text, position = col("text"), col("position")
    # Add a zero-count row per column so that empty tables still produce a profile.
    zero_counts = source.sparkSession.range(len(checks), numPartitions=1).select(
        col("id").cast("int"), lit(None), lit(0), lit(0)
    )
    value_counts = (
        unpivot_values(source, "source")
        .union(unpivot_values(target, "target"))
        .groupBy(position, text)
        .agg(
            count_if("is_source").alias("source"),
            count_if(~col("is_source")).alias("target"),
        )
        .union(zero_counts)
    )
    metrics = {
        "nulls": lambda n: F.sum(when(isnull(text), n).otherwise(0)),
        "empties": lambda n: F.sum(
            when(text == lit(empty_texts)[position], n).otherwise(0)
        ),
        "distinct": lambda n: count_if(isnotnull(text) & (n > 0)),
    }
    column_names = lit([check.name for check in checks])
    return value_counts.groupBy(column_names[position].alias(COLUMN_NAME)).agg(
        *[
            agg_func(col(side)).alias(f"{side}_{metric}")
            for metric, agg_func in metrics.items()
            for side in SIDES
        ]
    )


def fingerprints(df: DataFrame, group: Key, schema: StructType) -> DataFrame:
    """Return ``group, n_rows, fingerprint`` with an order-independent hash of each group's rows.

    ``schema`` specifies the columns to hash and their comparison types. Barring a hash collision,
    two groups have the same fingerprint exactly when they are strictly equal. The SHA-256 row
    digests are summed rather than XORed so that duplicate rows do not cancel out, and only the
    sums are shuffled.
    """
    schema = orderable_type(schema, sort_fields=True)
    input_types = [
        field.dataType for field in df.select(*quote_all(schema.names)).schema
    ]
    canonical_row = struct(
        *[
            canonical(quoted_col(field.name), input_type, field.dataType).alias(
                field.name
            )
            for field, input_type in zip(schema, input_types)
        ]
    )
    group = quote_all(key_names(group))
    lanes = [
        conv(
            substring("_digest", 1 + i * _HEX_DIGITS_PER_LANE, _HEX_DIGITS_PER_LANE),
            16,
            10,
        )
        for i in range(_FINGERPRINT_LANES)
    ]
    lane_sums = [F.sum(lane.cast("bigint").cast("decimal(38,0)")) for lane in lanes]
    return (
        df.select(*group, sha2(exact_text(canonical_row, schema), 256).alias("_digest"))
        .groupBy(*group)
        .agg(
            count("*").alias("n_rows"),
            sha2(concat_ws(":", count("*"), *lane_sums), 256).alias("fingerprint"),
        )
    )


def find_mismatched_time_slices(row_counts: DataFrame, time_column: str) -> DataFrame:
    """Return ``level, slice_start, source_rows, target_rows`` per mismatched day, hour and minute.

    ``row_counts`` holds each distinct row with its source and target counts, as returned by
    ``count_rows_by_value``. The timestamp is part of the row value, so a slice differs exactly
    when it contains a row with unequal counts. Rows with a null timestamp are excluded.
    """
    timestamp = quoted_col(time_column)
    totals = [
        F.sum(SOURCE_ROWS).alias(SOURCE_ROWS),
        F.sum(TARGET_ROWS).alias(TARGET_ROWS),
    ]
    minute_counts = (
        row_counts.filter(isnotnull(timestamp))
        .groupBy(truncate_timestamp("minute", timestamp).alias("minute"))
        .agg(*totals, bool_or(col(SOURCE_ROWS) != col(TARGET_ROWS)).alias("differs"))
    )
    slices = [
        struct(
            lit(unit).alias("level"),
            truncate_timestamp(unit, col("minute")).alias("slice_start"),
        )
        for unit in TRUNCATION_UNITS
    ]
    return (
        minute_counts.select(
            inline(array(*slices)), SOURCE_ROWS, TARGET_ROWS, "differs"
        )
        .groupBy("level", "slice_start")
        .agg(*totals, bool_or("differs").alias("differs"))
        .filter("differs")
        .drop("differs")
    )
