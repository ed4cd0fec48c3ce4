"""Diff cells, struct fields, array elements, map entries and whole rows."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    equal_null,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode_outer,
    size,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tieout.functions.canonical import canonical_json, exact_text
from tieout.functions.changes import classify_change
from tieout.functions.equality import scalar_equal
from tieout.functions.logic import any_of
from tieout.functions.names import Key, key_names, quoted_col, quote_all
from tieout.functions.types import is_struct_array
from tieout.operators.pairing import (
    SOURCE_ROWS,
    SRC,
    TARGET_ROWS,
    TGT,
    count_keys,
    unique_pairs,
)
from tieout.operators.skew import salted_join
from tieout.plans.comparison import Comparison, build_column_checks, plan_comparison
from tieout.sources.workspace import checkpoint_eagerly

COLUMN_NAME = "column_name"
SOURCE_VALUE = "source_value"
TARGET_VALUE = "target_value"
SOURCE_COUNT = "source_count"
TARGET_COUNT = "target_count"
ELEMENT = "element"


def pair_column_values(
    source: DataFrame, target: DataFrame, key: Key, column: str
) -> DataFrame:
    """Return ``key, source_value, target_value`` per unique pair for one canonicalized column."""
    plan = plan_comparison(source, target, key, columns=[column])
    pairs, [(source_col, target_col)] = pair_check_values(source, target, plan)
    return pairs.select(
        *quote_all(plan.key),
        source_col.alias(SOURCE_VALUE),
        target_col.alias(TARGET_VALUE),
    )


def diff_cells(
    source: DataFrame, target: DataFrame, key: Key, exclude: Collection[str] = ()
) -> DataFrame:
    """Return ``key, column_name, kind, source_value, target_value`` for each differing cell.

    Covers the shared columns of the unique pairs. Values are rendered as strings, using JSON for
    nested types. ``kind`` is ``lost``, ``filled`` or ``changed``.
    """
    plan = plan_comparison(source, target, key, exclude=exclude)
    pairs, value_cols = pair_check_values(source, target, plan)
    candidates = [
        (
            ~scalar_equal(source_col, target_col),
            [
                lit(check.name),
                exact_text(source_col, check.dtype),
                exact_text(target_col, check.dtype),
            ],
        )
        for check, (source_col, target_col) in zip(plan.checks, value_cols)
    ]
    diffs = _explode_matching_candidates(
        pairs, plan.key, candidates, [COLUMN_NAME, SOURCE_VALUE, TARGET_VALUE]
    )
    kind = classify_change(col(SOURCE_VALUE), col(TARGET_VALUE)).alias("kind")
    return diffs.select(
        *quote_all(plan.key), COLUMN_NAME, kind, SOURCE_VALUE, TARGET_VALUE
    )


def find_silent_changes(
    source: DataFrame, target: DataFrame, key: Key, exclude: Collection[str] = ()
) -> DataFrame:
    """Return ``key, column_name, reason`` for cells that fail strict mode but pass lenient mode.

    ``reason`` is ``lost`` or ``filled`` for a null on one side, ``null_struct`` for a null struct
    versus a struct of nulls, and ``nested`` for a difference lost in JSON serialization.
    """
    plan = plan_comparison(source, target, key, exclude=exclude)
    pairs, value_cols = pair_check_values(source, target, plan)
    candidates = []
    for check, (source_col, target_col) in zip(plan.checks, value_cols):
        null_mismatch = isnull(source_col) != isnull(target_col)
        source_type = source.schema[check.name].dataType
        if isinstance(source_type, MapType):
            continue
        if isinstance(source_type, StructType):
            is_silent = _is_difference_lost_in_json(source_col, target_col, check.dtype)
            reason = when(null_mismatch, "null_struct").otherwise("nested")
        elif is_struct_array(source_type):
            is_silent = null_mismatch | _is_difference_lost_in_json(
                source_col, target_col, check.dtype
            )
            reason = when(
                null_mismatch, classify_change(source_col, target_col)
            ).otherwise("nested")
        else:
            is_silent = null_mismatch
            reason = classify_change(source_col, target_col)
        candidates.append((is_silent, [lit(check.name), reason]))
    return _explode_matching_candidates(
        pairs, plan.key, candidates, [COLUMN_NAME, "reason"]
    )


def diff_struct_fields(
    source: DataFrame, target: DataFrame, key: Key, column: str
) -> DataFrame:
    """Return ``key, field_name, source_value, target_value`` for each differing struct field.

    The fields of a null struct are treated as null. A struct that is null on only one side produces
    an additional row named after the column, with ``present`` on the non-null side.
    """
    pairs = pair_column_values(source, target, key, column)
    sides = [col(SOURCE_VALUE), col(TARGET_VALUE)]
    presence = [when(isnotnull(side), "present") for side in sides]
    candidates = [(~scalar_equal(*presence), [lit(column), *presence])]
    for field in pairs.schema[SOURCE_VALUE].dataType:
        values = [side[field.name] for side in sides]
        string_cols = [exact_text(value, field.dataType) for value in values]
        candidates.append((~scalar_equal(*values), [lit(field.name), *string_cols]))
    return _explode_matching_candidates(
        pairs, key, candidates, ["field_name", SOURCE_VALUE, TARGET_VALUE]
    )


def diff_map_entries(
    source: DataFrame, target: DataFrame, key: Key, column: str
) -> DataFrame:
    """Return ``key, entry_key, kind, source_value, target_value`` for each differing map entry.

    ``kind`` is ``lost``, ``added`` or ``changed``. An entry with a null value counts as present,
    and a null map is treated as empty.
    """
    key_cols = quote_all(key_names(key))
    in_source = col(SOURCE_COUNT) > 0
    in_target = col(TARGET_COUNT) > 0
    value = col(f"{ELEMENT}.value")
    kind = when(~bool_or(in_target), "lost").when(~bool_or(in_source), "added")
    return (
        diff_array_elements(pair_column_values(source, target, key, column))
        .groupBy(*key_cols, col(f"{ELEMENT}.key").alias("entry_key"))
        .agg(
            kind.otherwise("changed").alias("kind"),
            F.max(when(in_source, value)).alias(SOURCE_VALUE),
            F.max(when(in_target, value)).alias(TARGET_VALUE),
        )
    )


def diff_array_elements(pairs: DataFrame) -> DataFrame:
    """Return the elements whose counts differ between the source and target arrays.

    ``pairs`` has one row per key and canonical arrays in ``source_value`` and ``target_value``.
    The result has the remaining columns plus ``element, source_count, target_count``. Null arrays
    are treated as empty, and null elements are counted like any other. Only unequal arrays are
    exploded, and no further shuffle is needed if ``pairs`` is already partitioned by key.
    """
    mismatches = pairs.filter(~equal_null(SOURCE_VALUE, TARGET_VALUE))
    return _count_elements(mismatches).filter(col(SOURCE_COUNT) != col(TARGET_COUNT))


def count_unmatched_elements(pairs: DataFrame) -> DataFrame:
    """Count the elements outside the multiset intersection for every row of ``pairs``.

    Takes the same input as :func:`diff_array_elements` and returns its passthrough columns plus
    ``n_lost`` (source only) and ``n_added`` (target only).
    """
    is_mismatch = ~equal_null(SOURCE_VALUE, TARGET_VALUE)
    masked_pairs = pairs.withColumns(
        {side: when(is_mismatch, col(side)) for side in (SOURCE_VALUE, TARGET_VALUE)}
    )
    count_diff = col(SOURCE_COUNT) - col(TARGET_COUNT)
    zero = lit(0)
    return (
        _count_elements(masked_pairs)
        .groupBy(*_get_passthrough_columns(pairs))
        .agg(
            F.sum(greatest(count_diff, zero)).alias("n_lost"),
            F.sum(greatest(-count_diff, zero)).alias("n_added"),
        )
    )


def count_rows_by_value(
    source: DataFrame, target: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each distinct combination of ``columns`` with ``source_rows`` and ``target_rows``."""
    checks = build_column_checks(source, target, columns)
    return count_keys(
        source.select(*[check.source.alias(check.name) for check in checks]),
        target.select(*[check.target.alias(check.name) for check in checks]),
        [check.name for check in checks],
    )


def diff_rows_without_key(
    source: DataFrame, target: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare the tables as multisets and return the distinct rows whose counts differ."""
    return count_rows_by_value(source, target, columns).filter(
        col(SOURCE_ROWS) != col(TARGET_ROWS)
    )


def find_rekeyed_rows(
    source: DataFrame, target: DataFrame, key: Key, value_columns: Sequence[str]
) -> DataFrame:
    """Return ``source_key, target_key, n_departed, n_candidates`` for rows whose key changed.

    A row is rekeyed if, in the target, its ``value_columns`` values are missing under the original
    key and present under a key that did not have them in the source. Each such source key produces
    one row, with the lowest of the ``n_candidates`` matching target keys; both keys are structs,
    and nulls sort first. ``n_departed`` counts the source keys that lost the same values, so the
    match is unambiguous when both counts are 1.
    """
    key_struct = struct(*quote_all(key_names(key)))
    source_key, target_key = (
        when(col(count_col) == 0, key_struct)
        for count_col in (TARGET_ROWS, SOURCE_ROWS)
    )
    unmatched = checkpoint_eagerly(
        count_rows_by_value(source, target, [*key_names(key), *value_columns])
        .filter(least(SOURCE_ROWS, TARGET_ROWS) == 0)
        .select(source_key, target_key, struct(*quote_all(value_columns)))
        .toDF("source_key", "target_key", "content")
    )
    candidates = unmatched.groupBy("content").agg(
        F.min("target_key").alias("target_key"),
        count("source_key").alias("n_departed"),
        count("target_key").alias("n_candidates"),
    )
    source_only = unmatched.filter(isnotnull("source_key")).drop("target_key")
    return salted_join(
        source_only, candidates.filter("n_candidates > 0"), "content", "inner"
    ).drop("content")


def pair_check_values(
    source: DataFrame, target: DataFrame, plan: Comparison
) -> tuple[DataFrame, list[tuple[Column, Column]]]:
    """Return the unique pairs and each check's canonical source and target columns."""
    sides = plan.source_values(source), plan.target_values(target)
    pairs = unique_pairs(*sides, plan.key, plan.mode)
    return pairs, [
        (
            quoted_col(SRC, plan.source_slot(check)),
            quoted_col(TGT, plan.target_slot(check)),
        )
        for check in plan.checks
    ]


def _explode_matching_candidates(
    pairs: DataFrame,
    key: Key,
    candidates: Sequence[tuple[Column, Sequence[Column]]],
    output_names: Sequence[str],
) -> DataFrame:
    """Explode each pair into one row of string columns per candidate whose condition is true."""
    row_type = StructType([StructField(name, StringType()) for name in output_names])
    rows = array(
        *[
            when(condition, struct(*cols).cast(row_type))
            for condition, cols in candidates
        ]
    )
    return pairs.filter(any_of(condition for condition, _ in candidates)).select(
        *quote_all(key_names(key)),
        inline(array_compact(rows.cast(ArrayType(row_type)))),
    )


def _is_difference_lost_in_json(
    source_col: Column, target_col: Column, dtype: DataType
) -> Column:
    json_equal = canonical_json(source_col, dtype) == canonical_json(target_col, dtype)
    return ~scalar_equal(source_col, target_col) & json_equal


def _get_passthrough_columns(pairs: DataFrame) -> list[str]:
    return quote_all(
        name for name in pairs.columns if name not in (SOURCE_VALUE, TARGET_VALUE)
    )


def _count_elements(pairs: DataFrame) -> DataFrame:
    """Count each element per row and side. A row with no elements yields one row of zeros."""
    passthrough_cols = _get_passthrough_columns(pairs)
    source_array, target_array = (
        coalesce(side, array()) for side in (SOURCE_VALUE, TARGET_VALUE)
    )
    from_source = col("_position") < col("_source_size")
    return (
        pairs.select(
            *passthrough_cols,
            size(source_array).alias("_source_size"),
            concat(source_array, target_array).alias("_both"),
        )
        .select(
            *passthrough_cols,
            "_source_size",
            posexplode_outer("_both").alias("_position", ELEMENT),
        )
        .groupBy(*passthrough_cols, ELEMENT)
        .agg(
            count_if(from_source).alias(SOURCE_COUNT),
            count_if(~from_source).alias(TARGET_COUNT),
        )
    )
