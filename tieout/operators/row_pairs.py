"""Count the row pairs that fail a lenient check without materializing the pairs.

Lenient mode compares every source row with every target row that has the same key. A key with a
million rows on each side has a trillion pairs, so equal rows are grouped and their counts
multiplied.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tieout.functions.logic import key_is_complete
from tieout.functions.names import Key, quoted_col, quote_all
from tieout.modes import Mode
from tieout.operators.audit import audit
from tieout.operators.pairing import SOURCE_ROWS, SRC, TARGET_ROWS, TGT, union_sides
from tieout.operators.skew import find_hot_keys_if_large, salted_join, prefilter_by_keys
from tieout.plans.checks import CONTENT
from tieout.plans.comparison import Comparison, plan_comparison, cast_key_columns
from tieout.plans.rule import BackfillRule
from tieout.sources.workspace import ScratchSpace, checkpoint_eagerly


def count_content_failures(
    source: DataFrame, target: DataFrame, key: Key, exclude: Collection[str] = ()
) -> DataFrame:
    """Return ``key, n_row_pairs, n_failed`` for keys with a row pair that fails a content check.

    One scan of both tables finds the failing keys and resolves those with one row on each side.
    Only the rows of failing keys with duplicates are read again, to count their matching pairs.
    """
    plan = plan_comparison(source, target, key, exclude=exclude, mode=Mode.LENIENT)
    audit_result = audit(source, target, plan)
    failure_flags = [
        ~audit_result.outcome(CONTENT, check.name) for check in plan.checks
    ]
    failed_keys = audit_result.rows.filter(~audit_result.passed(CONTENT)).select(
        *quote_all(plan.key),
        (col(SOURCE_ROWS) * col(TARGET_ROWS)).alias("n_row_pairs"),
        (col(SOURCE_ROWS) + col(TARGET_ROWS)).alias("_n_rows"),
        array(*failure_flags).cast("array<boolean>").alias("_contested"),
    )
    failed_keys = ScratchSpace(source.sparkSession, "row-pairs").table(
        "failing", failed_keys
    )
    pair_counts = failed_keys.select(*quote_all(plan.key), "n_row_pairs")

    duplicate_keys = failed_keys.filter(col("n_row_pairs") > 1)
    n_keys, n_rows = duplicate_keys.agg(count("*"), F.sum("_n_rows")).first()
    if n_keys == 0:
        return pair_counts.withColumn("n_failed", col("n_row_pairs"))
    rows = prefilter_by_keys(
        _union_check_values(source, target, plan), duplicate_keys, plan.key, n_keys
    )
    flags = duplicate_keys.select(*quote_all(plan.key), "_contested")
    rows = salted_join(
        rows, flags, plan.key, "inner", find_hot_keys_if_large(rows, plan.key, n_rows)
    )
    match_counts = _count_matching(
        checkpoint_eagerly(_count_row_versions(rows, plan)), plan, n_rows
    )
    n_failed = col("n_row_pairs") - coalesce("_n_matching", lit(0))
    return pair_counts.join(match_counts, plan.key, "left").select(
        *quote_all(pair_counts.columns), n_failed.alias("n_failed")
    )


def _union_check_values(
    source: DataFrame, target: DataFrame, plan: Comparison
) -> DataFrame:
    def select_check_values(table: DataFrame, is_source: bool) -> DataFrame:
        values = [check.source if is_source else check.target for check in plan.checks]
        return table.select(
            *cast_key_columns(table, plan.key_schema),
            lit(is_source).alias("_is_source"),
            *[
                value.alias(plan.source_slot(check))
                for value, check in zip(values, plan.checks)
            ],
        )

    return select_check_values(source, True).union(select_check_values(target, False))


def _count_row_versions(rows: DataFrame, plan: Comparison) -> DataFrame:
    """Count the occurrences of each distinct row per side as ``_weight``.

    Columns with no failing pair for the key are ignored. ``_filled`` flags which wildcard columns
    (those where null passes) are non-null. The other columns must match exactly, so their hash
    serves as a blocking key that splits a hot key into small blocks.
    """
    values = {
        check: when(col("_contested")[i], col(plan.source_slot(check))).alias(
            check.name
        )
        for i, check in enumerate(plan.checks)
    }
    wildcard_checks = [check for check in plan.checks if check.null_passes]
    non_null_flags = [
        isnotnull(quoted_col("_wildcards", check.name)) for check in wildcard_checks
    ]
    return (
        rows.groupBy(
            *quote_all(plan.key),
            "_is_source",
            struct(*[values[check] for check in wildcard_checks]).alias("_wildcards"),
            struct(*[values[c] for c in plan.checks if not c.null_passes]).alias(
                "_exact"
            ),
        )
        .agg(count("*").alias("_weight"))
        .withColumns({"_filled": array(*non_null_flags), "_block": xxhash64("_exact")})
    )


def _count_matching(versions: DataFrame, plan: Comparison, n_rows: int) -> DataFrame:
    """Count the matching row pairs per key and return ``key, _n_matching``.

    A null that passes acts as a wildcard, so matching rows cannot simply be grouped by value.
    For a given pair of null patterns, however, rows match exactly when they are equal in the
    columns that are non-null in both. Each row version is therefore joined to each null *pattern*
    of the other side within its block, then grouped by their common non-null columns. The cost is
    O(versions * patterns).
    """
    key = quote_all(plan.key)
    is_source = col("_is_source")
    mask = col("_filled")
    other_mask = col("_other_filled")
    join_key = [*plan.key, "_block", "_is_source"]
    null_patterns = versions.select(
        *key, "_block", (~is_source).alias("_is_source"), mask.alias("_other_filled")
    ).distinct()
    joined = salted_join(
        versions,
        null_patterns,
        join_key,
        "inner",
        find_hot_keys_if_large(versions, join_key, n_rows),
    )

    common_values = [
        when(other_mask[i], quoted_col("_wildcards", name)).alias(f"_common_{i}")
        for i, name in enumerate(versions.schema["_wildcards"].dataType.names)
    ]
    pattern_pair = when(is_source, concat(mask, other_mask)).otherwise(
        concat(other_mask, mask)
    )
    n_source, n_target = (
        F.sum(when(side, col("_weight"))) for side in (is_source, ~is_source)
    )
    return (
        joined.groupBy(
            *key, "_block", "_exact", pattern_pair.alias("_patterns"), *common_values
        )
        .agg((n_source * n_target).alias("_n_matching"))
        .groupBy(*key)
        .agg(F.sum("_n_matching").alias("_n_matching"))
    )


def count_rule_failures(
    source: DataFrame, target: DataFrame, key: Key, rule: BackfillRule
) -> DataFrame:
    """Count the row pairs that violate the rule and return ``key, rule_case, n_failed``.

    For each key and case, this is source rows times target rows, minus the pairs with equal values.
    """
    plan = plan_comparison(source, target, key, [rule], mode=Mode.LENIENT, columns=())
    key = quote_all(plan.key)
    unioned = union_sides(
        plan.source_values(source), plan.target_values(target), plan.key
    )

    def count_slot_failures(target_slot: str) -> DataFrame:
        """Count failures for the cases compared with ``target_slot``, usually all three."""
        expected_cols = {
            check.name: f"{SRC}.{plan.source_slot(check)}"
            for check in plan.checks
            if plan.target_slot(check) == target_slot
        }
        n_target = col("_n_held")
        failure_counts = [
            struct(
                lit(case).alias("rule_case"),
                (F.sum(case) * F.sum(n_target) - F.sum(col(case) * n_target)).alias(
                    "n_failed"
                ),
            )
            for case in expected_cols
        ]
        return (
            unioned.filter(key_is_complete(plan.key))
            .groupBy(*key, coalesce(f"{TGT}.{target_slot}", *expected_cols.values()))
            .agg(
                count(TGT).alias("_n_held"),
                *[count(expected_cols[case]).alias(case) for case in expected_cols],
            )
            .groupBy(*key)
            .agg(array(*failure_counts).alias("_counts"))
            .select(*key, inline("_counts"))
        )

    slots = sorted({plan.target_slot(check) for check in plan.checks})
    return reduce(DataFrame.union, map(count_slot_failures, slots)).filter(
        col("n_failed") > 0
    )
