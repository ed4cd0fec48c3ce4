"""Remediate findings: repair a target table, merge changes into it and flag rejected rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    equal_null,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from tieout.functions.canonical import canonical, conform
from tieout.functions.logic import all_of, key_is_complete
from tieout.functions.names import Key, key_names, quoted_col, quote, quote_all
from tieout.functions.types import common_type, find_field
from tieout.operators.audit import NULL_KEY, PAIRED, audit
from tieout.operators.pairing import (
    SOURCE_ROWS,
    SRC,
    TARGET_ROWS,
    TGT,
    align,
    shared_columns,
)
from tieout.operators.skew import salted_join
from tieout.plans.checks import CONTENT, RULE
from tieout.plans.comparison import (
    Comparison,
    key_schema,
    plan_comparison,
    cast_key_columns,
)
from tieout.plans.rule import BackfillRule, require_struct_array

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
DEDUPLICATE = "collapse"
NEW_ROW = "new_row"


def plan_repair_actions(
    source: DataFrame, target: DataFrame, key: Key, sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Plan the actions needed for the target to contain each source row exactly once.

    Returns ``key, target_rows, new_row, action``. Source rows that share a key must be identical.
    The action is ``insert``, ``update``, ``delete`` or ``collapse`` (deduplicate target rows), and
    ``new_row`` holds the source's shared columns. Keys that already match are omitted. For each
    numeric column in ``sum_columns``, ``<column>_change`` is the action's net change to its sum.
    """
    plan = plan_comparison(source, target, key)
    source, target = shared_columns(source, target, key)
    field_pairs = list(zip(source.schema, target.schema))[len(plan.key) :]
    is_unchanged = all_of(_column_values_match(*fields) for fields in field_pairs)
    action = (
        when(col(SOURCE_ROWS) == 0, DELETE)
        .when(col(TARGET_ROWS) == 0, INSERT)
        .when(col(TARGET_ROWS) > 1, DEDUPLICATE)
        .when(~is_unchanged, UPDATE)
    )

    def compute_sum_delta(name: str) -> Column:
        after = F.max(quoted_col(SRC, name))
        before = F.sum(quoted_col(TGT, name))
        return (coalesce(after, lit(0)) - coalesce(before, lit(0))).alias(
            f"{name}_change"
        )

    return (
        align(source, target, key, *map(compute_sum_delta, sum_columns))
        .withColumn("action", action)
        .filter(isnotnull("action"))
        .withColumnRenamed(SRC, NEW_ROW)
        .drop(SOURCE_ROWS, TGT)
    )


def _column_values_match(
    source_field: StructField, target_field: StructField
) -> Column:
    common_dtype = common_type(
        source_field.dataType, target_field.dataType, source_field.name
    )
    return equal_null(
        canonical(
            quoted_col(SRC, source_field.name), source_field.dataType, common_dtype
        ),
        canonical(
            quoted_col(TGT, target_field.name), target_field.dataType, common_dtype
        ),
    )


def apply_changes(
    target: DataFrame, changes: DataFrame, key: Key, removes: Column
) -> DataFrame:
    """Apply upserts and deletes to ``target``, replacing or removing all rows of each changed key.

    ``changes`` has one row per key and every column of ``target``; the ``removes`` predicate
    identifies deletes. Key matching is null-safe, and the operation is idempotent.
    """
    schema = key_schema(target, changes, key)
    unchanged_rows = salted_join(
        target.withColumn("_identity", struct(*cast_key_columns(target, schema))),
        changes.select(struct(*cast_key_columns(changes, schema)).alias("_identity")),
        "_identity",
        "left_anti",
    )
    upserts = changes.filter(~removes).select(*quote_all(target.columns))
    return unchanged_rows.select(*quote_all(target.columns)).union(
        upserts.select(
            *[
                conform(
                    quoted_col(upsert_field.name),
                    target_field.dataType,
                    upsert_field.dataType,
                )
                for upsert_field, target_field in zip(upserts.schema, target.schema)
            ]
        )
    )


def compute_rule_fixes(
    source: DataFrame, target: DataFrame, key: Key, rule: BackfillRule
) -> DataFrame:
    """Return the key and expected column value for each unique pair that violates ``rule``.

    The value conforms to the target schema, with target-only fields set to null.
    """
    plan = plan_comparison(source, target, key, [rule], columns=())
    target_type = require_struct_array(target, rule.column, "target").dtype
    expected = source.withColumn("_expected", rule.on(source).expected(target_type))
    audit_result = audit(expected, target, plan, carry_source=["_expected"])
    return audit_result.rows.filter(~audit_result.passed(RULE)).select(
        *quote_all(plan.key), quoted_col(SRC, "_expected").alias(rule.column)
    )


def update_columns(
    target: DataFrame, updates: DataFrame, key: Key, columns: Sequence[str]
) -> DataFrame:
    """Update ``columns`` in ``target`` from ``updates``, which has one row per key to update."""
    key = key_names(key)
    packed_updates = updates.select(
        *quote_all(key), struct(*quote_all(columns)).alias("_update")
    )
    has_update = isnotnull("_update")
    return (
        salted_join(target, packed_updates, key)
        .withColumns(
            {
                c: when(has_update, quoted_col("_update", c)).otherwise(quoted_col(c))
                for c in columns
            }
        )
        .select(*quote_all(target.columns))
    )


def find_rejected_keys(
    source: DataFrame, target: DataFrame, plan: Comparison
) -> DataFrame:
    """Return ``key, reason`` for the target keys to reject, excluding keys that contain nulls.

    The first applicable reason is used: ``extra``, ``repeated_key`` (on either side), ``content``
    or ``rule``.
    """
    audit_result = audit(source, target, plan)
    reason = (
        when(col(SOURCE_ROWS) == 0, "extra")
        .when(~col(PAIRED), "repeated_key")
        .when(~audit_result.passed(CONTENT), CONTENT)
        .when(~audit_result.passed(RULE), RULE)
    )
    return (
        audit_result.rows.filter(key_is_complete(plan.key) & (col(TARGET_ROWS) > 0))
        .select(*quote_all(plan.key), reason.alias("reason"))
        .filter(isnotnull("reason"))
    )


def with_rejection_reasons(
    df: DataFrame, rejected_keys: DataFrame, key: Key
) -> DataFrame:
    """Add a rejection ``reason`` column to ``df``, which is null for valid rows.

    A row is rejected if its key is in ``rejected_keys``, or as ``null_key`` if the key has a null.
    """
    reason = when(key_is_complete(key), col("reason")).otherwise(NULL_KEY)
    return salted_join(df, rejected_keys, key).select(
        *quote_all(df.columns), reason.alias("reason")
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema``, filling missing columns and nested fields with null."""
    conformed_row = conform(struct(*quote_all(df.columns)), schema, df.schema)
    return df.select(conformed_row.alias("_row")).select("_row.*")


def restore_content(
    source: DataFrame, target: DataFrame, plan: Comparison
) -> DataFrame:
    """Replace mismatched column values in ``target`` with source values for each unique pair.

    Target-only fields of a struct column are preserved.
    """
    plan = plan.limited_to([CONTENT])
    column_names = [check.name for check in plan.checks]
    if not column_names:
        return target
    audit_result = audit(source, target, plan, carry_source=column_names)
    fixes = audit_result.rows.filter(~audit_result.passed(CONTENT)).select(
        *quote_all(plan.key),
        col(SRC).alias("_fix"),
        audit_result.failed_names(CONTENT).alias("_bad"),
    )

    def restore_column(field: StructField) -> Column:
        target_value = quoted_col(field.name)
        source_field = find_field(fixes.schema["_fix"].dataType, field.name)
        if source_field is None:
            return target_value
        value = conform(
            quoted_col("_fix", source_field.name), field.dataType, source_field.dataType
        )
        for nested_field in (
            field.dataType if isinstance(source_field.dataType, StructType) else ()
        ):
            if find_field(source_field.dataType, nested_field.name) is None:
                value = value.withField(
                    quote(nested_field.name), target_value[nested_field.name]
                )
        return (
            when(array_contains("_bad", source_field.name), value)
            .otherwise(target_value)
            .alias(field.name)
        )

    return salted_join(target, fixes, plan.key).select(
        *map(restore_column, target.schema)
    )
