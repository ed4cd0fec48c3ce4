"""Content comparison jobs for legacy and target accounts and applications."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    equal_null,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from tieout.functions.canonical import canonical_json
from tieout.functions.elements import select_element_fields
from tieout.functions.equality import values_equal
from tieout.functions.names import quoted_col
from tieout.jobs.tables import (
    ACCOUNT_KEY,
    APPLICATION_KEY,
    RULE_ONLY_COLUMNS,
    read_table_pair,
    with_legacy_names,
)
from tieout.modes import Mode
from tieout.operators.content import compare_rows, content_mismatches
from tieout.operators.differences import (
    COLUMN_NAME,
    ELEMENT,
    SOURCE_COUNT,
    SOURCE_VALUE,
    TARGET_COUNT,
    TARGET_VALUE,
    diff_cells,
    count_unmatched_elements,
    diff_array_elements,
    diff_map_entries,
    diff_struct_fields,
    pair_column_values,
    find_silent_changes,
)
from tieout.operators.pairing import SRC, TGT, sample_pairs, shared_columns
from tieout.operators.row_pairs import count_content_failures


def account_match_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match flags for each common column and for the whole row, per paired account."""
    return compare_rows(
        *read_table_pair(spark, data_dir, "accounts"),
        ACCOUNT_KEY,
        exclude=RULE_ONLY_COLUMNS,
    )


def spot_check_accounts(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Compare strict and lenient results for the ``n`` paired accounts with the lowest keys."""
    dfs = shared_columns(
        *read_table_pair(spark, data_dir, "accounts"), ACCOUNT_KEY, RULE_ONLY_COLUMNS
    )
    pairs = sample_pairs(*dfs, ACCOUNT_KEY, n)
    cells = []
    for field in pairs.schema[SRC].dataType:
        source_col, target_col = quoted_col(SRC, field.name), quoted_col(
            TGT, field.name
        )
        match_flags = [
            values_equal(source_col, target_col, field.dataType, mode).alias(
                f"{mode.value}_match"
            )
            for mode in Mode
        ]
        cells.append(struct(lit(field.name).alias(COLUMN_NAME), *match_flags))
    return pairs.select(ACCOUNT_KEY, inline(array(*cells)))


def account_cell_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both values of each differing cell in paired accounts, with nested values as JSON."""
    legacy, target = read_table_pair(spark, data_dir, "accounts")
    return with_legacy_names(diff_cells(legacy, target, ACCOUNT_KEY, RULE_ONLY_COLUMNS))


def account_content_mismatches(
    spark: SparkSession,
    data_dir: str,
    exclude: Sequence[str] = ("updated_ts", "agent_notes"),
) -> DataFrame:
    """Return mismatched account pairs and their differing columns, except those in ``exclude``."""
    legacy, target = read_table_pair(spark, data_dir, "accounts")
    return content_mismatches(
        legacy, target, ACCOUNT_KEY, [*RULE_ONLY_COLUMNS, *exclude]
    ).select(
        ACCOUNT_KEY,
        array_join("differing_columns", ",").alias("differing_columns"),
        size("differing_columns").cast("bigint").alias("n_differing"),
    )


def lenient_content_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that fail the lenient content check, with a count of failing row pairs.

    Every legacy row is compared with every target row for the same account, so duplicate keys are
    checked too.
    """
    return count_content_failures(
        *read_table_pair(spark, data_dir, "accounts"), ACCOUNT_KEY, RULE_ONLY_COLUMNS
    )


def silent_content_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes that the lenient check does not detect, such as values that became null."""
    return find_silent_changes(
        *read_table_pair(spark, data_dir, "accounts"), ACCOUNT_KEY, RULE_ONLY_COLUMNS
    )


def tag_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lost, added or duplicated tags. A side's count is null if its array is null."""
    pairs = pair_column_values(
        *read_table_pair(spark, data_dir, "accounts"), ACCOUNT_KEY, "tags"
    )
    not_null_flags = {
        "in_legacy": isnotnull(SOURCE_VALUE),
        "in_target": isnotnull(TARGET_VALUE),
    }
    return diff_array_elements(pairs.withColumns(not_null_flags)).select(
        ACCOUNT_KEY,
        col(ELEMENT).alias("tag"),
        when(col("in_legacy"), col(SOURCE_COUNT)).alias("legacy_count"),
        when(col("in_target"), col(TARGET_COUNT)).alias("target_count"),
    )


def address_field_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the address fields that differ, matching fields by name rather than position."""
    legacy, target = read_table_pair(spark, data_dir, "accounts")
    return with_legacy_names(diff_struct_fields(legacy, target, ACCOUNT_KEY, "address"))


def housing_element_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return housing records whose counts differ by side. A modified record yields two rows."""
    pairs = pair_column_values(
        *read_table_pair(spark, data_dir, "accounts"), ACCOUNT_KEY, "housing"
    )
    return diff_array_elements(pairs).select(
        ACCOUNT_KEY,
        isnull(ELEMENT).alias("null_element"),
        f"{ELEMENT}.*",
        col(SOURCE_COUNT).alias("legacy_count"),
        TARGET_COUNT,
    )


def form_field_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the application form entries that were lost, added or changed."""
    legacy, target = read_table_pair(spark, data_dir, "applications")
    entry_diffs = diff_map_entries(legacy, target, APPLICATION_KEY, "form_fields")
    return with_legacy_names(entry_diffs).withColumnRenamed("entry_key", "field_key")


def income_carryover_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare income on the fields common to both sides. No other stage reads the target's income.

    Returns the paired accounts whose income differs, with the number of records lost and added.
    ``null_side`` names the side, if any, whose array is null.
    """
    legacy, target = read_table_pair(spark, data_dir, "accounts")
    legacy_fields, target_fields = (
        df.schema["income"].dataType.elementType.names for df in (legacy, target)
    )
    income = select_element_fields(
        col("income"), [name for name in target_fields if name in legacy_fields]
    )
    pairs = pair_column_values(
        legacy.withColumn("income", income), target, ACCOUNT_KEY, "income"
    )
    null_side = when(isnull(SOURCE_VALUE), "legacy").when(
        isnull(TARGET_VALUE), "target"
    )
    mismatches = pairs.filter(~equal_null(SOURCE_VALUE, TARGET_VALUE))
    counts = count_unmatched_elements(mismatches.withColumn("null_side", null_side))
    return counts.select(ACCOUNT_KEY, "n_lost", "n_added", "null_side")


def canonical_account_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize address and housing to order-independent JSON for comparison in external tools.

    Returns one row per row of either table. Fields are sorted by name, null fields are omitted,
    timestamps are truncated to milliseconds, and housing records are sorted by their JSON string.
    """
    legacy, target = read_table_pair(spark, data_dir, "accounts")
    address, housing = (
        canonical_json(col(name), legacy.schema[name].dataType)
        for name in ("address", "housing")
    )
    json_cols = [
        address.alias("address_json"),
        concat(lit("["), array_join(housing, ","), lit("]")).alias("housing_json"),
    ]
    return legacy.select(lit("legacy").alias("side"), ACCOUNT_KEY, *json_cols).union(
        target.select(lit("target").alias("side"), ACCOUNT_KEY, *json_cols)
    )
