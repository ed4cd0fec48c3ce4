"""Aggregate comparisons of the legacy and target systems, without row-level matching."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    coalesce,
    col,
    element_at,
    grouping_id,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from tieout.jobs.tables import (
    ACCOUNT_KEY,
    ASSETS_RULE,
    RULE_ONLY_COLUMNS,
    asset_metrics,
    money_total,
    read_table_pair,
    read_table,
    with_legacy_names,
)
from tieout.operators.pairing import shared_columns, union_sides
from tieout.operators.profiles import (
    EMPTY_TABLE_FINGERPRINT,
    compare_profiles,
    fingerprints,
    compare_schema_paths,
)
from tieout.operators.rules import backfill
from tieout.plans.comparison import plan_comparison
from tieout.sources.stored import StoredTable
from tieout.sources.workspace import make_unique_path


def schema_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the presence, type and completeness of each column and nested field on both sides.

    Reconciliation ignores fields that exist on only one side, so this report is where dropped data
    shows up, whether it was dropped intentionally or not.
    """
    status = (
        when(isnull("target_type"), "legacy_only")
        .when(isnull("legacy_type"), "target_only")
        .when(col("legacy_type") == col("target_type"), "same")
        .otherwise("type_differs")
    )
    coverage_dfs = [
        with_legacy_names(
            compare_schema_paths(*read_table_pair(spark, data_dir, name))
        ).select(
            lit(name).alias("table_pair"),
            "path",
            "legacy_type",
            "target_type",
            status.alias("status"),
            "legacy_filled",
            "target_filled",
        )
        for name in ("accounts", "postings", "applications")
    ]
    return reduce(DataFrame.unionByName, coverage_dfs)


def column_profile_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the null, empty and distinct counts of every common account column."""
    sides = read_table_pair(spark, data_dir, "accounts")
    legacy, target = shared_columns(*sides, ACCOUNT_KEY, exclude=RULE_ONLY_COLUMNS)
    return with_legacy_names(
        compare_profiles(legacy, target, legacy.drop(ACCOUNT_KEY).columns)
    )


def asset_totals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected with migrated asset totals per portfolio, per wave and overall.

    Every row counts toward its own portfolio, including rows with null or duplicate keys.
    ``amount_gap`` is the target total minus the expected total.
    """
    legacy, target = read_table_pair(spark, data_dir, "accounts")
    expected, migrated = (
        side.select("portfolio_id", *asset_metrics())
        for side in (backfill(legacy, ASSETS_RULE), target)
    )
    portfolio_totals = (
        union_sides(expected, migrated, "portfolio_id")
        .groupBy("portfolio_id")
        .agg(
            F.sum("src.n_assets").alias("expected_elements"),
            F.sum("tgt.n_assets").alias("target_elements"),
            F.sum("src.assets_total").alias("expected_amount"),
            F.sum("tgt.assets_total").alias("target_amount"),
        )
        .join(read_table(spark, data_dir, "portfolios"), "portfolio_id", "left")
    )
    # A rollup of empty input has no grand total. This placeholder row of nulls guarantees one and
    # is filtered out of the wave and portfolio levels.
    placeholder = spark.range(1, numPartitions=1).select(lit(True).alias("placeholder"))
    level = element_at(
        lit(["portfolio", "wave", "total"]), bit_count(grouping_id()) + 1
    )
    sides = ("expected", "target")
    return (
        portfolio_totals.unionByName(placeholder, allowMissingColumns=True)
        .rollup("wave", "portfolio_id")
        .agg(
            level.alias("level"),
            bool_or(isnull("placeholder")).alias("has_accounts"),
            *[
                coalesce(F.sum(f"{s}_elements"), lit(0)).alias(f"{s}_elements")
                for s in sides
            ],
            *[money_total(f"{s}_amount", scale=0).alias(f"{s}_amount") for s in sides],
        )
        .filter(col("has_accounts") | (col("level") == "total"))
        .select(
            "level",
            "wave",
            "portfolio_id",
            *[
                f"{side}_{metric}"
                for metric in ("elements", "amount")
                for side in sides
            ],
            (col("target_amount") - col("expected_amount")).alias("amount_gap"),
        )
    )


def portfolio_fingerprints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and compare each portfolio's legacy and target fingerprints.

    Portfolios with matching fingerprints need no row-level comparison.
    """
    output_path = output_dir or make_unique_path(spark, "fingerprints")
    legacy, target = read_table_pair(spark, data_dir, "accounts")
    plan = plan_comparison(legacy, target, ACCOUNT_KEY, exclude=RULE_ONLY_COLUMNS)
    common_fields = [StructField(check.name, check.dtype) for check in plan.checks]
    schema = StructType([*plan.key_schema, *common_fields])

    def write_fingerprints(side: str, df: DataFrame) -> DataFrame:
        side_fingerprints = fingerprints(df, "portfolio_id", schema)
        stored = StoredTable(spark, f"{output_path}/{side}").replace(side_fingerprints)
        return stored.select(
            "portfolio_id", struct("n_rows", "fingerprint").alias(side)
        )

    sides = ("legacy", "target")
    legacy_fp, target_fp = (
        coalesce(f"{s}.fingerprint", lit(EMPTY_TABLE_FINGERPRINT)) for s in sides
    )
    return (
        write_fingerprints("legacy", legacy)
        .join(write_fingerprints("target", target), "portfolio_id", "full")
        .select(
            "portfolio_id",
            *[
                coalesce(f"{side}.n_rows", lit(0)).alias(f"{side}_rows")
                for side in sides
            ],
            legacy_fp.alias("legacy_fingerprint"),
            target_fp.alias("target_fingerprint"),
            (legacy_fp == target_fp).alias("same"),
        )
    )
