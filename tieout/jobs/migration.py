"""Migration jobs: the initial load and merges of later changes from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, inline_outer, lit

from tieout.functions.elements import element_count
from tieout.jobs.tables import (
    ACCOUNT_KEY,
    APPLICATION_KEY,
    ASSET_FIELDS,
    ASSET_SCHEMA,
    ASSETS_RULE,
    CHANGE_ORDER,
    asset_metrics,
    is_delete,
    read_table,
)
from tieout.operators.audit import audit
from tieout.operators.pairing import TARGET_ROWS
from tieout.operators.repair import apply_changes
from tieout.operators.rules import backfill
from tieout.operators.versions import get_latest_rows
from tieout.plans.checks import STAGES
from tieout.plans.comparison import plan_comparison
from tieout.plans.rule import CASES
from tieout.sources.stored import StoredTable
from tieout.sources.workspace import make_unique_path


def store_migrated(legacy: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write every legacy row with its expected assets and its ``rule_case``, and read it back."""
    spark = legacy.sparkSession
    table = StoredTable(
        spark, output_dir or make_unique_path(spark, "migrated-accounts")
    )
    return table.replace(backfill(legacy, ASSETS_RULE, case_column="rule_case"))


def migrate_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate and write the accounts. Return one row per asset, or per account without assets."""
    migrated = store_migrated(
        read_table(spark, data_dir, "legacy_accounts"), output_dir
    )
    n_assets = element_count(col("assets")).alias("n_assets")
    return migrated.select(
        ACCOUNT_KEY, "rule_case", n_assets, inline_outer("assets")
    ).select(ACCOUNT_KEY, "rule_case", "n_assets", *ASSET_FIELDS)


def migrate_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate and write the applications, whose older schema has no assets and fewer income fields.

    Derived assets use the full asset schema, with null in the fields that have no source.
    """
    legacy = read_table(spark, data_dir, "legacy_applications")
    migrated = backfill(
        legacy, ASSETS_RULE, case_column="rule_case", record=ASSET_SCHEMA
    )
    table = StoredTable(
        spark, output_dir or make_unique_path(spark, "migrated-applications")
    )
    stored = table.replace(migrated.drop("income"))
    return stored.select(APPLICATION_KEY, "rule_case", *asset_metrics())


def migrate_and_validate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate the accounts, then validate the written output against the source, per portfolio.

    Rows with a null or duplicate key cannot be validated and fail their portfolio. Any other
    account fails if it is missing, duplicated or modified in the output, or has the wrong assets.
    """
    legacy = read_table(spark, data_dir, "legacy_accounts")
    stored = store_migrated(legacy, output_dir)
    copied_columns = [
        name for name in legacy.columns if name not in (ACCOUNT_KEY, "assets")
    ]
    plan = plan_comparison(
        legacy, stored, ACCOUNT_KEY, [ASSETS_RULE], columns=copied_columns
    )
    classified = legacy.withColumn("rule_case", ASSETS_RULE.on(legacy).case())
    audit_result = audit(
        classified, stored, plan, carry_source=["portfolio_id", "rule_case"]
    )

    audit_counts = (
        audit_result.unique_in_source()
        .groupBy("src.portfolio_id")
        .agg(
            F.sum(TARGET_ROWS).alias("paired_rows"),
            *[
                count_if(col("src.rule_case") == case).alias(f"n_{case}")
                for case in CASES
            ],
            count_if(~audit_result.passed(*STAGES)).alias("n_failed"),
        )
    )
    written_counts = stored.groupBy("portfolio_id").agg(
        count("*").alias("rows_written"),
        F.sum(element_count(col("assets"))).alias("assets_written"),
    )
    bad_key_rows = col("rows_written") - col("paired_rows")
    return (
        written_counts.join(audit_counts, "portfolio_id", "full")
        .fillna(0)
        .select(
            *written_counts.columns,
            bad_key_rows.alias("bad_key_rows"),
            *[f"n_{case}" for case in CASES],
            "n_failed",
            ((bad_key_rows == 0) & (col("n_failed") == 0)).alias("passed"),
        )
    )


def merge_account_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each account's latest change (upsert or delete) into a stored copy of the target.

    The first run starts from the target itself, later runs from the stored copy. The merge is
    atomic: readers never see a partially updated table.
    """
    table = StoredTable(spark, output_dir or make_unique_path(spark, "merged-accounts"))
    if table.steps():
        accounts = table.read()
    else:
        accounts = read_table(spark, data_dir, "target_accounts").select(
            ACCOUNT_KEY,
            lit("unchanged").alias("action"),
            "acct_status",
            "credit_limit",
            "assets",
        )

    change_feed = backfill(
        read_table(spark, data_dir, "account_changes"), ASSETS_RULE
    ).drop("income")
    target_accounts = accounts.filter(col("action") != "inserted")
    existing_keys = target_accounts.select(
        ACCOUNT_KEY, lit("updated").alias("action")
    ).distinct()
    changes = (
        get_latest_rows(change_feed, ACCOUNT_KEY, CHANGE_ORDER)
        .join(existing_keys, ACCOUNT_KEY, "left")
        .fillna({"action": "inserted"})
    )
    merged = table.replace(
        apply_changes(accounts, changes, ACCOUNT_KEY, removes=is_delete())
    )
    return merged.select(
        ACCOUNT_KEY, "action", "acct_status", "credit_limit", *asset_metrics()
    )
