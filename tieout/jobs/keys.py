"""Key checks for missing, extra, duplicate and orphaned accounts and postings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    when,
)

from tieout.functions.logic import key_is_complete
from tieout.jobs.tables import (
    ACCOUNT_KEY,
    RULE_ONLY_COLUMNS,
    POSTING_KEY,
    POSTING_VALUE_COLUMNS,
    money_total,
    read_table_pair,
    read_table,
    with_legacy_names,
)
from tieout.operators.discovery import find_minimal_keys
from tieout.operators.keys import duplicate_keys, key_mismatches, key_status
from tieout.operators.pairing import SOURCE_ROWS, TARGET_ROWS, count_keys, pair_rows
from tieout.plans.comparison import plan_comparison
from tieout.sources.readers import create_literal_table
from tieout.sources.stored import StoredTable
from tieout.sources.workspace import make_unique_path

KEY_CANDIDATES = (*POSTING_KEY, "posted_ts", "posting_type", "amount", "currency_code")


def account_key_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every account key as ok, missing from the target or extra in the target.

    Each side's row counts sum to its table's row count. Null keys never match, and produce one
    output row for each side that has them.
    """
    return with_legacy_names(
        key_status(*read_table_pair(spark, data_dir, "accounts"), ACCOUNT_KEY)
    )


def posting_key_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the posting keys present on only one side, with their row counts."""
    n_rows = col(SOURCE_ROWS) + col(TARGET_ROWS)
    mismatches = key_mismatches(
        *read_table_pair(spark, data_dir, "postings"), POSTING_KEY
    )
    return mismatches.select(*POSTING_KEY, "status", n_rows.alias("n_rows"))


def duplicate_account_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each side's duplicate account keys, distinguishing exact from conflicting duplicates.

    Validation assumes that keys are unique. ``n_versions`` counts the distinct rows over the
    common columns, so 1 means that deduplicating loses no data.
    """
    legacy, target = read_table_pair(spark, data_dir, "accounts")
    plan = plan_comparison(legacy, target, ACCOUNT_KEY, exclude=RULE_ONLY_COLUMNS)
    combined = (
        plan.source_values(legacy)
        .withColumn("side", lit("legacy"))
        .unionByName(plan.target_values(target).withColumn("side", lit("target")))
    )
    value_columns = [plan.source_slot(check) for check in plan.checks]
    return duplicate_keys(combined, ["side", ACCOUNT_KEY], versions_by=value_columns)


def duplicate_posting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate posting keys in the target and the excess amount they add.

    The excess is the sum of all rows except the first loaded, with ties broken by lowest amount.
    """
    amount = coalesce("amount", lit(0))
    versions = (
        read_table(spark, data_dir, "target_postings")
        .filter(key_is_complete(POSTING_KEY))
        .groupBy(*POSTING_KEY, *POSTING_VALUE_COLUMNS)
        .agg(
            count("*").alias("n_rows"),
            F.min("loaded_ts").alias("first_loaded_ts"),
            F.max("loaded_ts").alias("last_loaded_ts"),
            F.sum(amount).alias("total"),
        )
    )
    first_amount = F.min(struct("first_loaded_ts", amount.alias("amount")))["amount"]
    return (
        versions.groupBy(*POSTING_KEY)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_versions"),
            F.min("first_loaded_ts").alias("first_loaded_ts"),
            F.max("last_loaded_ts").alias("last_loaded_ts"),
            (money_total("total") - first_amount)
            .cast("decimal(38,4)")
            .alias("excess_amount"),
        )
        .filter(col("n_rows") > 1)
    )


def paired_account_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_partitions: int = 0,
) -> DataFrame:
    """Join legacy and target accounts as ``src`` and ``tgt``, and write them out for inspection.

    Duplicate keys join many-to-many. Returns the status, balance and asset count of each stored
    pair.
    """
    legacy, target = read_table_pair(spark, data_dir, "accounts")
    table = StoredTable(spark, output_dir or make_unique_path(spark, "account-pairs"))
    return table.replace(pair_rows(legacy, target, ACCOUNT_KEY, num_partitions)).select(
        ACCOUNT_KEY,
        "tgt.load_id",
        col("src.acct_status").alias("legacy_status"),
        col("tgt.acct_status").alias("target_status"),
        col("src.balance").cast("decimal(18,2)").alias("legacy_balance"),
        col("tgt.balance").alias("target_balance"),
        array_size("src.assets").cast("bigint").alias("legacy_n_assets"),
        array_size("tgt.assets").cast("bigint").alias("target_n_assets"),
    )


def orphaned_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the target postings that have no matching target account, and classify the cause.

    The cause is ``account_lost`` if the source has the account (a migration defect),
    ``never_known`` if it does not, and ``null_key`` for postings with a null account key.
    """
    key_counts = count_keys(*read_table_pair(spark, data_dir, "accounts"), ACCOUNT_KEY)
    cause = (
        when(isnull(ACCOUNT_KEY), "null_key")
        .when(col(SOURCE_ROWS) > 0, "account_lost")
        .otherwise("never_known")
    )
    return (
        read_table(spark, data_dir, "target_postings")
        .groupBy(ACCOUNT_KEY)
        .agg(
            count("*").alias("n_postings"), money_total("amount").alias("total_amount")
        )
        .join(key_counts, ACCOUNT_KEY, "left")
        .filter(coalesce(TARGET_ROWS, lit(0)) == 0)
        .select(ACCOUNT_KEY, cause.alias("cause"), "n_postings", "total_amount")
    )


def discover_candidate_keys(
    spark: SparkSession, data_dir: str, candidates: Sequence[str] = KEY_CANDIDATES
) -> DataFrame:
    """Find candidate keys: the minimal column sets that uniquely identify a legacy posting."""
    keys = find_minimal_keys(read_table(spark, data_dir, "legacy_postings"), candidates)
    rows = [(",".join(key), len(key)) for key in keys]
    return create_literal_table(spark, rows, "key_columns string, n_columns long")
