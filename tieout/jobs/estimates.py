"""Approximate migration checks that are much cheaper than a full reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from tieout.jobs.tables import (
    ASSETS_RULE,
    POSTING_KEY,
    POSTING_VALUE_COLUMNS,
    read_table_pair,
    with_legacy_names,
)
from tieout.operators.estimates import (
    estimate_cardinalities,
    estimate_key_overlap,
    estimate_percentiles,
    sample_mismatch_rates,
)
from tieout.operators.rules import backfill
from tieout.operators.screening import find_missing_rows, build_key_bitmaps
from tieout.sources.stored import StoredTable
from tieout.sources.workspace import make_unique_path

PERCENTILES = (1, 25, 50, 75, 99)


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many ledger keys each side has and how many they share."""
    legacy, target = read_table_pair(spark, data_dir, "postings")
    return with_legacy_names(estimate_key_overlap(legacy, target, POSTING_KEY))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each ledger column to detect collapsed or corrupted values."""
    legacy, target = (
        estimate_cardinalities(df, [*POSTING_KEY, *POSTING_VALUE_COLUMNS])
        for df in read_table_pair(spark, data_dir, "postings")
    )
    return legacy.select(lit("legacy").alias("side"), "*").union(
        target.select(lit("target").alias("side"), "*")
    )


def approx_asset_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of expected and migrated asset amounts to detect scaling errors."""
    legacy, target = read_table_pair(spark, data_dir, "accounts")

    def explode_amounts(side: str, accounts: DataFrame) -> DataFrame:
        amount = explode("assets.assets_amount").alias("amount")
        return accounts.select("portfolio_id", lit(side).alias("side"), amount)

    amounts = explode_amounts("expected", backfill(legacy, ASSETS_RULE)).union(
        explode_amounts("target", target)
    )
    percentiles = estimate_percentiles(
        amounts, ["portfolio_id", "side"], "amount", PERCENTILES
    )
    return percentiles.withColumnRenamed("value", "amount")


def sampled_mismatch_rates(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Estimate each ledger column's mismatch rate from a deterministic sample of the keys."""
    return sample_mismatch_rates(
        *read_table_pair(spark, data_dir, "postings"), POSTING_KEY, fraction
    )


def screen_missing_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find all missing postings, with no false positives, using a stored bitmap of target keys."""
    legacy, target = read_table_pair(spark, data_dir, "postings")
    bitmap_table = StoredTable(
        spark, output_dir or make_unique_path(spark, "target-keys")
    )
    key_bitmaps = bitmap_table.replace(build_key_bitmaps(target, POSTING_KEY))
    postings = legacy.select(*POSTING_KEY, "posted_ts", "amount")
    return find_missing_rows(postings, key_bitmaps, POSTING_KEY).distinct()
