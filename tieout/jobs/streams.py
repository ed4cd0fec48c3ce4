"""Streaming checks that run on the feeds while loads are in progress.

Each job processes the files that have arrived since its last run with the same ``output_dir`` and
returns the current state. ``tieout.streaming.runner.start`` runs the same consumers continuously.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, try_divide, when

from tieout.functions.elements import element_total
from tieout.jobs.tables import (
    ACCOUNT_KEY,
    ASSETS_RULE,
    CHANGE_ORDER,
    POSTING_KEY,
    POSTING_VALUE_COLUMNS,
    asset_metrics,
    is_delete,
    money_total,
    read_stream,
    read_table,
)
from tieout.plans.comparison import plan_comparison
from tieout.sources.workspace import make_unique_path
from tieout.streaming.changes import ChangeMigrator
from tieout.streaming.matching import ArrivalMatcher
from tieout.streaming.progress import ProgressTracker
from tieout.streaming.replays import ReplayDeduplicator
from tieout.streaming.runner import catch_up
from tieout.streaming.validation import HourlyMismatchMonitor, LoadValidator

POSTING_DEADLINE = timedelta(hours=24)


def stream_validate_loads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each invalid account row as it is loaded."""
    legacy = read_table(spark, data_dir, "legacy_accounts")
    target_stream = read_stream(spark, data_dir, "target_accounts")
    plan = plan_comparison(legacy, target_stream, ACCOUNT_KEY, [ASSETS_RULE])
    output_path = output_dir or make_unique_path(spark, "load-alerts")
    validator = LoadValidator(legacy, plan, output_path, carry=["load_id", "loaded_ts"])
    catch_up(target_stream, validator)
    return validator.alerts()


def stream_match_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check that each legacy posting reaches the target within 24 hours with a matching amount.

    A posting is ``confirmed`` if any on-time target row matches its amount, ``wrong_amount`` if
    all on-time rows differ, and ``overdue`` while it has no on-time row.
    """
    legacy_stream = read_stream(spark, data_dir, "legacy_postings")
    target_stream = read_stream(spark, data_dir, "target_postings")
    output_path = output_dir or make_unique_path(spark, "posting-matches")
    matcher = ArrivalMatcher(spark, POSTING_KEY, POSTING_DEADLINE, output_path)
    catch_up(
        matcher.feed(
            legacy_stream, "posted_ts", target_stream, "loaded_ts", value="amount"
        ),
        matcher,
    )

    amount_matches = col("value_agrees")
    status = (
        when(amount_matches, "confirmed")
        .when(~amount_matches, "wrong_amount")
        .otherwise("overdue")
    )
    return matcher.outcomes().select(
        *POSTING_KEY,
        status.alias("status"),
        col("first_arrived_at").alias("first_loaded_ts"),
    )


def stream_hourly_mismatch_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the rate of unknown or mismatched incoming postings by posting hour."""
    legacy = read_table(spark, data_dir, "legacy_postings")
    target_stream = read_stream(spark, data_dir, "target_postings")
    plan = plan_comparison(legacy, target_stream, POSTING_KEY)
    output_path = output_dir or make_unique_path(spark, "hourly-mismatches")
    monitor = HourlyMismatchMonitor(legacy, plan, "posted_ts", output_path)
    catch_up(target_stream, monitor)
    return monitor.rates()


def stream_drop_replayed_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate replayed postings, store the result and return totals by account."""
    output_path = output_dir or make_unique_path(spark, "distinct-postings")
    deduplicator = ReplayDeduplicator(
        spark, POSTING_KEY, POSTING_VALUE_COLUMNS, "posted_ts", output_path
    )
    catch_up(read_stream(spark, data_dir, "target_postings"), deduplicator)
    return (
        deduplicator.kept()
        .groupBy(ACCOUNT_KEY)
        .agg(
            count("*").alias("n_postings"),
            count_distinct("posting_seq").alias("n_keys"),
            money_total("amount").alias("total_amount"),
        )
    )


def stream_backfill_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a migrated table of current accounts from the change feed."""
    output_path = output_dir or make_unique_path(spark, "current-accounts")
    migrator = ChangeMigrator(
        spark, ACCOUNT_KEY, CHANGE_ORDER, is_delete(), ASSETS_RULE, output_path
    )
    catch_up(read_stream(spark, data_dir, "account_changes"), migrator)
    untaxed_total = element_total(col("assets"), "untaxed_income_amount").alias(
        "untaxed_total"
    )
    return migrator.current().select(
        ACCOUNT_KEY, "change_id", "rule_case", *asset_metrics(), untaxed_total
    )


def stream_migration_progress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track migration progress per portfolio.

    ``progress`` is the fraction of the portfolio's legacy account IDs seen in the target so far.
    Every listed portfolio has a row, even before its first load.
    """
    legacy = read_table(spark, data_dir, "legacy_accounts")
    output_path = output_dir or make_unique_path(spark, "progress")
    tracker = ProgressTracker(
        legacy, "portfolio_id", ACCOUNT_KEY, "loaded_ts", output_path
    )
    target_stream = read_stream(spark, data_dir, "target_accounts")
    catch_up(target_stream.select("portfolio_id", ACCOUNT_KEY, "loaded_ts"), tracker)

    count_columns = ["n_expected", "n_arrived", "n_unexpected"]
    return (
        read_table(spark, data_dir, "portfolios")
        .join(tracker.progress(), "portfolio_id", "left")
        .fillna(0, subset=count_columns)
        .select(
            "portfolio_id",
            "wave",
            *count_columns,
            try_divide("n_arrived", "n_expected").alias("progress"),
            col("last_arrival").alias("last_loaded_ts"),
        )
    )
