"""Reconciliation jobs for changing data: row versions, incremental loads and the change feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import equal_null, isnull, struct, when

from tieout.functions.logic import all_of
from tieout.jobs.tables import (
    ACCOUNT_KEY,
    ASSETS_RULE,
    CHANGE_ORDER,
    RULE_ONLY_COLUMNS,
    is_delete,
    read_table_pair,
    read_table,
    with_legacy_names,
)
from tieout.operators.pairing import unique_pairs
from tieout.operators.versions import compare_latest_versions, get_latest_rows_as_of
from tieout.plans.comparison import plan_comparison
from tieout.sources.workspace import make_unique_path
from tieout.streaming.findings import FindingsTracker

ACCOUNT_STATE_COLUMNS = ("acct_status", "credit_limit")


def reconcile_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's latest legacy rows (by update time) and target rows (by load time)."""
    legacy, target = read_table_pair(spark, data_dir, "accounts")
    return with_legacy_names(
        compare_latest_versions(
            legacy, target, ACCOUNT_KEY, "updated_ts", "loaded_ts", RULE_ONLY_COLUMNS
        )
    )


def incremental_revalidation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    through: date | None = None,
) -> DataFrame:
    """Revalidate only the accounts loaded since the last run and return the full daily log.

    Safe to run at any time of day: the last recorded day is reprocessed to include rows loaded
    since. Days after ``through`` are left for a later run.
    """
    legacy, target = read_table_pair(spark, data_dir, "accounts")
    plan = plan_comparison(legacy, target, ACCOUNT_KEY, [ASSETS_RULE])
    findings_dir = output_dir or make_unique_path(spark, "findings")
    tracker = FindingsTracker(legacy, plan, "loaded_ts", findings_dir)
    tracker.catch_up(target, through)
    return tracker.daily_log()


def reconcile_as_of_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish defects from differences caused by source changes between extract and load.

    An account's status and limit are ``explained`` if they match only the source state at load
    time, ``stale`` if they match only the extract, and ``unexplained`` if they match neither.
    """
    legacy, target = read_table_pair(spark, data_dir, "accounts")
    change_feed = read_table(spark, data_dir, "account_changes").select(
        ACCOUNT_KEY,
        *CHANGE_ORDER,
        "change_type",
        struct(*ACCOUNT_STATE_COLUMNS).alias("live"),
    )
    load_times = target.groupBy(ACCOUNT_KEY).agg(F.max("loaded_ts").alias("loaded_ts"))
    changes = get_latest_rows_as_of(
        change_feed, load_times, ACCOUNT_KEY, CHANGE_ORDER, cutoff="loaded_ts"
    )
    states = [df.select(ACCOUNT_KEY, *ACCOUNT_STATE_COLUMNS) for df in (legacy, target)]

    matches_extract, matches_change = (
        all_of(
            equal_null(f"tgt.{name}", f"{prefix}.{name}")
            for name in ACCOUNT_STATE_COLUMNS
        )
        for prefix in ("src", "live")
    )
    matches_live = when(isnull("change_id"), matches_extract).otherwise(
        matches_change & ~is_delete()
    )
    verdict = (
        when(matches_live, "explained")
        .when(matches_extract, "stale")
        .otherwise("unexplained")
    )
    return (
        unique_pairs(*states, ACCOUNT_KEY)
        .join(changes, ACCOUNT_KEY, "left")
        .filter(~(matches_live & matches_extract))
        .select(ACCOUNT_KEY, verdict.alias("verdict"), "change_id")
    )
