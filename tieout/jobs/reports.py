"""Full reconciliations that run every stage and store findings, summary and verdict."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.jobs.tables import (
    ACCOUNT_KEY,
    APPLICATION_KEY,
    ASSETS_RULE,
    POSTING_KEY,
    read_table_pair,
    table_path,
)
from tieout.modes import Mode
from tieout.operators.audit import summary
from tieout.operators.reports import reconcile_tables, write_report
from tieout.plans.config import TablePair
from tieout.sources.workspace import make_unique_path


def reconcile_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile accounts in strict mode and return failure counts per check.

    All stages run, so one report lists every failure. Key checks count distinct account IDs,
    except ``null_key``, which counts rows. Content and rule checks cover the paired accounts.
    """
    legacy, target = read_table_pair(spark, data_dir, "accounts")
    output_path = output_dir or make_unique_path(spark, "accounts-report")
    return write_report(legacy, target, ACCOUNT_KEY, output_path, [ASSETS_RULE]).summary


def reconcile_accounts_leniently(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-check counts of failed accounts that determine the lenient verdict."""
    legacy, target = read_table_pair(spark, data_dir, "accounts")
    return summary(legacy, target, ACCOUNT_KEY, [ASSETS_RULE], mode=Mode.LENIENT)


def reconcile_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile postings on account ID and sequence number and return failure counts per check."""
    legacy, target = read_table_pair(spark, data_dir, "postings")
    output_path = output_dir or make_unique_path(spark, "postings-report")
    return write_report(legacy, target, POSTING_KEY, output_path).summary


def reconcile_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile applications and return all findings.

    The assets rule is adapted to the applications' older schema. A finding is a missing or extra
    application, a column mismatch, or assets that differ from those derived from its income.
    """
    legacy, target = read_table_pair(spark, data_dir, "applications")
    output_path = output_dir or make_unique_path(spark, "applications-report")
    return write_report(
        legacy, target, APPLICATION_KEY, output_path, [ASSETS_RULE]
    ).findings


def reconcile_configured_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile all migrated tables in one run with per-table settings, and write the reports."""

    def get_table_paths(name: str) -> list[str]:
        return [table_path(data_dir, f"{side}_{name}") for side in ("legacy", "target")]

    table_pairs = [
        TablePair(
            "accounts",
            *get_table_paths("accounts"),
            key=ACCOUNT_KEY,
            rules=[ASSETS_RULE],
            exclude=["updated_ts", "agent_notes"],
            mode=Mode.LENIENT,
        ),
        TablePair("postings", *get_table_paths("postings"), key=POSTING_KEY),
        TablePair(
            "applications",
            *get_table_paths("applications"),
            key=APPLICATION_KEY,
            rules=[ASSETS_RULE],
        ),
    ]
    return reconcile_tables(
        spark, table_pairs, output_dir or make_unique_path(spark, "reports")
    )
