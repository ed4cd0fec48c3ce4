"""Reconciliation of renumbered, merged and split accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from tieout.jobs.tables import ACCOUNT_KEY, money_total, read_table_pair, read_table
from tieout.operators.keys import EXTRA, MISSING, OK
from tieout.operators.links import find_connected_components, resolve_successor_chains
from tieout.operators.pairing import SOURCE_ROWS, TARGET_ROWS, count_keys, union_sides
from tieout.operators.skew import salted_join
from tieout.operators.versions import get_latest_rows
from tieout.sources.workspace import checkpoint_eagerly


def resolve_renumberings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each old account ID to its final ID, and flag chains that end in a cycle."""
    return resolve_successor_chains(_get_latest_successors(spark, data_dir)).select(
        col("id").alias("old_acct_id"),
        col("final_id").alias("final_acct_id"),
        "hops",
        isnull("final_id").alias("loops"),
    )


def reconcile_renumbered_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile account keys using the renumbering log.

    This avoids reporting a renumbered account as both missing and extra. A legacy ID is ``ok`` if
    it exists in the target, ``renumbered`` if its successor chain reaches a target ID, and
    ``missing`` otherwise. Target IDs that no legacy ID resolves to are ``extra``.
    """
    key_counts = count_keys(*read_table_pair(spark, data_dir, "accounts"), ACCOUNT_KEY)
    keys = checkpoint_eagerly(
        key_counts.withColumnRenamed(ACCOUNT_KEY, "id").filter(isnotnull("id"))
    )
    in_legacy = col(SOURCE_ROWS) > 0
    in_target = col(TARGET_ROWS) > 0

    # Drop the outgoing edges of target IDs so that each chain stops at the first one it reaches.
    chains = resolve_successor_chains(
        _get_latest_successors(spark, data_dir).join(
            keys.filter(in_target), "id", "anti"
        )
    )
    target_ids = keys.filter(in_target).select(col("id").alias("final_id"))
    matched_chains = salted_join(
        chains.filter(isnotnull("final_id")), target_ids, "final_id", "left_semi"
    )
    legacy_only = checkpoint_eagerly(
        keys.filter(in_legacy & ~in_target).join(matched_chains, "id", "left")
    )

    unchanged = keys.filter(in_legacy & in_target).select("id", "id", lit(OK), lit(0))
    status = when(isnull("final_id"), MISSING).otherwise("renumbered")
    resolved_ids = legacy_only.select(col("final_id").alias("id")).distinct()
    extra_keys = keys.filter(~in_legacy).join(resolved_ids, "id", "anti")
    return (
        legacy_only.select("id", "final_id", status, "hops")
        .toDF("legacy_acct_id", "target_acct_id", "status", "hops")
        .union(unchanged)
        .union(extra_keys.select(lit(None), "id", lit(EXTRA), lit(None)))
    )


def account_family_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare legacy and target balances per account family, where no one-to-one key exists.

    A family is a connected component of the renumbering log, with every entry treated as an
    undirected edge regardless of its timestamp. The family ID is its lowest account ID. Accounts
    that do not appear in the log belong to no family.
    """
    renumberings = read_table(spark, data_dir, "renumberings")
    families = find_connected_components(
        renumberings.select("old_acct_id", "new_acct_id")
    )
    balances = [
        side.select(col(ACCOUNT_KEY).alias("id"), "balance")
        for side in read_table_pair(spark, data_dir, "accounts")
    ]
    account_totals = (
        union_sides(*balances, "id")
        .groupBy("id")
        .agg(
            count("src").alias("legacy_rows"),
            count("tgt").alias("target_rows"),
            F.sum("src.balance").alias("legacy_balance"),
            F.sum("tgt.balance").alias("target_balance"),
        )
    )
    sides = ("legacy", "target")
    return (
        families.join(account_totals, "id", "left")
        .groupBy("family_id")
        .agg(
            count("*").alias("n_ids"),
            *[
                coalesce(F.sum(f"{side}_rows"), lit(0)).alias(f"{side}_rows")
                for side in sides
            ],
            *[
                money_total(f"{side}_balance", scale=2).alias(f"{side}_balance")
                for side in sides
            ],
        )
        .withColumn("balanced", col("legacy_balance") == col("target_balance"))
    )


def _get_latest_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``id, next_id`` from each ID's latest log entry, which supersedes earlier ones."""
    renumberings = read_table(spark, data_dir, "renumberings")
    latest = get_latest_rows(
        renumberings, "old_acct_id", ["renumbered_ts", "new_acct_id"]
    )
    return latest.select(
        col("old_acct_id").alias("id"), col("new_acct_id").alias("next_id")
    )
