"""Repair jobs that work on a stored copy of the target. The target itself is never modified."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    count,
    isnotnull,
    isnull,
    lit,
    localtimestamp,
    when,
)

from tieout.errors import RepairError
from tieout.functions.elements import element_count
from tieout.functions.names import Key
from tieout.jobs.tables import (
    ACCOUNT_KEY,
    ASSETS_RULE,
    POSTING_KEY,
    asset_metrics,
    money_total,
    read_table_pair,
)
from tieout.operators.audit import first_violation
from tieout.operators.keys import duplicate_keys
from tieout.operators.repair import (
    DELETE,
    NEW_ROW,
    conform_to_schema,
    find_rejected_keys,
    plan_repair_actions,
    apply_changes,
    restore_content,
    compute_rule_fixes,
    update_columns,
    with_rejection_reasons,
)
from tieout.operators.rules import backfill, rule_violations
from tieout.operators.runs import first_failed_stage
from tieout.operators.skew import salted_join
from tieout.plans.checks import KEYS
from tieout.plans.comparison import Comparison, plan_comparison
from tieout.sources.readers import create_literal_table
from tieout.sources.stored import StoredTable
from tieout.sources.workspace import ScratchSpace, make_unique_path

_REPAIR_RUN_SCHEMA = """run_no int, failed_stage string, n_failed long, n_rows long, n_assets long,
    total_balance decimal(38,2)"""


def apply_posting_actions(ledger: DataFrame, actions: DataFrame) -> DataFrame:
    """Apply the stored repair ``actions`` to ``ledger``. This operation is idempotent."""
    changes = actions.select(*POSTING_KEY, f"{NEW_ROW}.*", "loaded_ts", "action")
    return apply_changes(ledger, changes, POSTING_KEY, removes=col("action") == DELETE)


def repair_target_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Plan, store and apply the actions that make a copy of the ledger match the source.

    The first run starts from the target, later runs from the copy. Rewritten rows use the repair
    time as their load timestamp. Returns the actions.

    Raises:
        RepairError: if the stored copy does not reconcile with the source afterwards.
    """
    output_path = output_dir or make_unique_path(spark, "repaired-postings")
    legacy, target = read_table_pair(spark, data_dir, "postings")
    target_copy = StoredTable(spark, f"{output_path}/postings")
    ledger = target_copy.read() if target_copy.steps() else target

    planned_actions = plan_repair_actions(
        legacy, ledger, POSTING_KEY, ["amount"]
    ).withColumn("loaded_ts", _utc_now())
    actions = StoredTable(spark, f"{output_path}/actions").replace(planned_actions)
    repaired = target_copy.replace(apply_posting_actions(ledger, actions))

    _require_no_violations(
        plan_repair_actions(legacy, repaired, POSTING_KEY), POSTING_KEY
    )
    amount_change = col("amount_change").cast("decimal(38,4)")
    return actions.select(*POSTING_KEY, "action", "target_rows", amount_change)


def repair_target_assets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite incorrect assets with the expected values in a copy of the target.

    Only paired accounts are repaired, and other columns are unchanged. Returns every row of the
    copy, flagged if any repair run using ``output_dir`` has replaced its assets.

    Raises:
        RepairError: if a paired account still violates the rule afterwards.
    """
    output_path = output_dir or make_unique_path(spark, "repaired-accounts")
    legacy, target = read_table_pair(spark, data_dir, "accounts")
    target_copy = StoredTable(spark, f"{output_path}/accounts")
    fix_log = StoredTable(spark, f"{output_path}/fixes")
    accounts = target_copy.read() if target_copy.steps() else target

    fixes = fix_log.append(
        compute_rule_fixes(legacy, accounts, ACCOUNT_KEY, ASSETS_RULE)
    )
    repaired = target_copy.replace(
        update_columns(accounts, fixes, ACCOUNT_KEY, ["assets"])
    )

    _require_no_violations(
        rule_violations(legacy, repaired, ACCOUNT_KEY, ASSETS_RULE), ACCOUNT_KEY
    )
    fixed_keys = fix_log.read().select(ACCOUNT_KEY, lit(True).alias("fixed")).distinct()
    metrics = repaired.select(ACCOUNT_KEY, "load_id", *asset_metrics())
    return salted_join(metrics, fixed_keys, ACCOUNT_KEY).select(
        ACCOUNT_KEY,
        "load_id",
        isnotnull("fixed").alias("repaired"),
        "n_assets",
        "assets_total",
    )


def publish_verified_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the target rows that pass every check, by portfolio, and quarantine the rest.

    Both outputs are written together, as the ``outcome=verified`` and ``outcome=quarantine``
    partitions of one stored table. Each complete row is therefore in exactly one of them, even
    while a rerun is replacing them. Returns each row's publication status and rejection reason.
    """
    legacy, target = read_table_pair(spark, data_dir, "accounts")
    plan = plan_comparison(legacy, target, ACCOUNT_KEY, [ASSETS_RULE])
    classified = with_rejection_reasons(
        target, find_rejected_keys(legacy, target, plan), ACCOUNT_KEY
    )
    is_valid = isnull("reason")
    partition_columns = ["outcome", "portfolio_id"]
    classified = classified.withColumn(
        "outcome", when(is_valid, "verified").otherwise("quarantine")
    )
    table = StoredTable(
        spark, output_dir or make_unique_path(spark, "published-accounts")
    )
    stored = table.replace(
        classified.hint("rebalance", *partition_columns), partition_by=partition_columns
    )
    return stored.select(ACCOUNT_KEY, "load_id", is_valid.alias("published"), "reason")


def mend_accounts_until_valid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair keys, then content, then assets so that a copy of the target passes validation.

    The copy is stored as ``accounts``. It is validated in strict mode at the start and after each
    repair step, stopping at the first failed stage. The source is the legacy accounts with a
    unique, non-null key; the other legacy rows are stored as ``legacy_quarantine``, and rows
    removed from the copy as ``target_quarantine``. Inserted accounts get ``load_id`` 0 and the
    repair time as ``loaded_ts``. Returns the four validation results with the copy's totals at
    each run.

    Raises:
        RepairError: if the last validation fails.
    """
    output_path = output_dir or make_unique_path(spark, "mended-accounts")
    legacy, target = read_table_pair(spark, data_dir, "accounts")
    plan = plan_comparison(legacy, target, ACCOUNT_KEY, [ASSETS_RULE])
    target_copy = StoredTable(spark, f"{output_path}/accounts")
    scratch = ScratchSpace(spark, "mending")

    def quarantine_rejected(
        df: DataFrame, rejected_keys: DataFrame, side: str
    ) -> DataFrame:
        classified = scratch.table(
            side, with_rejection_reasons(df, rejected_keys, ACCOUNT_KEY)
        )
        quarantine = StoredTable(spark, f"{output_path}/{side}_quarantine")
        quarantine.replace(classified.filter(isnotnull("reason")))
        return classified.filter(isnull("reason")).drop("reason")

    duplicates = duplicate_keys(legacy, ACCOUNT_KEY).withColumn(
        "reason", lit("repeated_key")
    )
    source = quarantine_rejected(legacy, duplicates.drop("n_rows"), "legacy")

    def repair_keys(accounts: DataFrame) -> DataFrame:
        paired = quarantine_rejected(
            accounts,
            find_rejected_keys(source, accounts, plan.limited_to([KEYS])),
            "target",
        )
        missing = source.join(paired.select(ACCOUNT_KEY), ACCOUNT_KEY, "left_anti")
        inserts = missing.withColumns({"load_id": lit(0), "loaded_ts": _utc_now()})
        return paired.union(
            conform_to_schema(backfill(inserts, ASSETS_RULE), accounts.schema)
        )

    def repair_content(accounts: DataFrame) -> DataFrame:
        return restore_content(source, accounts, plan)

    def repair_assets(accounts: DataFrame) -> DataFrame:
        fixes = compute_rule_fixes(source, accounts, ACCOUNT_KEY, ASSETS_RULE)
        return update_columns(accounts, fixes, ACCOUNT_KEY, ["assets"])

    runs = [_validate_copy(source, target_copy.replace(target), plan)]
    for repair_step in (repair_keys, repair_content, repair_assets):
        runs.append(
            _validate_copy(
                source, target_copy.replace(repair_step(target_copy.read())), plan
            )
        )
    scratch.discard("legacy", "target")
    if (failed_stage := runs[-1][0]) is not None:
        raise RepairError(f"the mended accounts still fail on {failed_stage}")
    return create_literal_table(
        spark, [(n, *run) for n, run in enumerate(runs, 1)], _REPAIR_RUN_SCHEMA
    )


def _validate_copy(source: DataFrame, accounts: DataFrame, plan: Comparison) -> tuple:
    stage, outcome = first_failed_stage(source, accounts, plan)
    n_assets = coalesce(F.sum(element_count(col("assets"))), lit(0))
    totals = accounts.agg(count("*"), n_assets, money_total("balance", scale=2)).first()
    return stage, outcome.n_failed + outcome.n_null_keys, *totals


def _utc_now() -> Column:
    return convert_timezone(None, lit("UTC"), localtimestamp())


def _require_no_violations(violations: DataFrame, key: Key) -> None:
    example = first_violation(violations, key).first()
    if example is not None:
        raise RepairError(f"the repaired table is still wrong, for one at {example}")
