"""Account migration validation jobs, with table-level and per-portfolio results."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    from_json,
    isnotnull,
    isnull,
    lit,
    sort_array,
    when,
)

from tieout.functions.elements import filter_elements, is_empty, select_element_fields
from tieout.functions.names import Key
from tieout.jobs.tables import (
    ACCOUNT_KEY,
    ASSET_FIELDS,
    ASSETS_RULE,
    audit_accounts,
    read_table_pair,
    read_table,
)
from tieout.modes import Mode
from tieout.operators.audit import ANY_COLUMN, NULL_KEY, REPEATED
from tieout.operators.probes import Probe, ProbeReport, run_probes
from tieout.operators.reports import compute_verdicts_by_group
from tieout.operators.runs import record_run
from tieout.operators.verdict import FAILED, PASSED, SKIPPED, Result, reconcile
from tieout.plans.checks import STAGES
from tieout.plans.comparison import plan_comparison
from tieout.plans.rule import CASES
from tieout.sources.readers import create_literal_table
from tieout.sources.stored import StoredTable
from tieout.sources.workspace import make_unique_path

# Including the portfolio in the join key validates each portfolio independently: an account that
# changed portfolio is reported as missing from one and extra in the other.
_PORTFOLIO_KEY = ("portfolio_id", ACCOUNT_KEY)


def validate_accounts(
    legacy: DataFrame,
    target: DataFrame,
    key: Key = ACCOUNT_KEY,
    num_partitions: int = 0,
) -> Result:
    """Validate the keys, content and assets of migrated accounts in lenient mode.

    Stages run in order and stop at the first failure. The result is also logged, and includes the
    elapsed seconds and an example key for every failed check.
    """
    return reconcile(
        legacy,
        target,
        key,
        [ASSETS_RULE],
        mode=Mode.LENIENT,
        num_partitions=num_partitions,
        separate_rules=True,
    )


def validate_migration(
    spark: SparkSession, data_dir: str, num_partitions: int = 0
) -> DataFrame:
    """Validate the account table in lenient mode and return one row of pass/fail flags.

    Validation passes if both tables have the same account IDs, none of them null, all common
    columns match, and assets were kept, derived or left empty according to the rule. Flags for
    stages after a failed stage are null.
    """
    legacy, target = read_table_pair(spark, data_dir, "accounts")
    result = validate_accounts(legacy, target, ACCOUNT_KEY, num_partitions)
    flags = {
        **{f"{name}_passed": stage.passed for name, stage in result.stages.items()},
        **{f"{case}_passed": result.rules.check_passed(case) for case in CASES},
        "passed": result.passed,
    }
    return create_literal_table(
        spark, [list(flags.values())], ", ".join(f"{f} boolean" for f in flags)
    )


def validate_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each portfolio in lenient mode, so one failure does not mask the other results."""
    legacy, target = read_table_pair(spark, data_dir, "accounts")
    plan = plan_comparison(
        legacy, target, _PORTFOLIO_KEY, [ASSETS_RULE], mode=Mode.LENIENT
    )
    return compute_verdicts_by_group(legacy, target, plan, "portfolio_id")


def resumable_portfolio_signoff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sign off portfolios by wave in strict mode, skipping recorded waves when resuming a run.

    Each wave's filter is pushed down to the scans, so tables partitioned or clustered by portfolio
    are read in full only once across all waves. A portfolio with no accounts passes.
    """
    signoff_table = StoredTable(spark, output_dir or make_unique_path(spark, "signoff"))
    portfolios = read_table(spark, data_dir, "portfolios").select(
        "portfolio_id", "wave"
    )
    pending = portfolios.filter(~col("wave").isin(signoff_table.steps()))
    # Safe to collect: the portfolio list is small and does not grow with the number of accounts.
    ids_by_wave = dict(
        pending.groupBy("wave").agg(collect_list("portfolio_id")).collect()
    )
    if not ids_by_wave and signoff_table.steps():
        return signoff_table.read()

    portfolio_col = col("portfolio_id")
    is_pending = portfolio_col.isin(
        [portfolio_id for ids in ids_by_wave.values() for portfolio_id in ids]
    )
    legacy, target = (
        df.filter(is_pending) for df in read_table_pair(spark, data_dir, "accounts")
    )
    plan = plan_comparison(legacy, target, _PORTFOLIO_KEY, [ASSETS_RULE])
    verdicts = compute_verdicts_by_group(legacy, target, plan, "portfolio_id")

    def get_stage_status(stage: str) -> Column:
        flag = col(f"{stage}_passed")
        return (
            when(flag | isnull("passed"), PASSED).when(~flag, FAILED).otherwise(SKIPPED)
        )

    statuses = [get_stage_status(stage).alias(f"{stage}_status") for stage in STAGES]
    signed_off = coalesce("passed", lit(True)).alias("signed_off")

    def build_signoff(portfolio_ids: list[int]) -> DataFrame:
        in_wave = portfolio_col.isin(portfolio_ids)
        joined = portfolios.filter(in_wave).join(
            verdicts.filter(in_wave), "portfolio_id", "left"
        )
        return joined.select(*portfolios.columns, *statuses, signed_off)

    for wave in sorted(ids_by_wave):
        signoff_table.append(build_signoff(ids_by_wave[wave]), step=wave)
    return signoff_table.read() if ids_by_wave else build_signoff([])


def build_asset_probes() -> list[Probe]:
    """Build probes for the expression types used by the assets rule: empty, keep and derive."""
    source_assets, target_assets = (
        sort_array(select_element_fields(col(col_name), ASSET_FIELDS))
        for col_name in ("src.assets", "tgt.assets")
    )
    with_amount = filter_elements(
        col("src.income"), lambda e: isnotnull(e["assets_amount"])
    )
    return [
        Probe("target_empty", "boolean", is_empty(col("tgt.assets")), [], ["assets"]),
        Probe(
            "assets_equal",
            "boolean",
            source_assets == target_assets,
            ["assets"],
            ["assets"],
        ),
        Probe("n_with_amount", "bigint", array_size(with_amount), ["income"], []),
    ]


def run_account_probes(
    legacy: DataFrame, target: DataFrame, n: int = 100
) -> ProbeReport:
    """Run the probes from :func:`build_asset_probes` on the ``n`` pairs with the lowest keys."""
    return run_probes(legacy, target, ACCOUNT_KEY, build_asset_probes(), n)


def record_validation_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Run the three probes and three lenient checks, and append the results to the run history.

    The history also stores each run's verdict, partition count and elapsed seconds, and the error
    message of any step that could not be evaluated. Returns this run's steps with the failing
    account count and lowest failing account ID. ``num_partitions=0`` skips repartitioning.
    """
    probe_names = ("probe_empty", "probe_keep", "probe_derive")
    steps = record_run(
        *read_table_pair(spark, data_dir, "accounts"),
        ACCOUNT_KEY,
        StoredTable(spark, output_dir or make_unique_path(spark, "validation-runs")),
        [ASSETS_RULE],
        [
            replace(probe, name=name)
            for probe, name in zip(build_asset_probes(), probe_names)
        ],
        Mode.LENIENT,
        num_partitions,
    )
    account_id = from_json("failing_key", f"{ACCOUNT_KEY} long")[ACCOUNT_KEY]
    return steps.select(
        "step", "status", "n_failed", account_id.alias("failing_acct_id")
    )


def smoke_check_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke test 100 matched accounts before the full validation and log whether each probe ran."""
    return run_account_probes(*read_table_pair(spark, data_dir, "accounts")).rows


def first_failing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest failing account ID per check: missing, extra, each column and rule case.

    Using the lowest ID gives a deterministic example for debugging. Checks with no failures are
    omitted.
    """
    summary = audit_accounts(*read_table_pair(spark, data_dir, "accounts")).summary(
        examples=True
    )
    return summary.filter(
        (col("n_failed") > 0) & ~col("check_name").isin(NULL_KEY, REPEATED, ANY_COLUMN)
    ).select("stage", "check_name", f"example_key.{ACCOUNT_KEY}")
