"""Write reconciliation reports and compute per-group verdicts."""

from __future__ import annotations

import logging
import time
from collections.abc import Collection, Sequence
from dataclasses import dataclass, fields, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    when,
)
from pyspark.sql.types import DateType, IntegralType, StringType

from tieout.functions.names import Key, key_names, quoted_col, quote_all
from tieout.modes import Mode
from tieout.operators.audit import Audit, audit
from tieout.operators.pairing import SOURCE_ROWS, TARGET_ROWS
from tieout.operators.skew import prefilter_by_keys
from tieout.plans.checks import CONTENT, KEYS, RULE, STAGES
from tieout.plans.comparison import Comparison, plan_comparison
from tieout.plans.config import TablePair
from tieout.plans.rule import BackfillRule
from tieout.sources.readers import load_pair
from tieout.sources.stored import StoredTable
from tieout.sources.workspace import ScratchSpace, checkpoint_eagerly

logger = logging.getLogger(__name__)

_LISTABLE_TYPES = (IntegralType, StringType, DateType)
_MAX_LISTED_GROUPS = 1_000


@dataclass(frozen=True)
class Report:
    """The three report tables, read back from storage.

    Attributes:
        findings: ``key, stage, check_name`` for every failure.
        summary: ``stage, check_name, n_checked, n_failed`` for every check.
        verdict: One row: ``mode``, ``passed``, a flag per stage, the source-only and target-only
            columns, and ``elapsed_seconds``.
    """

    findings: DataFrame
    summary: DataFrame
    verdict: DataFrame


def write_report(
    source: DataFrame,
    target: DataFrame,
    key: Key,
    folder: str,
    rules: Sequence[BackfillRule] = (),
    exclude: Collection[str] = (),
    mode: Mode | str = Mode.STRICT,
    num_partitions: int = 0,
) -> Report:
    """Run every stage and write findings, summary and verdict under ``folder``, all or nothing.

    The tables are compared once and nothing is cached. Check outcomes are staged in shared storage
    with keys kept only for failing rows, so passing rows compress to a few bits each. A positive
    ``num_partitions`` overrides the session's number of shuffle partitions.

    Raises:
        SchemaError: If schema validation fails, before any rows are read.
    """
    plan = plan_comparison(source, target, key, rules, exclude, mode)
    return _write_report(
        audit(source, target, plan, num_partitions=num_partitions), folder
    )


def _write_report(audit_result: Audit, folder: str) -> Report:
    start_time = time.perf_counter()
    spark = audit_result.rows.sparkSession
    plan = audit_result.plan
    logger.info(
        "columns of one side: source %s, target %s", plan.source_only, plan.target_only
    )
    tables = {
        field.name: StoredTable(spark, f"{folder}/{field.name}")
        for field in fields(Report)
    }
    has_failures = ~audit_result.passed(*STAGES)
    scratch = ScratchSpace(spark, "report")
    # Avoid Observation: in Spark 4.1 it leaves the session unserialisable, which breaks ML models.
    outcomes = audit_result.rows.withColumns(
        {name: when(has_failures, quoted_col(name)) for name in plan.key}
    )
    audit_result = audit_result.with_rows(scratch.table("outcomes", outcomes))
    try:
        with StoredTable.together(*tables.values()):
            findings = tables["findings"].replace(audit_result.findings())
            summary = tables["summary"].replace(audit_result.summary())
            verdict = _compute_verdict(
                summary.coalesce(1), plan, time.perf_counter() - start_time
            )
            return Report(findings, summary, tables["verdict"].replace(verdict))
    finally:
        scratch.discard("outcomes")


def _compute_verdict(
    summary: DataFrame, plan: Comparison, elapsed_seconds: float
) -> DataFrame:
    has_failures = col("n_failed") > 0
    return summary.agg(
        lit(plan.mode.value).alias("mode"),
        (count_if(has_failures) == 0).alias("passed"),
        *[
            (count_if(has_failures & (col("stage") == s)) == 0).alias(f"{s}_passed")
            for s in STAGES
        ],
        lit(list(plan.source_only)).cast("array<string>").alias("source_only_columns"),
        lit(list(plan.target_only)).cast("array<string>").alias("target_only_columns"),
        lit(elapsed_seconds).alias("elapsed_seconds"),
    )


def reconcile_tables(
    spark: SparkSession, pairs: Sequence[TablePair], folder: str
) -> DataFrame:
    """Run all reconciliation stages for each pair and write its report under ``folder/<name>``.

    All schemas are validated up front to fail fast, before any pair is reconciled. Returns the
    unioned summaries with ``table_pair`` and ``mode`` as the first columns and the pair's verdict,
    ``table_passed``, as the last.
    """
    names = [pair.name for pair in pairs]
    if not names or len(set(names)) < len(names):
        raise ValueError("give at least one table pair, each with a name of its own")
    planned_pairs = []
    for pair in pairs:
        sides = load_pair(spark, pair.source, pair.target)
        plan = plan_comparison(*sides, pair.key, pair.rules, pair.exclude, pair.mode)
        planned_pairs.append((pair, sides, plan))

    summaries = []
    for pair, sides, plan in planned_pairs:
        audit_result = audit(*sides, plan, num_partitions=pair.num_partitions)
        report = _write_report(audit_result, f"{folder}/{pair.name}")
        summaries.append(
            report.summary.select(
                lit(pair.name).alias("table_pair"),
                lit(plan.mode.value).alias("mode"),
                "*",
                report.verdict.select("passed").scalar().alias("table_passed"),
            )
        )
    return reduce(DataFrame.unionByName, summaries)


def compute_verdicts_by_group(
    source: DataFrame, target: DataFrame, plan: Comparison, group: Key
) -> DataFrame:
    """Compute a three-stage verdict per group. ``group`` must be a subset of the plan's key.

    Returns the group columns, ``keys_passed``, ``content_passed``, ``rule_passed``, a
    ``<check>_passed`` for each rule check, and ``passed``. Flags after a failed stage are null.

    Key checks run eagerly and read only the key columns. Full rows are compared lazily, and only
    for groups that passed the key checks.
    """
    group = key_names(group)
    key_audit = audit(source, target, plan.limited_to([KEYS]))
    groups = checkpoint_eagerly(
        key_audit.rows.groupBy(*quote_all(group)).agg(
            bool_and(key_audit.passed(KEYS)).alias("keys_passed"),
            (F.max(greatest(SOURCE_ROWS, TARGET_ROWS)) > 1).alias("has_repeats"),
        )
    )
    valid_groups = groups.filter("keys_passed")
    valid_group_count, duplicate_key_group_count = valid_groups.agg(
        count("*"), count_if("has_repeats")
    ).first()
    supports_in_filter = len(group) == 1 and isinstance(
        groups.schema[0].dataType, _LISTABLE_TYPES
    )
    if supports_in_filter and valid_group_count <= _MAX_LISTED_GROUPS:
        # Unlike a join, an IN filter is pushed down to the scans so they can skip other groups.
        group_filter = quoted_col(*group).isin(
            [value for (value,) in valid_groups.select(quoted_col(*group)).collect()]
        )
        sides = [df.filter(group_filter) for df in (source, target)]
    else:
        sides = [
            prefilter_by_keys(df, valid_groups, group, valid_group_count)
            for df in (source, target)
        ]
    audit_result = audit(
        *sides, replace(plan, repeats_pass=duplicate_key_group_count > 0)
    )

    content_passed = bool_and(audit_result.passed(CONTENT))
    rule_flags = {
        RULE: bool_and(audit_result.passed(RULE)),
        **{
            check.name: count_if(~audit_result.outcome(RULE, check.name)) == 0
            for check in plan.limited_to([RULE]).checks
        },
    }
    stage_verdicts = audit_result.rows.groupBy(*quote_all(group)).agg(
        content_passed.alias("content_passed"),
        *[
            when(content_passed, flag).alias(f"{name}_passed")
            for name, flag in rule_flags.items()
        ],
        lit(True).alias("keys_passed"),
    )
    return (
        groups.drop("has_repeats")
        .join(stage_verdicts, [*group, "keys_passed"], "left")
        .withColumn("passed", coalesce("rule_passed", lit(False)))
    )
