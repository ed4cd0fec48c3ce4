"""Run validations and record the outcome of each step in a history table."""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, struct, to_json, when

from tieout.errors import SchemaError
from tieout.functions.logic import key_is_complete
from tieout.functions.names import Key, quote_all
from tieout.functions.types import find_field
from tieout.modes import Mode
from tieout.operators.audit import audit
from tieout.operators.pairing import copartition
from tieout.operators.probes import Probe, run_probes
from tieout.operators.verdict import ERROR, FAILED, PASSED, SPARK_ERRORS, describe_error
from tieout.plans.checks import CONTENT, KEYS, RULE, STAGES
from tieout.plans.comparison import Comparison, plan_comparison
from tieout.plans.rule import BackfillRule
from tieout.sources.readers import create_literal_table
from tieout.sources.stored import StoredTable

_HISTORY_SCHEMA = """run_no int, started_at timestamp, num_partitions int, elapsed_seconds double,
    passed boolean, step string, status string, n_failed long, n_null_keys long,
    failing_key string, message string"""


class StepOutcome(NamedTuple):
    """The outcome of a single validation step.

    Attributes:
        status: ``passed``, ``failed``, or ``error`` if the step could not be evaluated.
        n_failed: Number of distinct failing keys that contain no nulls.
        n_null_keys: Number of distinct failing keys that contain a null.
        failing_key: The smallest failing key that contains no nulls, as JSON.
        message: The error message, if the step could not be evaluated.
    """

    status: str
    n_failed: int = 0
    n_null_keys: int = 0
    failing_key: str | None = None
    message: str | None = None


def run_stage(
    source: DataFrame, target: DataFrame, plan: Comparison, stage: str
) -> StepOutcome:
    """Run one stage of ``plan`` over all rows, reading only the columns that it needs."""
    audit_result = audit(source, target, plan.limited_to([stage]))
    is_complete = key_is_complete(plan.key)
    min_key = F.min(when(is_complete, struct(*quote_all(plan.key))))
    failed_keys = audit_result.rows.filter(~audit_result.passed(stage))
    metrics = failed_keys.agg(
        count_if(is_complete), count_if(~is_complete), to_json(min_key)
    ).first()
    return StepOutcome(FAILED if any(metrics) else PASSED, *metrics)


def first_failed_stage(
    source: DataFrame, target: DataFrame, plan: Comparison
) -> tuple[str | None, StepOutcome]:
    """Run stages until one fails, and return its name (None if all pass) and outcome."""
    for stage in STAGES:
        outcome = run_stage(source, target, plan, stage)
        if outcome.status == FAILED:
            return stage, outcome
    return None, StepOutcome(PASSED)


def record_run(
    source: DataFrame,
    target: DataFrame,
    key: Key,
    history: StoredTable,
    rules: Sequence[BackfillRule] = (),
    probes: Sequence[Probe] = (),
    mode: Mode | str = Mode.STRICT,
    num_partitions: int = 0,
) -> DataFrame:
    """Run the probes on a sample, run all three stages, and append a row per step to ``history``.

    Failed steps do not stop the run. Each row holds a :class:`StepOutcome` plus the run's number,
    start time, partition count, elapsed seconds and overall result. Returns the new rows as stored.

    If ``num_partitions`` is positive, the checked columns are partitioned by key and cached once
    for all stages. The partition count does not affect the outcomes.

    Raises:
        SchemaError: if keys or shared columns cannot be compared. Rules that are incompatible with
            the table schemas are recorded as an error instead.
    """
    started_at = datetime.now(UTC)
    timer_start = time.perf_counter()
    rule_cols = [name for rule in rules for name in (rule.column, rule.derive_from)]
    shared_plan = plan_comparison(source, target, key, exclude=rule_cols, mode=mode)
    plans = {KEYS: shared_plan, CONTENT: shared_plan}

    probe_errors = run_probes(source, target, key, probes).errors if probes else {}
    outcomes = {
        name: StepOutcome(ERROR if msg else PASSED, message=msg)
        for name, msg in probe_errors.items()
    }
    planning_errors = {}
    try:
        plans[RULE] = plan_comparison(source, target, key, rules, mode=mode, columns=())
    except SchemaError as error:
        planning_errors[RULE] = StepOutcome(ERROR, message=str(error))

    checked_cols = [*shared_plan.key, *(check.name for check in shared_plan.checks)]
    source = _select_columns(source, checked_cols + rule_cols)
    target = _select_columns(target, checked_cols + [rule.column for rule in rules])
    outcomes |= _run_stages(source, target, plans, num_partitions) | planning_errors

    passed = all(outcome.status == PASSED for outcome in outcomes.values())
    run_info = (
        history.next_step(),
        started_at,
        num_partitions,
        time.perf_counter() - timer_start,
        passed,
    )
    rows = [(*run_info, step, *outcome) for step, outcome in outcomes.items()]
    return history.append(
        create_literal_table(source.sparkSession, rows, _HISTORY_SCHEMA).coalesce(1)
    )


def _select_columns(table: DataFrame, names: Sequence[str]) -> DataFrame:
    fields = (find_field(table.schema, name) for name in names)
    return table.select(
        *quote_all(dict.fromkeys(field.name for field in fields if field))
    )


def _run_stages(
    source: DataFrame,
    target: DataFrame,
    plans: Mapping[str, Comparison],
    num_partitions: int,
) -> dict[str, StepOutcome]:
    def try_run_stage(sides: tuple[DataFrame, DataFrame], stage: str) -> StepOutcome:
        try:
            return run_stage(*sides, plans[stage], stage)
        except SPARK_ERRORS as error:
            return StepOutcome(ERROR, message=describe_error(error))

    with copartition(source, target, plans[KEYS].key, num_partitions) as sides:
        outcomes = {stage: try_run_stage(sides, stage) for stage in plans}
    if num_partitions <= 0:
        return outcomes
    # One unreadable column breaks the cache for all stages. Retry on the uncached inputs, where
    # stages that do not read that column may succeed.
    return {
        stage: (
            try_run_stage((source, target), stage)
            if outcome.status == ERROR
            else outcome
        )
        for stage, outcome in outcomes.items()
    }
