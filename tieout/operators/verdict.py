"""Reconcile a migrated table in three stages: keys, content and rules."""

from __future__ import annotations

import logging
import time
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tieout.functions.names import Key
from tieout.modes import Mode
from tieout.operators.audit import REPEATED, audit
from tieout.plans.checks import CONTENT, KEYS, RULE, STAGES
from tieout.plans.comparison import Comparison, plan_comparison
from tieout.plans.rule import BackfillRule

logger = logging.getLogger(__name__)

SPARK_ERRORS = (PySparkException, Py4JJavaError)

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"
ERROR = "error"


@dataclass(frozen=True)
class CheckResult:
    """Checked and failed key counts for one check, with the smallest failing key as an example."""

    n_checked: int
    n_failed: int
    example_key: Mapping[str, object] | None


@dataclass(frozen=True)
class StageResult:
    """A stage's status (``passed``, ``failed``, ``skipped`` or ``error``) and checks by name."""

    status: str
    checks: Mapping[str, CheckResult] = field(default_factory=dict)
    error: str | None = None

    @property
    def passed(self) -> bool | None:
        """Whether the stage passed, or None if it was skipped or could not be run."""
        return {PASSED: True, FAILED: False}.get(self.status)

    @property
    def example_key(self) -> Mapping[str, object] | None:
        """An example key that failed this stage, or None if no key failed."""
        return next(
            (check.example_key for check in self.checks.values() if check.n_failed),
            None,
        )

    def check_passed(self, name: str) -> bool | None:
        """Return whether a check passed, or None if the stage was skipped or could not be run."""
        return None if self.passed is None else self.checks[name].n_failed == 0


@dataclass(frozen=True)
class Result:
    """A reconciliation result. Columns present on only one side are listed but not compared."""

    keys: StageResult
    content: StageResult
    rules: StageResult
    source_only: tuple[str, ...]
    target_only: tuple[str, ...]
    elapsed_seconds: float

    @property
    def stages(self) -> dict[str, StageResult]:
        """The three stage results by name, in execution order."""
        return dict(zip(STAGES, (self.keys, self.content, self.rules)))

    @property
    def passed(self) -> bool:
        """Whether all three stages ran and passed."""
        return all(stage.passed for stage in self.stages.values())

    def as_dict(self) -> dict[str, object]:
        """Return the result as plain nested dictionaries."""
        return {"passed": self.passed, **asdict(self)}

    def __str__(self) -> str:
        lines = [f"{PASSED if self.passed else FAILED} in {self.elapsed_seconds:.1f} s"]
        for name, stage in self.stages.items():
            lines.append(
                f"  {name}: {stage.status}"
                + (f" ({stage.error})" if stage.error else "")
            )
            lines += [
                f"    {label}: {check.n_failed} of {check.n_checked}, such as {check.example_key}"
                for label, check in stage.checks.items()
                if check.n_failed
            ]
        for side, columns in (
            ("source", self.source_only),
            ("target", self.target_only),
        ):
            if columns:
                lines.append(f"  only in the {side}: {', '.join(columns)}")
        return "\n".join(lines)


def reconcile(
    source: DataFrame,
    target: DataFrame,
    key: Key,
    rules: Sequence[BackfillRule] = (),
    exclude: Collection[str] = (),
    mode: Mode | str = Mode.STRICT,
    num_partitions: int = 0,
    fail_fast: bool = True,
    separate_rules: bool = False,
) -> Result:
    """Validate ``target`` against ``source`` on keys, shared columns and backfill rules.

    A passing run takes two Spark actions: a cheap one over the keys, and one for content and
    rules together. Without ``fail_fast``, all stages run in a single action.

    Args:
        key: The column or columns that identify a row on both sides.
        exclude: Shared columns to exclude. Columns referenced by a rule are always excluded.
        num_partitions: If positive, the number of shuffle partitions for each action.
            Nothing is cached, since no two actions read the same column apart from the key.
        fail_fast: Skip the remaining stages once a stage does not pass.
        separate_rules: Run the rules in a separate action. They can then be skipped if the content
            stage fails, and an error in them does not affect the content result.

    Raises:
        SchemaError: during planning, before any job runs. Spark errors during a job are not
            raised: they mark that job's stages as ``error`` and fail the reconciliation.
    """
    timer_start = time.perf_counter()
    plan = plan_comparison(source, target, key, rules, exclude, mode)
    if separate_rules:
        passes = [[KEYS], [CONTENT], [RULE]]
    else:
        passes = [[KEYS], [CONTENT, RULE]] if fail_fast else [list(STAGES)]

    results: list[StageResult] = []
    for pass_results in _run_passes(source, target, plan, passes, num_partitions):
        results += pass_results
        if fail_fast and not all(stage.passed for stage in pass_results):
            results = _truncate_after_first_failure(results)
            break
    results += [StageResult(SKIPPED)] * (len(STAGES) - len(results))

    result = Result(
        *results, plan.source_only, plan.target_only, time.perf_counter() - timer_start
    )
    logger.log(
        logging.INFO if result.passed else logging.WARNING, "reconciliation %s", result
    )
    return result


def _run_passes(
    source: DataFrame,
    target: DataFrame,
    plan: Comparison,
    passes: Sequence[list[str]],
    num_partitions: int,
) -> Iterator[list[StageResult]]:
    """Run each pass lazily and yield its stage results."""
    for stages in passes:
        if stages != [KEYS] or not plan.repeats_pass:
            yield _run_stages(source, target, plan, stages, num_partitions)
            continue
        # Count duplicate keys even though they are allowed: pairing is cheaper if there are none.
        unique_key_plan = replace(plan, repeats_pass=False)
        [keys_result] = _run_stages(
            source, target, unique_key_plan, stages, num_partitions
        )
        if keys_result.check_passed(REPEATED):
            plan = unique_key_plan
        checks = {
            name: check
            for name, check in keys_result.checks.items()
            if name != REPEATED
        }
        yield [
            keys_result if keys_result.status == ERROR else _build_stage_result(checks)
        ]


def _run_stages(
    source: DataFrame,
    target: DataFrame,
    plan: Comparison,
    stages: Sequence[str],
    num_partitions: int,
) -> list[StageResult]:
    plan = plan.limited_to(stages)
    if KEYS not in stages and not plan.checks:
        return [StageResult(PASSED) for _ in stages]
    try:
        audit_result = audit(source, target, plan, num_partitions=num_partitions)
        summary_rows = audit_result.summary(examples=True).collect()
    except SPARK_ERRORS as error:
        logger.exception("could not check %s", " and ".join(stages))
        return [StageResult(ERROR, error=describe_error(error)) for _ in stages]

    checks: dict[str, dict[str, CheckResult]] = {stage: {} for stage in STAGES}
    for stage, name, n_checked, n_failed, example in summary_rows:
        checks[stage][name] = CheckResult(
            n_checked, n_failed, example and example.asDict()
        )
    return [_build_stage_result(checks[stage]) for stage in stages]


def _build_stage_result(checks: Mapping[str, CheckResult]) -> StageResult:
    return StageResult(
        FAILED if any(c.n_failed for c in checks.values()) else PASSED, checks
    )


def _truncate_after_first_failure(results: list[StageResult]) -> list[StageResult]:
    statuses = [stage.status for stage in results]
    return results[: statuses.index(FAILED) + 1] if FAILED in statuses else results


def describe_error(error: Exception) -> str:
    """Return the first line of a Spark error, without its stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]
