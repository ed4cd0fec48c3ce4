"""Run all comparison checks in a single pass: one scan per table, one shuffle and no join."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from tieout.functions.equality import scalar_equal
from tieout.functions.logic import key_is_complete
from tieout.functions.names import Key, key_names, quoted_col, quote, quote_all
from tieout.modes import Mode
from tieout.operators.keys import EXTRA, MISSING
from tieout.operators.pairing import (
    SOURCE_ROWS,
    SRC,
    SRC_MAX,
    TARGET_ROWS,
    TGT,
    TGT_MAX,
    align,
    align_ranges,
    is_unique_pair,
)
from tieout.operators.skew import partition_by_key
from tieout.plans.checks import CONTENT, KEYS, STAGES, ValueCheck
from tieout.plans.comparison import Comparison, plan_comparison
from tieout.plans.rule import BackfillRule

REPEATED = "repeated"
NULL_KEY = "null_key"
ANY_COLUMN = "any_column"
PAIRED = "is_paired"


@dataclass(frozen=True)
class Check:
    """Identifies a check by stage and name."""

    stage: str
    name: str

    @property
    def column(self) -> str:
        """The name of the audit column that holds this check's result."""
        return f"{self.stage}:{self.name}"


@dataclass(frozen=True)
class Audit:
    """Lazily evaluated results of every check for every key.

    ``rows`` has one row per key: the key, ``source_rows``, ``target_rows``, ``is_paired``, the
    structs ``src`` and ``tgt`` if passthrough columns were requested, and one boolean per check
    that is true for a pass, false for a failure and null where the check does not apply.
    """

    rows: DataFrame
    plan: Comparison
    checks: tuple[Check, ...]

    def with_rows(self, rows: DataFrame) -> Audit:
        """Return a copy of this audit backed by a persisted or filtered version of ``rows``."""
        return replace(self, rows=rows)

    def pairs(self) -> DataFrame:
        """Return the rows for keys whose content was compared."""
        return self.rows.filter(PAIRED)

    def unique_in_source(self) -> DataFrame:
        """Return the rows for non-null keys that are unique in the source, matched or not."""
        return self.rows.filter(
            key_is_complete(self.plan.key) & (col(SOURCE_ROWS) == 1)
        )

    def outcome(self, stage: str, name: str) -> Column:
        """Return the result column for a check."""
        return quoted_col(Check(stage, name).column)

    def passed(self, *stages: str) -> Column:
        """Return whether the key has no failed checks in ``stages``. Never null."""
        outcomes = [
            quote(check.column) for check in self.checks if check.stage in stages
        ]
        # least() skips nulls and keeps the expression tree flat, even for wide tables.
        return least(lit(True), *outcomes) if outcomes else lit(True)

    def failed_names(self, stage: str) -> Column:
        """Return the sorted names of the key's failed checks in ``stage``."""
        names = sorted(check.name for check in self.checks if check.stage == stage)
        failed = [when(~self.outcome(stage, name), name) for name in names]
        return array_compact(array(*failed).cast("array<string>"))

    def findings(self) -> DataFrame:
        """Return ``key, stage, check_name`` for every failure."""
        key_cols = quote_all(self.plan.key)
        outcomes = array(*[quote(check.column) for check in self.checks])
        return (
            self.rows.filter(~self.passed(*STAGES))
            .select(*key_cols, _explode_check_metrics(self.checks, _passed=outcomes))
            .filter(~col("_passed"))
            .drop("_passed")
        )

    def summary(self, examples: bool = False) -> DataFrame:
        """Return ``stage, check_name, n_checked, n_failed`` per check, including zero counts.

        Counts refer to keys, except for ``null_key``, which counts rows across both tables. The
        content stage has an additional ``any_column`` row. If ``examples`` is set, ``example_key``
        holds the lowest failing key as a struct.
        """
        outcomes = [
            (check, self.outcome(check.stage, check.name)) for check in self.checks
        ]
        outcomes.append(
            (Check(CONTENT, ANY_COLUMN), when(col(PAIRED), self.passed(CONTENT)))
        )
        key_struct = struct(*quote_all(self.plan.key))
        n_rows = col(SOURCE_ROWS) + col(TARGET_ROWS)
        zero = lit(0)

        metrics: dict[str, list[Column]] = {"n_checked": [], "n_failed": []}
        for check, outcome in outcomes:
            failed = ~outcome
            if check == Check(KEYS, NULL_KEY):
                metrics["n_checked"].append(coalesce(F.sum(n_rows), zero))
                metrics["n_failed"].append(coalesce(F.sum(when(failed, n_rows)), zero))
            else:
                metrics["n_checked"].append(count(outcome))
                metrics["n_failed"].append(count_if(failed))
            if examples:
                metrics.setdefault("example_key", []).append(
                    F.min(when(failed, key_struct))
                )

        totals = self.rows.agg(
            *[array(*exprs).alias(name) for name, exprs in metrics.items()]
        )
        checks = [check for check, _ in outcomes]
        return totals.select(
            _explode_check_metrics(checks, **{name: col(name) for name in metrics})
        )


def audit(
    source: DataFrame,
    target: DataFrame,
    plan: Comparison,
    carry_source: Sequence[str] = (),
    carry_target: Sequence[str] = (),
    num_partitions: int = 0,
) -> Audit:
    """Run the key checks and the value checks of ``plan``.

    Strict mode compares keys that have exactly one row on each side. Lenient mode compares every
    key present on both sides, and a key passes if all its source rows match all its target rows.
    ``carry_source`` and ``carry_target`` list passthrough columns for grouping and reporting. A
    positive ``num_partitions`` overrides the session's number of shuffle partitions.
    """
    allow_duplicates = plan.repeats_pass
    aligned = (align_ranges if allow_duplicates else align)(
        partition_by_key(
            plan.source_values(source, carry_source), plan.key, num_partitions
        ),
        partition_by_key(
            plan.target_values(target, carry_target), plan.key, num_partitions
        ),
        plan.key,
    )
    key_not_null = key_is_complete(plan.key)
    n_source = col(SOURCE_ROWS)
    n_target = col(TARGET_ROWS)
    is_paired = (
        key_not_null & (n_source > 0) & (n_target > 0)
        if allow_duplicates
        else is_unique_pair(plan.key)
    )

    outcomes = {
        Check(KEYS, MISSING): when(key_not_null, n_target > 0),
        Check(KEYS, EXTRA): when(key_not_null, n_source > 0),
        Check(KEYS, NULL_KEY): key_not_null,
    }
    if not allow_duplicates:
        outcomes[Check(KEYS, REPEATED)] = when(
            key_not_null, greatest(n_source, n_target) == 1
        )
    for check in plan.checks:
        is_match = (
            _ranges_match(plan, check)
            if allow_duplicates
            else values_match(plan, check)
        )
        outcomes[Check(check.stage, check.name)] = when(is_paired, is_match)

    passthrough_structs = [
        struct(*[f"{side}.{quote(name)}" for name in names]).alias(side)
        for side, names in ((SRC, carry_source), (TGT, carry_target))
        if names
    ]
    rows = aligned.select(
        *quote_all(plan.key),
        n_source,
        n_target,
        is_paired.alias(PAIRED),
        *passthrough_structs,
        *[outcome.alias(check.column) for check, outcome in outcomes.items()],
    )
    return Audit(rows, plan, tuple(outcomes))


def values_match(plan: Comparison, check: ValueCheck) -> Column:
    """Return a check's result for rows whose ``src`` and ``tgt`` hold the plan's values."""
    source_col = quoted_col(SRC, plan.source_slot(check))
    target_col = quoted_col(TGT, plan.target_slot(check))
    return (
        scalar_equal(source_col, target_col, plan.mode)
        if check.stage == CONTENT
        else source_col == target_col
    )


def _ranges_match(plan: Comparison, check: ValueCheck) -> Column:
    source_field = plan.source_slot(check)
    target_field = plan.target_slot(check)
    all_equal = (col(f"{SRC}.{source_field}") == col(f"{TGT_MAX}.{target_field}")) & (
        col(f"{SRC_MAX}.{source_field}") == col(f"{TGT}.{target_field}")
    )
    return coalesce(all_equal, lit(True)) if check.stage == CONTENT else all_equal


def _explode_check_metrics(checks: Sequence[Check], **metrics: Column) -> Column:
    """Explode arrays with one entry per check into ``stage, check_name, <metrics>`` rows."""
    stages = lit([check.stage for check in checks])
    names = lit([check.name for check in checks])
    return inline(arrays_zip(stages, names, *metrics.values())).alias(
        "stage", "check_name", *metrics
    )


def summary(
    source: DataFrame,
    target: DataFrame,
    key: Key,
    rules: Sequence[BackfillRule] = (),
    exclude: Collection[str] = (),
    mode: Mode | str = Mode.STRICT,
) -> DataFrame:
    """Return ``stage, check_name, n_checked, n_failed`` per key check, column and rule case."""
    plan = plan_comparison(source, target, key, rules, exclude, mode)
    return audit(source, target, plan).summary()


def first_violation(violations: DataFrame, key: Key, n: int = 1) -> DataFrame:
    """Return the ``n`` failing rows with the lowest keys, so examples are deterministic."""
    sort_cols = [asc_nulls_last(name) for name in quote_all(key_names(key))]
    return violations.orderBy(*sort_cols).limit(n)
