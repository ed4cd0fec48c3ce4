"""Apply backfill rules and validate migrated data against them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, explode, lit
from pyspark.sql.types import ArrayType, StructType

from tieout.functions.canonical import canonical
from tieout.functions.names import Key, key_names, quoted_col, quote_all
from tieout.functions.types import common_type, orderable_type
from tieout.modes import Mode
from tieout.operators.audit import audit
from tieout.operators.pairing import SRC, TGT, unique_pairs
from tieout.plans.checks import RULE, build_rule_checks
from tieout.plans.comparison import plan_comparison
from tieout.plans.rule import DERIVE, EMPTY, KEEP, BackfillRule, require_struct_array


def backfill(
    source: DataFrame,
    rule: BackfillRule,
    case_column: str | None = None,
    record: StructType | None = None,
) -> DataFrame:
    """Return ``source`` with the rule's column set to its expected, non-null migrated value.

    The transformation is row-wise and idempotent, and supports batch and streaming DataFrames.
    ``case_column`` names an optional output column with each row's rule case. ``record`` overrides
    the element schema, which defaults to the kept and mapped fields.
    """
    bound_rule = rule.on(source)
    columns = {
        rule.column: bound_rule.expected(None if record is None else ArrayType(record))
    }
    if case_column is not None:
        columns[case_column] = bound_rule.case()
    return source.withColumns(columns)


def rule_violations(
    source: DataFrame,
    target: DataFrame,
    key: Key,
    rule: BackfillRule,
    mode: Mode | str = Mode.STRICT,
    carry_target: Sequence[str] = (),
) -> DataFrame:
    """Return ``key, rule_case`` and the ``carry_target`` columns for each failing paired key."""
    plan = plan_comparison(source, target, key, [rule], mode=mode, columns=())
    audit_result = audit(source, target, plan, carry_target=carry_target)
    return audit_result.rows.filter(~audit_result.passed(RULE)).select(
        *quote_all(plan.key),
        explode(audit_result.failed_names(RULE)).alias("rule_case"),
        *[quoted_col(TGT, name) for name in carry_target],
    )


def get_expected_and_actual(
    source: DataFrame, target: DataFrame, rule: BackfillRule
) -> tuple[Column, Column]:
    """Return the expected value derived from ``source`` and the actual value in ``target``.

    Both are non-null canonical multisets of the same type, so they can be used in comparisons,
    grouping and joins.
    """
    bound_rule = rule.on(source)
    actual = require_struct_array(target, rule.column, "target")
    dtype = common_type(bound_rule.expected_type, actual.dtype, rule.column)
    empty_array = array().cast(orderable_type(dtype))
    return canonical(bound_rule.expected(dtype), dtype), coalesce(
        canonical(*actual, dtype), empty_array
    )


def rule_inputs(
    source: DataFrame, target: DataFrame, key: Key, rule: BackfillRule
) -> DataFrame:
    """Return unique row pairs as ``key, src, tgt`` with only the columns that the rule reads.

    This is the input to :func:`classify_cases` and the three ``check_`` operators, which evaluate
    a rule step by step. If the source lacks the rule's column, it is added as null.
    """
    target_col = require_struct_array(target, rule.column, "target")
    if rule.on(source).kept is None:
        source = source.withColumn(rule.column, lit(None).cast(target_col.dtype))
    key = key_names(key)
    return unique_pairs(
        source.select(*quote_all([*key, rule.derive_from, rule.column])),
        target.select(*quote_all([*key, rule.column])),
        key,
    )


def classify_cases(
    pairs: DataFrame, rule: BackfillRule, mode: Mode | str = Mode.STRICT
) -> DataFrame:
    """Add a ``rule_case`` column: keep, derive, empty or, in lenient mode, unchecked."""
    return pairs.withColumn("rule_case", rule.on(pairs, within=SRC).case(mode))


def check_kept(
    pairs: DataFrame, rule: BackfillRule, mode: Mode | str = Mode.STRICT
) -> DataFrame:
    """Add ``keep_ok``, which is false where the source's existing elements were not preserved."""
    return pairs.withColumn("keep_ok", _rule_case_passes(pairs, rule, KEEP, Mode(mode)))


def check_derived(
    pairs: DataFrame, rule: BackfillRule, mode: Mode | str = Mode.STRICT
) -> DataFrame:
    """Add ``derive_ok``, which is false where the target differs from the derived elements."""
    return pairs.withColumn(
        "derive_ok", _rule_case_passes(pairs, rule, DERIVE, Mode(mode))
    )


def check_empty(
    pairs: DataFrame, rule: BackfillRule, mode: Mode | str = Mode.STRICT
) -> DataFrame:
    """Add ``empty_ok``, which is false where the target has elements but should be empty."""
    return pairs.withColumn(
        "empty_ok", _rule_case_passes(pairs, rule, EMPTY, Mode(mode))
    )


def _rule_case_passes(
    pairs: DataFrame, rule: BackfillRule, case: str, mode: Mode
) -> Column:
    checks = build_rule_checks(rule.on(pairs, within=SRC), pairs, mode, within=TGT)
    check = next(check for check in checks if check.name == case)
    return coalesce(check.source == check.target, lit(True))
