"""Compare the shared columns of source and target rows paired by key."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, when

from tieout.functions.logic import all_of
from tieout.functions.names import Key, key_names, quoted_col, quote_all
from tieout.functions.tolerance import Tolerance, equal_within_tolerance
from tieout.modes import Mode
from tieout.operators.audit import audit
from tieout.operators.pairing import SRC, TGT, unique_pairs
from tieout.plans.checks import CONTENT
from tieout.plans.comparison import plan_comparison


def compare_rows(
    source: DataFrame,
    target: DataFrame,
    key: Key,
    exclude: Collection[str] = (),
    mode: Mode | str = Mode.STRICT,
) -> DataFrame:
    """Return ``key, <column>_match..., row_match`` for every paired key. Flags are never null."""
    plan = plan_comparison(source, target, key, exclude=exclude, mode=mode)
    audit_result = audit(source, target, plan)
    return audit_result.pairs().select(
        *quote_all(plan.key),
        *[
            audit_result.outcome(CONTENT, c.name).alias(f"{c.name}_match")
            for c in plan.checks
        ],
        audit_result.passed(CONTENT).alias("row_match"),
    )


def content_mismatches(
    source: DataFrame,
    target: DataFrame,
    key: Key,
    exclude: Collection[str] = (),
    mode: Mode | str = Mode.STRICT,
) -> DataFrame:
    """Return ``key, differing_columns`` (a sorted array) for paired keys whose content differs."""
    plan = plan_comparison(source, target, key, exclude=exclude, mode=mode)
    audit_result = audit(source, target, plan)
    return audit_result.rows.filter(~audit_result.passed(CONTENT)).select(
        *quote_all(plan.key),
        audit_result.failed_names(CONTENT).alias("differing_columns"),
    )


def content_mismatches_with_tolerance(
    source: DataFrame, target: DataFrame, key: Key, tolerances: Mapping[str, Tolerance]
) -> DataFrame:
    """Like :func:`content_mismatches`, but compare the listed columns with per-column tolerances."""
    key = key_names(key)
    required_cols = quote_all([*key, *tolerances])
    matches = {
        name: equal_within_tolerance(
            quoted_col(SRC, name), quoted_col(TGT, name), tolerances[name]
        )
        for name in sorted(tolerances)
    }
    differing_cols = array_compact(
        array(*[when(~is_match, name) for name, is_match in matches.items()])
    )
    return (
        unique_pairs(source.select(*required_cols), target.select(*required_cols), key)
        .filter(~all_of(matches.values()))
        .select(*quote_all(key), differing_cols.alias("differing_columns"))
    )
