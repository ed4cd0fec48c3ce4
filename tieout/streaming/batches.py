"""Validate each row of a target batch independently against the full source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, first, isnull, struct, when
from pyspark.sql.types import DateType, IntegralType, StringType

from tieout.functions.logic import all_of, key_is_complete
from tieout.functions.names import quoted_col, quote_all
from tieout.modes import Mode
from tieout.operators.audit import values_match
from tieout.operators.pairing import SOURCE_ROWS, SRC, TGT, pack_sides
from tieout.operators.skew import find_hot_keys_if_large, salted_join, prefilter_by_keys
from tieout.plans.checks import CONTENT, RULE
from tieout.plans.comparison import Comparison

FAILED_STAGE = "failed_stage"


def check_batch(
    source: DataFrame,
    batch: DataFrame,
    plan: Comparison,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Return ``key, passthrough_cols..., source_rows, failed_stage`` for each row of ``batch``.

    ``source_rows`` is null if the key contains a null or is missing from the source. Otherwise
    ``failed_stage`` is ``content``, ``rule`` or null, evaluated against an arbitrary source row
    with that key.

    Only the batch's key range is read from the source. The source is shuffled only if the batch
    is too large for a broadcast prefilter and the source is not bucketed by the key.
    """
    if plan.mode is not Mode.STRICT:
        raise ValueError("arriving rows can only be checked in strict mode")
    key_cols = quote_all(plan.key)
    n_rows, range_filter = get_count_and_range_filter(batch, plan.key)
    candidates_df = source.filter(key_is_complete(plan.key) & range_filter)
    prefiltered_df = prefilter_by_keys(candidates_df, batch, plan.key, n_rows)
    packed_source, packed_target = pack_sides(
        plan.source_values(prefiltered_df),
        plan.target_values(batch, passthrough_cols),
        plan.key,
    )
    source_by_key = packed_source.groupBy(*key_cols).agg(
        count("*").alias(SOURCE_ROWS), first(SRC).alias(SRC)
    )

    failed_stage = when(isnull(SOURCE_ROWS), None)
    for stage in (CONTENT, RULE):
        stage_passed = all_of(
            values_match(plan, check) for check in plan.checks if check.stage == stage
        )
        failed_stage = failed_stage.when(~stage_passed, stage)
    return salted_join(
        packed_target,
        source_by_key,
        plan.key,
        hot=find_hot_keys_if_large(packed_target, plan.key, n_rows),
    ).select(
        *key_cols,
        *[quoted_col(TGT, name) for name in passthrough_cols],
        SOURCE_ROWS,
        failed_stage.alias(FAILED_STAGE),
    )


def get_count_and_range_filter(
    batch: DataFrame, columns: Sequence[str]
) -> tuple[int, Column]:
    """Return the batch's row count and a min/max filter on ``columns`` for file skipping."""
    range_cols = [
        quoted_col(field.name)
        for field in batch.select(*quote_all(columns)).schema
        if isinstance(field.dataType, (IntegralType, StringType, DateType))
    ]
    min_max_exprs = [struct(F.min(col), F.max(col)) for col in range_cols]
    n_rows, *ranges = batch.agg(count("*"), *min_max_exprs).first()
    return n_rows, all_of(
        col.between(*bounds) for col, bounds in zip(range_cols, ranges)
    )
