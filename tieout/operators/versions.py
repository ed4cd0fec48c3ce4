"""Deduplicate and compare tables and change feeds with multiple versions of each row."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType, NumericType, TimestampType

from tieout.functions.logic import key_is_complete
from tieout.functions.names import Key, key_names, quoted_col, quote_all
from tieout.operators.pairing import (
    SOURCE_ROWS,
    SRC,
    TARGET_ROWS,
    TGT,
    count_keys,
    union_sides,
)
from tieout.operators.skew import salted_join
from tieout.plans.comparison import plan_comparison


def get_latest_rows(rows: DataFrame, key: Key, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key according to ``order_by``. Tied rows must be exact duplicates.

    Uses an aggregation instead of a window, so a hot key is reduced to one row per task before
    the shuffle.
    """
    key = key_names(key)
    value_cols = [name for name in rows.columns if name not in key]
    latest = max_by(struct(*quote_all(value_cols)), struct(*quote_all(order_by)))
    return (
        rows.groupBy(*quote_all(key))
        .agg(latest.alias("_latest"))
        .select(*quote_all(key), "_latest.*")
    )


def get_latest_rows_as_of(
    history: DataFrame,
    cutoffs: DataFrame,
    key: Key,
    order_by: Sequence[str],
    cutoff: str,
) -> DataFrame:
    """Return the latest ``history`` row for each key at or before that key's cutoff.

    ``cutoffs`` must have one row per key. The first column of ``order_by`` is the time column,
    and the rest are tiebreakers.
    """
    joined = salted_join(
        history, cutoffs.select(*quote_all([*key_names(key), cutoff])), key, "inner"
    )
    return get_latest_rows(
        joined.filter(quoted_col(order_by[0]) <= quoted_col(cutoff)).drop(cutoff),
        key,
        order_by,
    )


def compare_latest_versions(
    source: DataFrame,
    target: DataFrame,
    key: Key,
    source_version: str,
    target_version: str,
    exclude: Collection[str] = (),
) -> DataFrame:
    """Return ``key, source_superseded, target_superseded, current_match`` for keys on both sides.

    A side's current rows are those with the key's highest version. Versions are numeric or
    temporal, and nulls sort first. ``current_match`` is true if all current rows on both sides are
    strictly equal in the shared columns. The two ``_superseded`` columns count the older rows.
    """
    plan = plan_comparison(source, target, key, exclude=exclude)
    key = quote_all(plan.key)

    def select_versions(
        table: DataFrame, version: str, values: list[Column]
    ) -> DataFrame:
        content = struct(*[value.alias(f"_{i}") for i, value in enumerate(values)])
        rank = _version_to_number(
            quoted_col(version), table.select(quoted_col(version)).schema[0].dataType
        )
        return table.filter(key_is_complete(plan.key)).select(
            *key, rank.alias("_rank"), content.alias("_content")
        )

    sides = [
        select_versions(
            source, source_version, [check.source for check in plan.checks]
        ),
        select_versions(
            target, target_version, [check.target for check in plan.checks]
        ),
    ]

    # Compare only the min and max content of the current rows: if those are equal, all are equal.
    max_content, min_content = {}, {}
    for side in (SRC, TGT):
        rank, content = col(f"{side}._rank"), col(f"{side}._content")
        latest_first = struct(isnull(rank), -rank, content.alias("_content"))
        max_content[side] = F.max(side)["_content"]
        min_content[side] = F.min(when(isnotnull(side), latest_first))["_content"]
    all_equal = (min_content[SRC] == max_content[TGT]) & (
        max_content[SRC] == min_content[TGT]
    )
    matches = (
        union_sides(*sides, plan.key)
        .groupBy(*key)
        .agg(all_equal.alias("current_match"))
    )

    def count_superseded(count_col: str) -> Column:
        latest = F.max(when(col(count_col) > 0, struct("_rank", count_col)))
        return F.sum(count_col) - latest[count_col]

    return (
        count_keys(*sides, [*plan.key, "_rank"])
        .groupBy(*key)
        .agg(
            count_superseded(SOURCE_ROWS).alias("source_superseded"),
            count_superseded(TARGET_ROWS).alias("target_superseded"),
        )
        .join(matches.filter(isnotnull("current_match")), plan.key)
    )


def _version_to_number(version: Column, dtype: DataType) -> Column:
    if isinstance(dtype, NumericType):
        return version
    if isinstance(dtype, TimestampType):
        return unix_micros(version)
    since_epoch = version.cast("timestamp_ntz") - lit("1970-01-01").cast(
        "timestamp_ntz"
    )
    return (since_epoch.cast("decimal(18,6)") * 1_000_000).cast("bigint")
