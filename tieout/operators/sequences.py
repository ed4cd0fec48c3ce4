"""Consecutive runs and running totals over an integer position, for groups of any size.

A window over the whole group would send all rows of a hot key to one task. Instead, the 64 bits
of the position are split into tiers. Rows are sorted only within a block of adjacent positions,
each block is aggregated to a few summary rows, and the process repeats on those in the next tier.
No window partition holds more than 2**14 positions or the summaries of more than 2**25 blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lead,
    lit,
    shiftright,
    when,
)

from tieout.functions.names import Key, key_names, quoted_col, quote, quote_all

TIER_BITS = (14, 25)


def running_total(
    rows: DataFrame,
    group: Key,
    position: str,
    value: str,
    output: str,
    tier_bits: Sequence[int] = TIER_BITS,
) -> DataFrame:
    """Add ``output``, the inclusive cumulative sum of ``value`` per group in ``position`` order.

    ``rows`` must have one row per group and position. Group, position and value must not be null.
    """
    group = key_names(group)
    total_type = rows.select(F.sum(quote(value))).schema[0].dataType
    if not tier_bits:
        return rows.withColumn(
            output, F.sum(quote(value)).over(_cumulative_window(group, position))
        )

    block, subtotal, offset = (
        f"_{name}_{len(tier_bits)}" for name in ("block", "sum", "offset")
    )
    # Make the block ID non-nullable. Otherwise the join pushes a null filter into only one branch
    # of the plan, and Spark computes the rows twice instead of reusing the shuffle.
    block_id = coalesce(
        shiftright(quoted_col(position).cast("bigint"), tier_bits[0]), lit(0)
    )
    blocks = rows.withColumn(block, block_id)
    subtotals = blocks.groupBy(*quote_all(group), block).agg(
        F.sum(quote(value)).alias(subtotal)
    )
    offsets = running_total(
        subtotals, group, block, subtotal, offset, tier_bits[1:]
    ).select(*quote_all(group), block, (col(offset) - col(subtotal)).alias(offset))
    block_cumsum = F.sum(quote(value)).over(
        _cumulative_window([*group, block], position)
    )
    return blocks.join(offsets, [*group, block]).select(
        *quote_all(rows.columns),
        (col(offset) + block_cumsum).cast(total_type).alias(output),
    )


def find_consecutive_runs(
    rows: DataFrame,
    group: Key,
    position: str,
    in_run: Column,
    measures: Mapping[str, tuple[Column, Callable[[str], Column]]],
    tier_bits: Sequence[int] = TIER_BITS,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows satisfying ``in_run`` (gaps and islands).

    ``rows`` must have one row per group and position; missing positions do not break a run.
    Each measure pairs a column expression with an aggregate function: ``F.min``, ``F.max`` or
    ``F.sum``. The result contains the group columns and the measures.
    """
    group = key_names(group)
    # A segment is a boundary row (one outside any run) plus the run that starts right after it.
    # A segment without a boundary row continues the previous segment.
    segments = rows.select(
        *quote_all(group),
        quoted_col(position).cast("bigint").alias("_start"),
        (~in_run).alias("_opens"),
        in_run.alias("_has_run"),
        lit(False).alias("_settled"),
        *[when(in_run, value).alias(name) for name, (value, _) in measures.items()],
    )
    shifts = [sum(tier_bits[: i + 1]) for i in range(len(tier_bits))]
    agg_exprs = [
        agg_func(quote(name)).alias(name) for name, (_, agg_func) in measures.items()
    ]
    for block_id in [*(shiftright("_start", shift) for shift in shifts), lit(0)]:
        segments = _merge_partial_runs(segments, group, block_id, agg_exprs)
    return segments.filter("_has_run").select(*quote_all([*group, *measures]))


def _merge_partial_runs(
    pieces: DataFrame,
    group: Sequence[str],
    block_id: Column,
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Merge each segment in ``pieces`` with the segments that continue it in the same block.

    A segment that both starts and ends within the block is complete, and gets its own block in
    later tiers. Only the first and last segments of a block can be merged in the next tier.
    """
    partition_cols = [*group, "_settled", "_block"]
    window = Window.partitionBy(*quote_all(partition_cols)).orderBy("_start")
    is_complete = col("_settled")
    return (
        pieces.withColumn(
            "_block", when(is_complete, col("_start")).otherwise(block_id)
        )
        .withColumns(
            {
                "_piece": count_if("_opens").over(
                    _cumulative_window(partition_cols, "_start")
                ),
                "_ends": lead("_opens", default=False).over(window),
            }
        )
        .filter(col("_has_run") | ~col("_ends"))
        .groupBy(*quote_all(partition_cols), "_piece")
        .agg(
            F.min("_start").alias("_start"),
            *[bool_or(flag).alias(flag) for flag in ("_opens", "_ends", "_has_run")],
            *agg_exprs,
        )
        .withColumn("_settled", is_complete | (col("_opens") & col("_ends")))
    )


def _cumulative_window(partition_cols: Sequence[str], position: str) -> WindowSpec:
    return (
        Window.partitionBy(*quote_all(partition_cols))
        .orderBy(quote(position))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
