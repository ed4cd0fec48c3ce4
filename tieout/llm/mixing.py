"""Weighted source mixing by entropy balancing, using only built-in Spark functions.

Before balancing, each of a document's ``max_copies`` possible copies is sampled with probability
0.5. The sampling rates that meet every source's token target with minimum KL divergence from this
prior tilt the odds exponentially, to ``exp(tilt * size)``, with one Lagrange multiplier ``tilt``
per source. This is Hainmueller's "Entropy Balancing for Causal Effects" (2012) with bounded
weights. The multipliers minimise the convex dual

    sum over documents of max_copies * log(1 + exp(tilt * size))  -  tilt * target

whose gradient and Hessian are computed as Spark aggregations. Nothing is collected to the driver,
and only the table with one row per source is sorted globally.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    desc,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    row_number,
    try_divide,
    when,
)

from tieout.llm.documents import pack_rows, unpack_rows, word_count
from tieout.llm.sharding import hash_to_uniform
from tieout.operators.skew import find_hot_keys, salted_join
from tieout.sources.workspace import IterationStore, ScratchSpace

WeightFunction = Callable[[Column], Column]
"""Maps a source column to its weight. Evaluated on a DataFrame with one row per source."""

_TOLERANCE = 1e-6
_MAX_ITERATIONS = 100
_COARSE_BLOCKS, _FINE_BLOCKS = 2**8, 2**16


def weights_by_name(
    weights: Mapping[str, float], default: float = 0.0
) -> WeightFunction:
    """Look up weights by source name. Unlisted and null sources get ``default``."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit(list(map(float, weights.values())))
    )
    return lambda source: coalesce(weight_map[source], lit(default))


def round_robin_weights(weight_cycle: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources in code point order, nulls last."""

    def get_weight(source: Column) -> Column:
        rank = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return lit(list(map(float, weight_cycle)))[rank % len(weight_cycle)]

    return get_weight


def plan_mix(
    docs: DataFrame,
    weights: WeightFunction,
    budget: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` to ``docs``.

    Each source's sampled size is within half a document of its target. Rows with the same
    ``doc_id``, ``source`` and size count as one document for this bound and get the same number of
    copies. Null is treated as a separate source. Documents of size 0, such as null texts, get no
    copies. The result is deterministic.

    Args:
        weights: Relative weights for splitting the budget across sources. Null and negative
            weights are treated as 0.
        budget: Total output size as a multiple of the size of ``docs``.
        max_copies: Maximum number of copies per document. If a source cannot fill its allocation
            within this limit, the shortfall is redistributed to the other sources by weight.
        size: Token count of each document. Defaults to the word count.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError("the budget may not be negative, and one copy must be allowed")
    scratch = ScratchSpace(docs.sparkSession, "mix")
    packed_df = pack_rows(
        docs,
        # Wrap the source in an array to make the join key null-safe.
        group=array(col("source").cast("string")),
        size=greatest((word_count() if size is None else size).cast("long"), lit(0)),
    ).withColumn("draw", hash_to_uniform(lit(seed), col("row.doc_id"), col("size")))

    sizes = scratch.table("sizes", packed_df.drop("row"))
    histogram = scratch.table(
        "histogram", sizes.groupBy("group", "size").count().hint("rebalance")
    )
    tilts = _solve_tilts(
        histogram, _allocate_budget(histogram, weights, budget, max_copies), max_copies
    )
    hot_keys = find_hot_keys(sizes, "group")
    cutoffs = _compute_priority_cutoffs(
        _with_sampling_rates(
            salted_join(sizes, tilts, "group", "inner", hot_keys), max_copies
        )
    )
    sources = scratch.table("sources", tilts.join(cutoffs, "group", "left"))
    scratch.discard("sizes", "histogram")

    rates_df = _with_sampling_rates(
        salted_join(packed_df, sources, "group", "left", hot_keys), max_copies
    )
    should_round_up = coalesce(col("priority") <= col("cutoff"), lit(False))
    copies = floor("rate").cast("int") + should_round_up.cast("int")
    return unpack_rows(rates_df, "size", "source_size", "target", "rate", copies=copies)


def mix_sources(
    docs: DataFrame,
    weights: WeightFunction,
    budget: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` using the copy counts from :func:`plan_mix`, keeping the input columns."""
    size = word_count() if size is None else size
    packed_df = pack_rows(docs, doc_id=col("doc_id"), source=col("source"), size=size)
    plan_df = plan_mix(packed_df, weights, budget, max_copies, col("size"), seed)
    return unpack_rows(plan_df.select("row", explode(array_repeat(lit(0), "copies"))))


def _allocate_budget(
    histogram: DataFrame, weights: WeightFunction, budget: float, max_copies: int
) -> DataFrame:
    """Split the budget by weight, capped at source capacity. Return ``group, source_size, target``.

    This is water-filling: sources saturate in order of capacity per unit of weight. Each source's
    candidate level is the remaining budget divided by the remaining weight, assuming all earlier
    sources are saturated. The highest candidate is the actual level.
    """
    weight = col("weight")
    capacity = max_copies * col("source_size")
    sources = (
        histogram.groupBy("group")
        .agg(F.sum(col("size") * col("count")).alias("source_size"))
        .withColumn(
            "weight", greatest(weights(col("group")[0]).cast("double"), lit(0.0))
        )
    )
    asc_window = Window.orderBy(try_divide(capacity, weight).asc_nulls_last(), "group")
    full_window = asc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    desc_window = Window.orderBy(
        try_divide(capacity, weight).desc_nulls_first(), desc("group")
    )
    remaining_budget = budget * F.sum("source_size").over(full_window) - (
        F.sum(capacity).over(asc_window) - capacity
    )
    levels = sources.withColumn(
        "level", try_divide(remaining_budget, F.sum(weight).over(desc_window))
    )
    allocation = weight * coalesce(F.max("level").over(full_window), lit(0.0))
    return levels.select(
        "group", "source_size", least(allocation, capacity).alias("target")
    )


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Add to ``targets`` the ``tilt`` at which each source's expected token count meets its target.

    The dual's curvature peaks at 0 and decreases on both sides, so Newton steps from 0 never
    overshoot and need no damping. A source whose target is 0 or its capacity has an infinite tilt.
    """
    target = col("target")
    tilt = col("tilt")
    capacity = max_copies * col("source_size")
    boundary_tilt = when(target <= 0, -math.inf).when(target >= capacity, math.inf)
    iteration_store = IterationStore(histogram.sparkSession, "tilts")
    state = iteration_store.advance(
        targets.withColumns(
            {"tilt": boundary_tilt.otherwise(0.0), "solved": boundary_tilt.isNotNull()}
        )
    )

    rate = _sampling_rate(max_copies)
    tokens = col("count") * col("size")
    gradient = F.sum(tokens * rate) - target
    hessian = F.sum(tokens * rate * (1 - rate / max_copies) * col("size"))
    has_converged = F.abs(gradient) <= _TOLERANCE * greatest(target, lit(1.0))
    next_tilt = when(has_converged, tilt).otherwise(tilt - gradient / hessian)
    for _ in range(_MAX_ITERATIONS):
        if state.filter(~col("solved")).isEmpty():
            return state.drop("solved")
        state = iteration_store.advance(
            histogram.join(state, "group")
            .groupBy(*targets.columns, "tilt")
            .agg(next_tilt.alias("stepped"), has_converged.alias("solved"))
            .select(*targets.columns, col("stepped").alias("tilt"), "solved")
        )
    raise RuntimeError(f"the rates did not settle in {_MAX_ITERATIONS} Newton steps")


def _sampling_rate(max_copies: int) -> Column:
    inverse_odds = exp(-col("tilt") * col("size"))
    return when(col("size") > 0, max_copies / (1 + inverse_odds)).otherwise(0.0)


def _with_sampling_rates(df: DataFrame, max_copies: int) -> DataFrame:
    """Add the sampling ``rate`` and a ``priority`` for rounding it up (null for integer rates).

    The priority follows Pareto sampling: it is below 0.5 with probability equal to the fractional
    part of the rate.
    """
    draw, fraction = col("draw"), col("rate") % 1
    round_down_weight = draw * (1 - fraction)
    round_up_weight = (1 - draw) * fraction
    priority = when(
        fraction > 0, round_down_weight / (round_down_weight + round_up_weight)
    )
    return df.withColumn("rate", _sampling_rate(max_copies)).withColumn(
        "priority", priority
    )


def _compute_priority_cutoffs(rates_df: DataFrame) -> DataFrame:
    """Return ``group, cutoff``: the round-up priority threshold that gets closest to the target.

    Token counts are summed over coarse priority blocks, then over fine blocks within the coarse
    block where a source reaches its target. Only one fine block is sorted, never an entire source.
    """
    source_window = Window.partitionBy("group")
    size = col("size")

    def assign_blocks(n_blocks: int) -> DataFrame:
        return rates_df.withColumn("block", floor(col("priority") * n_blocks))

    def find_cutoff_block(block_totals: DataFrame) -> DataFrame:
        """Return each source's cutoff block and the token shortfall (``lacking``) at its start."""
        preceding_tokens = F.sum(size).over(source_window.orderBy("block")) - size
        return (
            block_totals.withColumn("lacking", col("lacking") - preceding_tokens)
            .filter(col("lacking") >= 0)
            .groupBy("group")
            .agg(F.max("block").alias("block"), F.min("lacking").alias("lacking"))
        )

    coarse_totals = (
        assign_blocks(_COARSE_BLOCKS)
        .groupBy("group", "target", "block")
        .agg(F.sum(floor("rate") * size).alias("certain"), F.sum(size).alias("size"))
        .withColumn("lacking", col("target") - F.sum("certain").over(source_window))
        .filter(col("block").isNotNull())
    )
    fine_totals = (
        assign_blocks(_COARSE_BLOCKS)
        .join(find_cutoff_block(coarse_totals), ["group", "block"])
        .groupBy(
            "group", "lacking", floor(col("priority") * _FINE_BLOCKS).alias("block")
        )
        .agg(F.sum(size).alias("size"))
    )
    priority_totals = (
        assign_blocks(_FINE_BLOCKS)
        .join(find_cutoff_block(fine_totals), ["group", "block"])
        .groupBy("group", "block", "lacking", "priority")
        .agg(F.sum(size).alias("size"))
    )
    midpoint = F.sum(size).over(source_window.orderBy("priority")) - size / 2
    candidate_cutoff = when(midpoint <= col("lacking"), col("priority"))
    return (
        priority_totals.withColumn(
            "cutoff", candidate_cutoff.otherwise(col("block") / _FINE_BLOCKS)
        )
        .groupBy("group")
        .agg(F.max("cutoff").alias("cutoff"))
    )
