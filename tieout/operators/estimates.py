"""Low-cost estimates for deciding whether a full reconciliation is worth running."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    pmod,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tieout.functions.logic import key_is_complete
from tieout.functions.names import Key, key_names, quote, quote_all
from tieout.operators.audit import ANY_COLUMN, audit
from tieout.operators.differences import COLUMN_NAME
from tieout.operators.pairing import SRC, TGT, union_sides
from tieout.plans.checks import CONTENT
from tieout.plans.comparison import plan_comparison, cast_key_columns

# Standard errors: 0.3% for keys, 0.8% for column values, and 0.1% in rank for quantiles.
_KEY_SKETCH_BITS = 17
_VALUE_SKETCH_BITS = 14
_QUANTILE_SKETCH_SIZE = 2048
_MERGE_TASKS = 256
_SAMPLE_BUCKETS = 1_000_000


def estimate_key_overlap(source: DataFrame, target: DataFrame, key: Key) -> DataFrame:
    """Return one row of estimated ``source_keys, target_keys, all_keys, shared_keys`` counts.

    Keys containing nulls are ignored. Only HyperLogLog sketches are shuffled.
    """
    key_cols = quote_all(key_names(key))
    keys = union_sides(source.select(*key_cols), target.select(*key_cols), key).filter(
        key_is_complete(key)
    )
    aggregations = {
        side: (
            hll_sketch_agg(
                when(isnotnull(side), xxhash64(*key_cols)), _KEY_SKETCH_BITS
            ),
            hll_union_agg,
        )
        for side in (SRC, TGT)
    }
    n_source = hll_sketch_estimate(SRC)
    n_target = hll_sketch_estimate(TGT)
    n_union = hll_sketch_estimate(hll_union(SRC, TGT))
    n_shared = greatest(
        lit(0), least(n_source, n_target, n_source + n_target - n_union)
    )
    return _aggregate_in_two_stages(keys, [], aggregations).select(
        n_source.alias("source_keys"),
        n_target.alias("target_keys"),
        n_union.alias("all_keys"),
        n_shared.alias("shared_keys"),
    )


def estimate_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name, n_filled, approx_distinct`` for each scalar column in one scan."""
    aggregations, column_stats = {}, []
    for i, name in enumerate(columns):
        value_hash = when(isnotnull(quote(name)), xxhash64(quote(name)))
        aggregations[f"filled_{i}"] = (count(quote(name)), F.sum)
        aggregations[f"sketch_{i}"] = (
            hll_sketch_agg(value_hash, _VALUE_SKETCH_BITS),
            hll_union_agg,
        )
        column_stats.append(
            struct(
                lit(name).alias(COLUMN_NAME),
                coalesce(f"filled_{i}", lit(0)).alias("n_filled"),
                hll_sketch_estimate(f"sketch_{i}").alias("approx_distinct"),
            )
        )
    return _aggregate_in_two_stages(df, [], aggregations).select(
        inline(array(*column_stats))
    )


def estimate_percentiles(
    df: DataFrame, group_by: Key, column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate per-group percentiles over the non-null values of an integer column.

    Returns the ``group_by`` columns plus ``percentile, n_values, value``. Each value occurs in
    the input and keeps its full 64-bit precision.
    """
    group_by = key_names(group_by)
    aggregations = {
        "n_values": (count("*"), F.sum),
        "sketch": (
            kll_sketch_agg_bigint(quote(column), _QUANTILE_SKETCH_SIZE),
            kll_merge_agg_bigint,
        ),
    }
    sketches = _aggregate_in_two_stages(
        df.filter(isnotnull(quote(column))), group_by, aggregations
    )
    quantiles = kll_sketch_get_quantile_bigint(
        "sketch", lit([p / 100 for p in percentiles])
    )
    percentile_cols = inline(arrays_zip(lit(list(percentiles)), quantiles)).alias(
        "percentile", "value"
    )
    return sketches.select(*quote_all(group_by), "n_values", percentile_cols).select(
        *quote_all(group_by), "percentile", "n_values", "value"
    )


def sample_mismatch_rates(
    source: DataFrame, target: DataFrame, key: Key, fraction: float
) -> DataFrame:
    """Return ``column_name, n_sampled, n_different, mismatch_rate`` for a sample of unique pairs.

    Sampling is deterministic and based only on the key hash, so both sides select the same keys
    before the shuffle.
    """
    if not 0 < fraction <= 1:
        raise ValueError(
            f"the fraction must lie above 0 and at most at 1, not at {fraction}"
        )
    plan = plan_comparison(source, target, key)

    def sample_by_key(df: DataFrame) -> DataFrame:
        bucket = pmod(
            xxhash64(*cast_key_columns(df, plan.key_schema)), lit(_SAMPLE_BUCKETS)
        )
        return df.filter(bucket < round(fraction * _SAMPLE_BUCKETS))

    return (
        audit(sample_by_key(source), sample_by_key(target), plan)
        .summary()
        .filter((col("stage") == CONTENT) & (col("check_name") != ANY_COLUMN))
        .select(
            col("check_name").alias(COLUMN_NAME),
            col("n_checked").alias("n_sampled"),
            col("n_failed").alias("n_different"),
            try_divide("n_failed", "n_checked").alias("mismatch_rate"),
        )
    )


def _aggregate_in_two_stages(
    df: DataFrame,
    group_by: Sequence[str],
    aggregations: Mapping[str, tuple[Column, Callable[[str], Column]]],
) -> DataFrame:
    """Compute partial aggregates per bucket of input partitions, then merge the buckets.

    Sketches are large, and a scan may have a million partitions: too many to merge in one task.
    """
    bucket = (spark_partition_id() % _MERGE_TASKS).alias("_bundle")
    return (
        df.groupBy(*quote_all(group_by), bucket)
        .agg(*[partial.alias(name) for name, (partial, _) in aggregations.items()])
        .groupBy(*quote_all(group_by))
        .agg(*[merge(name).alias(name) for name, (_, merge) in aggregations.items()])
    )
