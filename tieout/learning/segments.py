"""Subgroup discovery: find a few interpretable conditions that cover most failures."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    avg,
    bit_count,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    get,
    grouping_id,
    isnotnull,
    lit,
    ln,
    min_by,
    percentile_approx,
    size,
    struct,
    when,
)

from tieout.functions.names import quoted_col, quote_all
from tieout.sources.readers import create_literal_table
from tieout.sources.workspace import cached, checkpoint_eagerly

_NUM_SPLIT_CANDIDATES = 32
# About one in a thousand conditions reaches this log-likelihood ratio by chance.
_MIN_LOG_LIKELIHOOD_GAIN = 5.0
_SEGMENTS_SCHEMA = (
    "segment long, condition string, n_rows long, n_failed long, failure_rate double, lift double,"
    " cumulative_coverage double, leading_check string"
)


def find_failure_segments(
    df: DataFrame,
    categorical: Sequence[str],
    ordered: Sequence[str] = (),
    max_segments: int = 8,
) -> DataFrame:
    """Build a decision list of one- and two-predicate conditions with elevated failure rates.

    ``df`` must have the attribute columns and ``failed_checks``, an array that is empty for passing
    rows. Each ordered (numeric) attribute is first split at the threshold that best separates
    failures. Sequential covering then picks the condition with the most significantly elevated
    failure rate and removes its rows, until no significant condition remains.

    Each segment is evaluated on the rows not covered by earlier segments: ``lift`` is its failure
    rate divided by theirs. ``leading_check`` is the segment's most frequently failed check.
    """
    attributes = [*categorical, *ordered]
    failed = (size("failed_checks") > 0).cast("int").alias("failed")
    with cached(
        df.select(*quote_all(attributes), "failed_checks", failed)
    ) as projected_df:
        conditions = [
            *[concat(lit(f"{name} = "), quoted_col(name)) for name in categorical],
            *[_bin_by_best_split(projected_df, name) for name in ordered],
        ]
        binned_df = projected_df.withColumn("conditions", array(*conditions))
        # Rows matching the same conditions are interchangeable, so search pre-aggregated counts.
        counts_df = checkpoint_eagerly(
            binned_df.groupBy("conditions").agg(
                count("*").alias("n_rows"), F.sum("failed").alias("n_failed")
            )
        )
        remaining_rows, remaining_failed = counts_df.agg(*_sum_counts()).first()
        total_failed = remaining_failed
        selected = []
        metrics = []
        while remaining_failed and len(selected) < max_segments:
            best = _find_best_condition(
                counts_df, len(attributes), remaining_rows, remaining_failed
            )
            if best is None:
                break
            predicates, n_rows, n_failed = best
            failure_rate = n_failed / n_rows
            lift = failure_rate * remaining_rows / remaining_failed
            remaining_rows, remaining_failed = (
                remaining_rows - n_rows,
                remaining_failed - n_failed,
            )
            selected.append(predicates)
            metrics.append(
                (
                    n_rows,
                    n_failed,
                    failure_rate,
                    lift,
                    1 - remaining_failed / total_failed,
                )
            )
            counts_df = counts_df.filter(~_matches_conditions(predicates))
        top_checks = _get_top_failed_checks(binned_df, selected)

    segments = [
        (i + 1, " AND ".join(predicates), *metrics[i], top_checks[i])
        for i, predicates in enumerate(selected)
    ]
    return create_literal_table(df.sparkSession, segments, _SEGMENTS_SCHEMA)


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_rows", "n_failed")]


def _matches_conditions(predicates: list[str]) -> Column:
    return size(array_except(lit(predicates), "conditions")) == 0


def _bin_by_best_split(df: DataFrame, name: str) -> Column:
    """Bin a column at its best split threshold, returning labels such as ``open_year < 2008``."""
    value = quoted_col(name)
    quantiles = [i / _NUM_SPLIT_CANDIDATES for i in range(1, _NUM_SPLIT_CANDIDATES)]
    non_null_df = df.filter(isnotnull(value))
    splits, failure_rate = non_null_df.agg(
        percentile_approx(value, quantiles), avg("failed")
    ).first()
    if not splits:
        return lit(None).cast("string")
    splits, residual = sorted(set(splits)), col("failed") - failure_rate
    residual_sums = non_null_df.agg(
        *[F.sum((value < split).cast("int") * residual) for split in splits]
    )
    split = max(zip(splits, residual_sums.first()), key=lambda item: abs(item[1]))[0]
    return when(value < split, f"{name} < {split}").when(
        value >= split, f"{name} >= {split}"
    )


def _find_best_condition(
    counts_df: DataFrame, n_attributes: int, total_rows: int, total_failed: int
) -> Row | None:
    """Return ``parts, n_rows, n_failed`` for the most significant high-failure condition."""
    part_cols = [f"part_{i}" for i in range(n_attributes)]
    grouping_sets = [*combinations(part_cols, 1), *combinations(part_cols, 2)]
    n_parts = n_attributes - bit_count(grouping_id())
    n_rows = col("n_rows")
    n_failed = col("n_failed")
    gain = (
        _log_likelihood(n_failed, n_rows)
        + _log_likelihood(total_failed - n_failed, total_rows - n_rows)
        - _log_likelihood(lit(total_failed), lit(total_rows))
    )
    return (
        counts_df.withColumns(
            {name: get("conditions", i) for i, name in enumerate(part_cols)}
        )
        .groupingSets(grouping_sets, *part_cols)
        .agg(*_sum_counts(), n_parts.alias("n_parts"))
        .withColumns({"parts": array_compact(array(*part_cols)), "evidence": gain})
        .filter(size("parts") == col("n_parts"))
        .filter(
            (n_failed > n_rows * (total_failed / total_rows))
            & (col("evidence") > _MIN_LOG_LIKELIHOOD_GAIN)
        )
        .orderBy(desc("evidence"), "n_parts", "parts")
        .select("parts", "n_rows", "n_failed")
        .first()
    )


def _log_likelihood(n_failed: Column, n_rows: Column) -> Column:
    """Return the Bernoulli log-likelihood at the observed failure rate."""

    def xlogx(n: Column) -> Column:
        return when(n > 0, n * ln(n)).otherwise(0.0)

    return xlogx(n_failed) + xlogx(n_rows - n_failed) - xlogx(n_rows)


def _get_top_failed_checks(
    df: DataFrame, segments: Sequence[list[str]]
) -> dict[int, str]:
    """Map each segment index to its most frequently failed check."""
    if not segments:
        return {}
    segment = coalesce(
        *[
            when(_matches_conditions(predicates), i)
            for i, predicates in enumerate(segments)
        ]
    )
    return dict(
        df.select(segment.alias("segment"), explode("failed_checks").alias("name"))
        .groupBy("segment", "name")
        .count()
        .groupBy("segment")
        .agg(min_by("name", struct(-col("count"), "name")))
        .collect()
    )
