"""Probabilistic record linkage for rows whose key changed during migration.

Scoring follows Fellegi and Sunter, "A Theory for Record Linkage" (1969): each field is weighted by
its agreement rate among matches (m-probability) relative to non-matches (u-probability). Both
rates are estimated from the records whose key did not change.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    grouping_id,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from tieout.functions.logic import all_of
from tieout.functions.names import quoted_col, quote, quote_all
from tieout.operators.pairing import (
    SOURCE_ROWS,
    SRC,
    TARGET_ROWS,
    TGT,
    align,
    is_unique_pair,
)
from tieout.sources.workspace import cached, checkpoint_eagerly

MAX_FIELDS = 8
_MIN_AGREEING_FIELDS = 2
_MIN_SCORE = 0.5


def link_unmatched_records(
    source: DataFrame,
    target: DataFrame,
    key: str,
    fields: Mapping[str, Column],
    deterministic_fields: Collection[str] = (),
) -> DataFrame:
    """Return ``source_key, target_key, score`` for each source key missing from the target.

    Only keys that are unique in their own table are considered. Two unmatched rows are linked if
    they agree on at least two ``fields``, no other unmatched row shares those values, each is the
    other's best candidate, and the match probability is at least 0.5. A unique match on all
    ``deterministic_fields`` takes priority regardless of score. Unlinked rows have a null
    ``target_key`` and ``score``.
    """
    if not _MIN_AGREEING_FIELDS <= len(fields) <= MAX_FIELDS:
        raise ValueError(f"give between {_MIN_AGREEING_FIELDS} and {MAX_FIELDS} fields")
    names = list(fields)
    field_cols = [value.alias(name) for name, value in fields.items()]
    keyed_dfs = [df.filter(isnotnull(quote(key))) for df in (source, target)]
    with cached(
        align(*[df.select(quote(key), *field_cols) for df in keyed_dfs], key)
    ) as aligned:
        weights = _estimate_match_weights(aligned.filter(is_unique_pair(key)), names)
        unmatched = checkpoint_eagerly(
            aligned.filter(col(SOURCE_ROWS) + col(TARGET_ROWS) == 1).select(
                when(isnotnull(SRC), quoted_col(key)).alias("source_key"),
                when(isnotnull(TGT), quoted_col(key)).alias("target_key"),
                *[
                    coalesce(quoted_col(SRC, name), quoted_col(TGT, name)).alias(name)
                    for name in names
                ],
            )
        )

    # Start from a uniform prior over the unmatched target rows.
    log_odds = lit(-math.log(unmatched.filter(isnotnull("target_key")).count() + 1))
    for name, (agree_weight, disagree_weight) in weights.items():
        log_odds += when(quoted_col("agrees", name), agree_weight).otherwise(
            disagree_weight
        )
    candidates = (
        _find_candidate_pairs(unmatched, names, deterministic_fields)
        .withColumn("log_odds", log_odds)
        .withColumn("score", F.round(1 / (1 + exp(-col("log_odds"))), 6))
        .filter(col("settled") | (col("score") >= _MIN_SCORE))
    )

    def is_best_match(partition_key: str, candidate_key: str) -> Column:
        # Window partitions are bounded: a row has at most one candidate per subset of the fields.
        window = Window.partitionBy(partition_key).orderBy(
            desc("settled"), desc("log_odds"), candidate_key
        )
        return row_number().over(window) == 1

    links = (
        candidates.withColumn(
            "mutual",
            is_best_match("source_key", "target_key")
            & is_best_match("target_key", "source_key"),
        )
        .filter("mutual")
        .select("source_key", "target_key", "score")
    )
    return unmatched.select("source_key").dropna().join(links, "source_key", "left")


def _estimate_match_weights(
    pairs: DataFrame, names: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Estimate each field's agreement and disagreement weights as log-likelihood ratios."""
    comparisons = [
        struct(
            lit(name).alias("field"),
            when(
                isnotnull(quoted_col(SRC, name)), xxhash64(quoted_col(SRC, name))
            ).alias("value"),
            (quoted_col(SRC, name) == quoted_col(TGT, name)).alias("agrees"),
        )
        for name in names
    ]
    n = col("n").cast("double")
    totals = (
        pairs.select(inline(array(*comparisons)))
        .groupBy("field", "value")
        .agg(count("*").alias("n"), count_if("agrees").alias("n_agreeing"))
        .groupBy("field")
        .agg(
            F.sum("n"),
            F.sum("n_agreeing"),
            F.sum(when(isnotnull("value"), n * (n - 1)).otherwise(0)),
        )
    )
    counts_by_field = {field: counts for field, *counts in totals.collect()}
    weights = {}
    for name in names:
        n_pairs, n_agreeing, n_chance_agreements = counts_by_field.get(name, (0, 0, 0))
        m_prob = (n_agreeing + 1) / (n_pairs + 2)
        u_prob = (n_chance_agreements + 1) / (n_pairs * (n_pairs - 1) + 2)
        weights[name] = (
            math.log(m_prob / u_prob),
            math.log((1 - m_prob) / (1 - u_prob)),
        )
    return weights


def _find_candidate_pairs(
    unmatched: DataFrame, names: Sequence[str], deterministic_fields: Collection[str]
) -> DataFrame:
    """Find source and target rows that match uniquely on some subset of the fields.

    Rows are counted per value combination rather than joined pairwise, so skewed values add no
    extra cost. A pair that is unique on one subset is also unique on the full set of fields it
    agrees on, so the largest such subset gives its complete agreement pattern.
    """
    non_null_flags = [isnotnull(quote(name)) for name in names]
    n_non_null = sum(flag.cast("int") for flag in non_null_flags)
    is_deterministic_match = all_of(
        flag if n in deterministic_fields else ~flag
        for n, flag in zip(names, non_null_flags)
    )
    return (
        unmatched.cube(*quote_all(names))
        .agg(
            (len(names) - bit_count(grouping_id())).alias("n_grouped"),
            ((count("source_key") == 1) & (count("target_key") == 1)).alias("alone"),
            F.min("source_key").alias("source_key"),
            F.min("target_key").alias("target_key"),
        )
        .filter((n_non_null == col("n_grouped")) & (n_non_null >= _MIN_AGREEING_FIELDS))
        .filter("alone")
        .groupBy("source_key", "target_key")
        .agg(
            struct(
                *[bool_or(flag).alias(n) for n, flag in zip(names, non_null_flags)]
            ).alias("agrees"),
            bool_or(is_deterministic_match).alias("settled"),
        )
    )
