"""Infer reconciliation keys and field mappings from the data."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_size,
    col,
    count,
    count_if,
    desc,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    xxhash64,
)

from tieout.functions.names import quoted_col, quote, quote_all
from tieout.functions.types import same_type
from tieout.operators.pairing import SRC, TGT
from tieout.plans.rule import require_struct_array
from tieout.sources.workspace import cached

MAX_KEY_CANDIDATES = 16
_SETS_PER_PASS = 32


def find_minimal_keys(
    df: DataFrame, candidates: Sequence[str]
) -> list[tuple[str, ...]]:
    """Return every minimal subset of the ``candidates`` columns that uniquely identifies a row.

    Fully identical rows are deduplicated first, and nulls compare equal. Each pass groups the
    whole table by the minimal remaining column sets. Rows that collide on one set usually match
    on other columns too, which prunes those supersets at once, so only a fraction of the sets
    is ever tested.
    """
    if not 0 < len(candidates) <= MAX_KEY_CANDIDATES:
        raise ValueError(f"give between 1 and {MAX_KEY_CANDIDATES} candidate columns")
    remaining = [
        frozenset(columns)
        for size in range(1, len(candidates) + 1)
        for columns in combinations(candidates, size)
    ]
    keys: list[frozenset[str]] = []
    with cached(df.distinct().select(*quote_all(candidates))) as candidate_df:
        while remaining:
            remaining_set = set(remaining)
            minimal_sets = [
                s
                for s in remaining
                if not any(s - {name} in remaining_set for name in s)
            ]
            batch = minimal_sets[:_SETS_PER_PASS]
            agree_sets = _find_agree_sets(candidate_df, batch)
            keys += [
                s for s in batch if not any(s <= agree_set for agree_set in agree_sets)
            ]
            remaining = [
                s
                for s in remaining
                if not any(s <= agree_set for agree_set in agree_sets)
                and not any(key <= s for key in keys)
            ]
    return sorted(tuple(sorted(key)) for key in keys)


def _find_agree_sets(
    df: DataFrame, column_sets: Sequence[frozenset[str]]
) -> list[frozenset[str]]:
    """Group by each column set and return the columns that are constant in each duplicate group.

    At most one result is collected per column subset, regardless of table size. Grouping uses the
    actual values. Equality of the other columns is checked with 64-bit hashes, which keeps the
    aggregation buffer fixed-width.
    """
    names = df.columns
    hashes = {
        f"_hash_{i}": xxhash64(isnull(quote(name)), quote(name))
        for i, name in enumerate(names)
    }
    group_cols = sorted(frozenset().union(*column_sets))
    constant_flags = array(*[F.min(column) == F.max(column) for column in hashes])
    flag_rows = (
        df.withColumns(hashes)
        .groupingSets(
            [quote_all(sorted(columns)) for columns in column_sets],
            *quote_all(group_cols),
        )
        .agg(count("*").alias("_n_rows"), constant_flags.alias("_agreement"))
        .filter(col("_n_rows") > 1)
        .select("_agreement")
        .distinct()
        .collect()
    )
    return [
        frozenset(n for n, is_constant in zip(names, flags) if is_constant)
        for (flags,) in flag_rows
    ]


def score_field_mappings(
    pairs: DataFrame,
    origin_column: str,
    derived_column: str,
    derived_fields: Sequence[str],
) -> DataFrame:
    """Score candidate mappings from source array fields to target array fields of the same type.

    ``pairs`` holds the two arrays in ``src`` and ``tgt``. The result has ``derived_field,
    origin_field, n_pairs, n_agree, chosen``. ``n_pairs`` counts the pairs with a non-null value in
    the derived field, and ``n_agree`` counts those whose values all appear in the origin field. The
    origin field with the highest nonzero ``n_agree`` is ``chosen``; ties are broken by name.
    """
    origin = require_struct_array(pairs, origin_column, "source", within=SRC)
    derived = require_struct_array(pairs, derived_column, "target", within=TGT)
    derived_cols = [
        array_compact(derived.value[name]).alias(name) for name in derived_fields
    ]
    origin_cols = [
        origin.value[name].alias(name) for name in origin.dtype.elementType.names
    ]
    field_values = pairs.filter(array_size(derived.value) > 0).select(
        struct(*derived_cols).alias("held"), struct(*origin_cols).alias("offered")
    )
    scores = []
    for name in derived_fields:
        has_values = array_size(quoted_col("held", name)) > 0
        for field in origin.dtype.elementType:
            if same_type(field.dataType, derived.dtype.elementType[name].dataType):
                unmatched = array_except(
                    quoted_col("held", name), quoted_col("offered", field.name)
                )
                scores.append(
                    struct(
                        lit(name).alias("derived_field"),
                        lit(field.name).alias("origin_field"),
                        count_if(has_values).alias("n_pairs"),
                        count_if(has_values & (array_size(unmatched) == 0)).alias(
                            "n_agree"
                        ),
                    )
                )
    # The window only ranks the aggregated scores (one row per field pair), not the input rows.
    rank_window = Window.partitionBy("derived_field").orderBy(
        desc("n_agree"), "origin_field"
    )
    return (
        field_values.agg(array(*scores).alias("scores"))
        .select(inline("scores"))
        .withColumn(
            "chosen", (row_number().over(rank_window) == 1) & (col("n_agree") > 0)
        )
    )
