"""Match source and target rows by key.

The two sides are unioned and grouped rather than joined. Both approaches need one shuffle, but
partial aggregation reduces even a billion-row key to one shuffled row per task and avoids join
fan-out. It also produces the row counts that the key checks need.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, struct

from tieout.errors import SchemaError
from tieout.functions.logic import key_is_complete
from tieout.functions.names import Key, key_names, to_name_list, quote, quote_all
from tieout.functions.types import find_field, is_case_sensitive
from tieout.modes import Mode
from tieout.operators.skew import (
    find_hot_keys,
    prefilter_by_keys,
    partition_by_key,
    salt_join_inputs,
)
from tieout.plans.comparison import (
    get_column_overlap,
    key_schema,
    require_comparable_keys,
    cast_key_columns,
)
from tieout.sources.workspace import cached

SRC = "src"
TGT = "tgt"
SOURCE_ROWS = "source_rows"
TARGET_ROWS = "target_rows"
SRC_MAX = "src_max"
TGT_MAX = "tgt_max"

_RESERVED_COLUMNS = {SRC, TGT, SOURCE_ROWS, TARGET_ROWS, SRC_MAX, TGT_MAX}
# Duplicates on both sides multiply, so the hot key threshold is much lower than in a lookup join.
_PAIRED_ROW_WEIGHT = 25


def shared_columns(
    source: DataFrame, target: DataFrame, key: Key, exclude: Collection[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Select the key and the shared columns from both tables, in source column order."""
    key = key_schema(source, target, key).names
    overlap = get_column_overlap(
        source.schema,
        target.schema,
        [*key, *to_name_list(exclude)],
        is_case_sensitive(source),
    )
    return (
        source.select(
            *quote_all(
                [*key, *(source_field.name for source_field, _ in overlap.shared)]
            )
        ),
        target.select(
            *quote_all(
                [*key, *(target_field.name for _, target_field in overlap.shared)]
            )
        ),
    )


def pack_sides(
    source: DataFrame, target: DataFrame, key: Key
) -> tuple[DataFrame, DataFrame]:
    """Cast each table's key columns to common types and pack its other columns into a struct."""
    schema = key_schema(source, target, key)
    conflicts = sorted(
        _RESERVED_COLUMNS.intersection(name.lower() for name in schema.names)
    )
    if conflicts:
        raise SchemaError(
            f"rename the key column {conflicts[0]}: paired rows use that name"
        )

    def pack_side(df: DataFrame, side: str) -> DataFrame:
        key_fields = [find_field(df.schema, name) for name in schema.names]
        value_columns = [field.name for field in df.schema if field not in key_fields]
        return df.select(
            *cast_key_columns(df, schema), struct(*quote_all(value_columns)).alias(side)
        )

    return pack_side(source, SRC), pack_side(target, TGT)


def union_sides(source: DataFrame, target: DataFrame, key: Key) -> DataFrame:
    """Union both tables as ``key, src, tgt``, leaving the other side's struct null in each row."""
    source_df, target_df = pack_sides(source, target, key)
    return source_df.unionByName(target_df, allowMissingColumns=True)


def count_keys(source: DataFrame, target: DataFrame, key: Key) -> DataFrame:
    """Return ``key, source_rows, target_rows`` per key, including null. Reads only key columns."""
    key_columns = quote_all(key_names(key))
    unioned = union_sides(source.select(*key_columns), target.select(*key_columns), key)
    return unioned.groupBy(*key_columns).agg(*_row_counts())


def align(
    source: DataFrame, target: DataFrame, key: Key, *aggregates: Column
) -> DataFrame:
    """Return ``key, source_rows, target_rows, src, tgt`` per key, including null keys.

    ``src`` and ``tgt`` hold that side's row: null if missing, an arbitrary one if duplicated.
    Additional ``aggregates`` are computed over the unioned rows. All columns are shuffled, so
    select the required ones first.
    """
    first_row_exprs = [first(side, ignorenulls=True).alias(side) for side in (SRC, TGT)]
    unioned = union_sides(source, target, key)
    return unioned.groupBy(*quote_all(key_names(key))).agg(
        *_row_counts(), *first_row_exprs, *aggregates
    )


def align_ranges(source: DataFrame, target: DataFrame, key: Key) -> DataFrame:
    """Like :func:`align`, but return each column's min and max per key, ignoring nulls.

    ``src`` and ``tgt`` hold the minimums, ``src_max`` and ``tgt_max`` the maximums. Every source
    row equals every target row exactly when all four bounds are equal, so duplicate keys can be
    compared without a many-to-many join.
    """
    unioned = union_sides(source, target, key)
    bounds = []
    for side, side_max in ((SRC, SRC_MAX), (TGT, TGT_MAX)):
        names = unioned.schema[side].dataType.names
        for agg_func, output_name in ((F.min, side), (F.max, side_max)):
            fields = [agg_func(f"{side}.{quote(name)}").alias(name) for name in names]
            bounds.append(struct(*fields).alias(output_name))
    return unioned.groupBy(*quote_all(key_names(key))).agg(*_row_counts(), *bounds)


def is_unique_pair(key: Key) -> Column:
    """Check that a counted or aligned key has no nulls and exactly one row on each side."""
    return key_is_complete(key) & (col(SOURCE_ROWS) == 1) & (col(TARGET_ROWS) == 1)


def unique_pairs(
    source: DataFrame, target: DataFrame, key: Key, mode: Mode | str = Mode.STRICT
) -> DataFrame:
    """Return ``key, src, tgt`` for keys with no nulls and exactly one row on each side."""
    require_comparable_keys(source, target, key, mode)
    return (
        align(source, target, key)
        .filter(is_unique_pair(key))
        .drop(SOURCE_ROWS, TARGET_ROWS)
    )


def pair_rows(
    source: DataFrame,
    target: DataFrame,
    key: Key,
    num_partitions: int = 0,
    mode: Mode | str = Mode.STRICT,
) -> DataFrame:
    """Inner join source and target on ``key``, returning ``key, src, tgt``.

    A key with m source and n target rows produces m * n rows, so this is for inspection only; no
    check relies on it. Hot keys on either side are salted across tasks, and detecting them runs
    two small jobs. A positive ``num_partitions`` sets the number of join partitions.
    """
    require_comparable_keys(source, target, key, mode)
    key = key_names(key)
    source_df, target_df = (
        df.filter(key_is_complete(key)) for df in pack_sides(source, target, key)
    )
    source_hot_keys = find_hot_keys(source_df, key, _PAIRED_ROW_WEIGHT)
    target_hot_keys = find_hot_keys(target_df, key, _PAIRED_ROW_WEIGHT)
    salt_columns = []
    if source_hot_keys:
        salt_columns.append("_source_salt")
        source_df, target_df = salt_join_inputs(
            source_df, target_df, key, source_hot_keys, salt_columns[-1]
        )
    if target_hot_keys:
        salt_columns.append("_target_salt")
        target_df, source_df = salt_join_inputs(
            target_df, source_df, key, target_hot_keys, salt_columns[-1]
        )
    if num_partitions > 0:
        source_df, target_df = (
            df.repartition(num_partitions, *quote_all(key), *salt_columns)
            for df in (source_df, target_df)
        )
    if salt_columns:
        # A broadcast join would concentrate the fan-out in the few tasks that read the hot keys.
        source_df = source_df.hint("shuffle_merge")
    return source_df.join(target_df, [*key, *salt_columns]).select(
        *quote_all(key), SRC, TGT
    )


def get_lowest_pair_keys(
    source: DataFrame, target: DataFrame, key: Key, n: int
) -> DataFrame:
    """Return the ``n`` lowest keys that form unique pairs, reading only the key columns."""
    key_columns = quote_all(key_names(key))
    pairs = count_keys(source, target, key).filter(is_unique_pair(key))
    return pairs.select(*key_columns).orderBy(*key_columns).limit(n)


def sample_pairs(
    source: DataFrame,
    target: DataFrame,
    key: Key,
    n: int = 100,
    mode: Mode | str = Mode.STRICT,
) -> DataFrame:
    """Return the first ``n`` unique pairs in key order, for testing a check.

    Full rows are shuffled only for the sampled keys.
    """
    sample_keys = get_lowest_pair_keys(source, target, key, n)
    sides = [prefilter_by_keys(df, sample_keys, key, n) for df in (source, target)]
    return unique_pairs(*sides, key, mode).orderBy(*quote_all(key_names(key))).limit(n)


@contextmanager
def copartition(
    source: DataFrame, target: DataFrame, key: Key, n: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Co-partition both tables by key into ``n`` partitions and cache them within the context.

    Operators on the yielded tables then share one shuffle. The cache is released on exit, even on
    error. If ``n`` is 0, the tables are yielded unchanged.
    """
    if n <= 0:
        yield source, target
        return
    with (
        cached(partition_by_key(source, key, n)) as cached_source,
        cached(partition_by_key(target, key, n)) as cached_target,
    ):
        yield cached_source, cached_target


def _row_counts() -> list[Column]:
    return [count(SRC).alias(SOURCE_ROWS), count(TGT).alias(TARGET_ROWS)]
