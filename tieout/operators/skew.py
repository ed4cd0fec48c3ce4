"""Handle data skew in joins by salting hot keys.

Most operators are unaffected by skew, because they aggregate each key's rows before the shuffle.
These helpers are for joins that must preserve individual rows.

Two session settings tune them. Neither affects results.

``spark.tieout.rowsPerSlice``
    A key with more rows than this is hot, and is split into slices (salt buckets) of about this
    size.
``spark.tieout.maxBroadcastKeys``
    The maximum number of keys to broadcast when filtering a table.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tieout.functions.names import Key, key_names, quote_all
from tieout.functions.types import is_hashable, same_type
from tieout.sources.readers import create_literal_table

ROWS_PER_SLICE = "spark.tieout.rowsPerSlice"
MAX_BROADCAST_KEYS = "spark.tieout.maxBroadcastKeys"
_DEFAULTS = {ROWS_PER_SLICE: "50000", MAX_BROADCAST_KEYS: "1000000"}

_MAX_HOT_KEYS = 10_000
_SAMPLES_PER_SLICE = 50
_SLICES_PER_PARTITION = 4
_HASH = "_key_hash"
_SLICES = "_slices"
_SALT = "_salt"

HotKeys = Mapping[int, int]


def find_hot_keys(rows: DataFrame, key: Key, weight: int = 1) -> HotKeys:
    """Find keys with too many rows for one task, and map their hashes to slice counts.

    Each row counts ``weight`` times. This runs a small job that estimates key sizes from a sample
    of the key columns. The estimate only affects partitioning: an undetected hot key is still
    joined correctly.
    """
    rows_per_slice = _get_int_setting(rows, ROWS_PER_SLICE) / weight
    fraction = min(1.0, _SAMPLES_PER_SLICE / rows_per_slice)
    samples_per_slice = fraction * rows_per_slice
    hot_key_counts = (
        rows.select(_key_hash(key).alias(_HASH))
        .sample(fraction, seed=0)
        .groupBy(_HASH)
        .count()
        .filter(col("count") > samples_per_slice)
        .orderBy(desc("count"), _HASH)
        .take(_MAX_HOT_KEYS)
    )
    max_slices = _SLICES_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return {
        key_hash: min(max_slices, math.ceil(n / samples_per_slice))
        for key_hash, n in hot_key_counts
    }


def find_hot_keys_if_large(rows: DataFrame, key: Key, n_rows: int) -> HotKeys:
    """Call :func:`find_hot_keys`, skipping the Spark job if all ``n_rows`` fit in one slice."""
    return (
        find_hot_keys(rows, key)
        if n_rows > _get_int_setting(rows, ROWS_PER_SLICE)
        else {}
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Key,
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup`` table that has few rows per key.

    The rows of each hot key, including the null key, are salted across several slices, and the
    lookup rows for that key are replicated to each slice. Without hot keys this is a plain join.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        hot: The hot keys of ``rows``, if already known or cheaper to compute on an upstream table.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the table's unmatched rows")
    key = key_names(key)
    hot = find_hot_keys(rows, key) if hot is None else hot
    if not hot:
        return rows.join(lookup, key, how)
    rows, lookup = salt_join_inputs(rows, lookup, key, hot, _SALT)
    return rows.join(lookup, [*key, _SALT], how).drop(_SALT)


def partition_by_key(rows: DataFrame, key: Key, num_partitions: int) -> DataFrame:
    """Repartition ``rows`` by key, or return them unchanged if ``num_partitions`` is not positive.

    Hot keys are salted across several partitions. A downstream aggregation then needs an extra
    shuffle of its partial aggregates, but produces the same result.
    """
    if num_partitions <= 0:
        return rows
    key_cols = quote_all(key_names(key))
    hot = find_hot_keys(rows, key)
    if not hot:
        return rows.repartition(num_partitions, *key_cols)
    return (
        _salt_hot_keys(rows, key, hot, _SALT)
        .repartition(num_partitions, *key_cols, _SALT)
        .drop(_SALT)
    )


def salt_join_inputs(
    rows: DataFrame, lookup: DataFrame, key: Key, hot: HotKeys, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt_col`` to both inputs so that each matching row pair still joins exactly once."""
    key = key_names(key)
    key_types = [field.dataType for field in rows.select(*quote_all(key)).schema]
    lookup_types = [field.dataType for field in lookup.select(*quote_all(key)).schema]
    # Equal keys must have the same type to produce the same hash.
    lookup_key = [
        col(name) if same_type(lookup_type, key_type) else col(name).try_cast(key_type)
        for name, lookup_type, key_type in zip(quote_all(key), lookup_types, key_types)
    ]
    replicated_lookup = (
        _with_slice_count(lookup, xxhash64(*lookup_key), hot)
        .withColumn(salt_col, explode(sequence(lit(0), col(_SLICES) - 1)))
        .drop(_SLICES)
    )
    return _salt_hot_keys(rows, key, hot, salt_col), replicated_lookup


def prefilter_by_keys(
    table: DataFrame, filter_keys: DataFrame, key: Key, n_keys: int
) -> DataFrame:
    """Filter ``table`` to the keys in ``filter_keys`` with a broadcast semi-join.

    Use this before a join with ``filter_keys`` to avoid shuffling a large table for a small batch.
    ``n_keys`` is the actual row count of ``filter_keys``. If it exceeds the broadcast limit,
    ``table`` is returned unchanged.
    """
    if n_keys > _get_int_setting(table, MAX_BROADCAST_KEYS):
        return table
    key = key_names(key)
    return table.join(broadcast(filter_keys.select(*quote_all(key))), key, "left_semi")


def _salt_hot_keys(rows: DataFrame, key: Key, hot: HotKeys, salt_col: str) -> DataFrame:
    """Add a salt column that distributes each hot key evenly and is 0 for all other keys.

    The salt depends on the row's content and on its input partition ID, which separates exact
    duplicates. It does not depend on row order, so a retried task sends each row to the same
    partition.
    """
    hashable_cols = quote_all(
        field.name for field in rows.schema if is_hashable(field.dataType)
    )
    salt = pmod(xxhash64(spark_partition_id(), *hashable_cols), _SLICES)
    return (
        _with_slice_count(rows, _key_hash(key), hot)
        .withColumn(salt_col, when(col(_SLICES) > 1, salt).otherwise(0))
        .drop(_SLICES)
    )


def _get_int_setting(rows: DataFrame, name: str) -> int:
    return int(rows.sparkSession.conf.get(name, _DEFAULTS[name]))


def _key_hash(key: Key) -> Column:
    return xxhash64(*quote_all(key_names(key)))


def _with_slice_count(rows: DataFrame, key_hash: Column, hot: HotKeys) -> DataFrame:
    # Safe to broadcast: at most _MAX_HOT_KEYS rows of two longs.
    slice_counts = create_literal_table(
        rows.sparkSession, list(hot.items()), f"{_HASH} long, {_SLICES} long"
    )
    return (
        rows.withColumn(_HASH, key_hash)
        .join(broadcast(slice_counts), _HASH, "left")
        .withColumn(_SLICES, coalesce(_SLICES, lit(1)))
        .drop(_HASH)
    )
