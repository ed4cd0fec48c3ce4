"""Assign records to weighted shards with rendezvous hashing, using only built-in functions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    count,
    explode,
    first,
    least,
    lit,
    log,
    pmod,
    sequence,
    sha2,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tieout.functions.names import quoted_col
from tieout.functions.types import is_hashable
from tieout.llm.documents import pack_rows, unpack_rows
from tieout.operators.skew import find_hot_keys

# Approximate number of slot-numbering blocks across all shards. Bounds the broadcast size.
_NUM_BLOCKS = 1 << 15
_UNIFORM_HASH_BITS = 52
_COPIES_PER_RUN = 10_000
_JSON_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def hash_to_uniform(*values: Column) -> Column:
    """Hash ``values`` to a deterministic, uniformly distributed number in the open interval (0, 1)."""
    return (
        shiftrightunsigned(xxhash64(*values), 64 - _UNIFORM_HASH_BITS) + 0.5
    ) / 2.0**_UNIFORM_HASH_BITS


def rendezvous_shard(key: Column, weights: Sequence[float], seed: int = 0) -> Column:
    """Return the zero-based shard index for ``key`` using weighted rendezvous hashing.

    Each shard gives the key an exponentially distributed score whose rate is the shard's weight.
    The lowest score wins, with ties going to the lowest index, so shards receive keys in proportion
    to their weights. Adding a shard or raising its weight only moves keys into that shard; a weight
    of 0 disables a shard and moves only its own keys. Keys are hashed as strings, so widening their
    type does not change the assignment. Null is treated as a regular key.
    """
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    key_hash = xxhash64(lit(seed), key.cast("string"))

    def score_shard(weight: Column, shard: Column) -> Column:
        score = when(weight > 0, -log(hash_to_uniform(key_hash, shard)) / weight)
        return struct(score.otherwise(math.inf).alias("wait"), shard.alias("shard"))

    return array_min(transform(lit(list(map(float, weights))), score_shard))["shard"]


def assign_shards(
    rows: DataFrame, weights: Sequence[float], key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index within the shard, to ``rows``.

    The shard depends only on the key, so rows with the same key, including null, share a shard.
    Slots are ordered by a hash of the whole row, giving each shard a deterministic pseudorandom
    order; duplicate rows get consecutive slots. To avoid sorting a whole shard in one task, the same
    hash splits it into small blocks, which are counted in a first pass and then numbered
    independently. This spreads a frequent key or text across many blocks. Exact duplicate rows
    would still land in one block, so when there is a hot key they are collapsed into one row with a
    count before the shuffle, then exploded again across many tasks.
    """
    hash_cols = [
        (
            quoted_col(field.name)
            if is_hashable(field.dataType)
            else _serialize_nested(quoted_col(field.name))
        )
        for field in rows.schema
    ]
    sharded_df = pack_rows(
        rows,
        shard=rendezvous_shard(quoted_col(key), weights, seed),
        order=xxhash64(lit(seed), *hash_cols),
    ).withColumn("block", pmod("order", lit(math.ceil(_NUM_BLOCKS / len(weights)))))

    block_offsets_df = _compute_block_offsets(sharded_df)
    if find_hot_keys(rows.select(quoted_col(key).cast("string").alias("key")), "key"):
        slots_df = _explode_copies(
            _assign_slots(_count_duplicate_rows(sharded_df), block_offsets_df)
        )
    else:
        slots_df = _assign_slots(
            sharded_df.withColumn("copies", lit(1)), block_offsets_df
        )
    return unpack_rows(slots_df, "shard", "slot")


def _serialize_nested(column: Column) -> Column:
    """Serialize a nested value to JSON so it can be hashed and grouped even if it contains a map."""
    return to_json(column, _JSON_TIME_OPTIONS)


def _compute_block_offsets(sharded_df: DataFrame) -> DataFrame:
    """Return ``shard, block, first_slot`` for each non-empty block."""
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("block"))
    return (
        sharded_df.groupBy("shard", "block")
        .count()
        .select("shard", "block", (running_count - col("count")).alias("first_slot"))
    )


def _count_duplicate_rows(sharded_df: DataFrame) -> DataFrame:
    """Deduplicate rows and count their ``copies``, with partial aggregation before the shuffle."""
    digest = sha2(_serialize_nested(col("row")), 256)
    return sharded_df.groupBy("shard", "block", "order", digest).agg(
        first("row").alias("row"), count("*").alias("copies")
    )


def _assign_slots(row_counts_df: DataFrame, block_offsets_df: DataFrame) -> DataFrame:
    """Return ``row, shard, copies`` and the ``slot`` of each row's first copy."""
    block_window = Window.partitionBy("shard", "block").orderBy("order")
    running_count = F.sum("copies").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        row_counts_df.withColumn("within", running_count - col("copies"))
        .join(broadcast(block_offsets_df), ["shard", "block"])
        .select(
            "row", "shard", "copies", (col("first_slot") + col("within")).alias("slot")
        )
    )


def _explode_copies(slots_df: DataFrame) -> DataFrame:
    """Explode to one row per copy, first splitting large groups into runs spread across tasks."""
    slot, last_slot = col("slot"), col("last")
    # Set the partition count explicitly, or Spark would coalesce the runs into one task by byte size.
    n_partitions = int(slots_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        slots_df.withColumn("last", slot + col("copies") - 1)
        .withColumn("slot", explode(sequence(slot, last_slot, lit(_COPIES_PER_RUN))))
        .repartition(n_partitions, "shard", "slot")
        .withColumn(
            "slot",
            explode(sequence(slot, least(slot + _COPIES_PER_RUN - 1, last_slot))),
        )
    )
