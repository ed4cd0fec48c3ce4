"""Compact, exact bitmap summaries of a table's keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
)
from pyspark.sql.types import IntegralType

from tieout.errors import SchemaError
from tieout.functions.logic import key_is_complete
from tieout.functions.names import Key, key_names, quoted_col, quote_all
from tieout.operators.skew import prefilter_by_keys
from tieout.sources.workspace import ScratchSpace

BLOCK = "key_block"
BITS = "key_bits"


def build_key_bitmaps(table: DataFrame, key: Key) -> DataFrame:
    """Encode keys without nulls as their leading columns plus ``key_block`` and ``key_bits``.

    The last key column must be an integer. Each row covers a block of 64 consecutive values, with
    a bit set for each value present, so sequential IDs compress well before the shuffle.
    """
    blocks = _with_block(table, key).groupBy(*quote_all(_block_key_columns(key)))
    return blocks.agg(bit_or(_key_bitmask(key)).alias(BITS))


def find_missing_rows(rows: DataFrame, bitmaps: DataFrame, key: Key) -> DataFrame:
    """Return the ``rows`` whose key contains no nulls and is missing from ``bitmaps``.

    Both sides are compared as bitmaps. Full rows are fetched only for blocks with missing keys.
    """
    block_key = _block_key_columns(key)
    existing_bitmaps = bitmaps.withColumnRenamed(BITS, "_held")
    missing_bits = col(BITS).bitwiseAND(bitwise_not(coalesce("_held", lit(0))))
    gaps = (
        build_key_bitmaps(rows, key)
        .join(existing_bitmaps, block_key, "left")
        .filter(missing_bits != 0)
    )
    gaps = gaps.select(*quote_all(block_key), missing_bits.alias(BITS))
    gaps = ScratchSpace(rows.sparkSession, "key-gaps").table("gaps", gaps)
    return (
        prefilter_by_keys(_with_block(rows, key), gaps, block_key, gaps.count())
        .join(gaps, block_key)
        .filter(col(BITS).bitwiseAND(_key_bitmask(key)) != 0)
        .select(*quote_all(rows.columns))
    )


def _block_key_columns(key: Key) -> list[str]:
    return [*key_names(key)[:-1], BLOCK]


def _with_block(rows: DataFrame, key: Key) -> DataFrame:
    last_key_col = key_names(key)[-1]
    if not isinstance(
        rows.select(quoted_col(last_key_col)).schema[0].dataType, IntegralType
    ):
        raise SchemaError(
            f"{last_key_col}: the last column of a summarised key must be an integer"
        )
    block_id = shiftright(quoted_col(last_key_col).cast("bigint"), 6)
    return rows.filter(key_is_complete(key)).withColumn(BLOCK, block_id)


def _key_bitmask(key: Key) -> Column:
    bit_index = quoted_col(key_names(key)[-1]).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index)
