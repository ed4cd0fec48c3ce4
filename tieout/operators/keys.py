"""Checks for missing, extra and duplicate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, least, lit, struct, when

from tieout.functions.logic import key_is_complete
from tieout.functions.names import Key, key_names, quote_all
from tieout.modes import Mode
from tieout.operators.pairing import SOURCE_ROWS, TARGET_ROWS, count_keys
from tieout.plans.comparison import require_comparable_keys

OK = "ok"
MISSING = "missing"
EXTRA = "extra"


def key_status(
    source: DataFrame, target: DataFrame, key: Key, mode: Mode | str = Mode.STRICT
) -> DataFrame:
    """Return ``key, status, source_rows, target_rows`` for every key.

    ``status`` is ``ok`` if the key is on both sides, even with duplicates, ``missing`` if it is
    source-only and ``extra`` if it is target-only. A key containing a null never matches, so it
    produces one row for each side it appears on. Only lenient mode casts string keys to numbers.
    """
    require_comparable_keys(source, target, key, mode)
    n_source = col(SOURCE_ROWS)
    n_target = col(TARGET_ROWS)
    zero = lit(0).cast("bigint")
    combined_counts = array(struct(n_source, n_target))
    per_side_counts = array(
        struct(n_source, zero.alias(TARGET_ROWS)),
        struct(zero.alias(SOURCE_ROWS), n_target),
    )
    status = when(n_target == 0, MISSING).when(n_source == 0, EXTRA).otherwise(OK)
    key_cols = quote_all(key_names(key))
    return (
        count_keys(source, target, key)
        .select(
            *key_cols,
            inline(
                when(key_is_complete(key), combined_counts).otherwise(per_side_counts)
            ),
        )
        .filter(n_source + n_target > 0)
        .select(*key_cols, status.alias("status"), n_source, n_target)
    )


def key_mismatches(
    source: DataFrame, target: DataFrame, key: Key, mode: Mode | str = Mode.STRICT
) -> DataFrame:
    """Return the :func:`key_status` rows for keys present on only one side."""
    return key_status(source, target, key, mode).filter(
        least(SOURCE_ROWS, TARGET_ROWS) == 0
    )


def duplicate_keys(
    df: DataFrame, key: Key, versions_by: Sequence[str] = ()
) -> DataFrame:
    """Return ``key, n_rows`` for each duplicate key, ignoring keys that contain nulls.

    If ``versions_by`` is given, ``n_versions`` counts the distinct combinations of those columns
    per key: 1 means identical duplicates, more means conflicting versions.
    """
    key_cols = quote_all(key_names(key))
    valid_df = df.filter(key_is_complete(key))
    counts = valid_df.groupBy(*key_cols, *quote_all(versions_by)).agg(
        count("*").alias("n_rows")
    )
    if versions_by:
        counts = counts.groupBy(*key_cols).agg(
            F.sum("n_rows").alias("n_rows"), count("*").alias("n_versions")
        )
    return counts.filter(col("n_rows") > 1)
