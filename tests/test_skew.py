"""Tests for data skew handling, using hot keys that account for a third of all rows."""

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, getbit, lit, spark_partition_id, when

from tests.support import assert_same_rows, physical_plan, setting
from tieout import copartition, pair_rows, reconcile
from tieout.operators import row_pairs
from tieout.operators.row_pairs import count_content_failures
from tieout.operators.skew import (
    MAX_BROADCAST_KEYS,
    ROWS_PER_SLICE,
    find_hot_keys,
    salted_join,
    prefilter_by_keys,
)


def make_skewed_df(spark, n_rows: int, hot_key: int | None = -1):
    """Build a ``key, value`` DataFrame in which every third row has the hot key."""
    key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id"))
    return spark.range(n_rows, numPartitions=8).select(
        key.alias("key"), col("id").alias("value")
    )


def largest_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, frame, how):
    df = (
        make_skewed_df(spark, 300)
        .union(make_skewed_df(spark, 300, None))
        .union(make_skewed_df(spark, 300, -2))
    )
    lookup = frame("key int, label string", (-1, "hot"), (1, "cold"), (None, "null"))
    with setting(spark, ROWS_PER_SLICE, "10"):
        hot_keys = find_hot_keys(df, "key")
    assert sorted(hot_keys.values()) == [10, 10, 10]
    assert_same_rows(
        salted_join(df, lookup, "key", how, hot_keys), df.join(lookup, "key", how)
    )


@pytest.mark.parametrize("hot_key", [-1, None])
def test_salted_join_distributes_exact_duplicates_across_partitions(spark, hot_key):
    df = make_skewed_df(spark, 1_500_000, hot_key).drop("value")
    lookup = spark.range(-1, 10).toDF("key")
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.shuffle.partitions", "32"),
    ):
        assert largest_partition_fraction(df.join(lookup, "key", "left")) > 0.33
        assert largest_partition_fraction(salted_join(df, lookup, "key")) < 0.2


def test_copartition_distributes_hot_key_across_partitions(spark):
    df = make_skewed_df(spark, 1_500_000)
    with copartition(df, df, "key", 32) as (source, _):
        assert largest_partition_fraction(source) < 0.2


def test_pair_rows_matches_plain_join_with_hot_keys_on_either_side(spark):
    source = make_skewed_df(spark, 9000, hot_key=1)
    target = make_skewed_df(spark, 9000, hot_key=2).union(
        make_skewed_df(spark, 9000, hot_key=1)
    )
    agg_exprs = ["count(*)", "sum(src.value * 7 + tgt.value)"]
    expected = (
        source.alias("src").join(target.alias("tgt"), "key").selectExpr(*agg_exprs)
    )
    assert_same_rows(pair_rows(source, target, "key").selectExpr(*agg_exprs), expected)


def test_checks_ten_billion_row_pairs_without_materializing_them(spark):
    df = make_skewed_df(spark, 300_000)
    n = 100_000
    assert_same_rows(count_content_failures(df, df, "key"), [(-1, n * n, n * n - n)])
    result = reconcile(df, df, "key", mode="lenient")
    assert result.keys.passed and result.content.checks["value"].n_failed == 1


def make_null_pattern_df(spark, n_rows: int, n_columns: int, value):
    """Build a single-key DataFrame in which each row's ``id`` is a bitmask of its null columns."""
    columns = {
        f"c{i}": when(getbit("id", lit(i)) == 0, value) for i in range(n_columns)
    }
    return spark.range(n_rows).withColumns({"key": lit(0), **columns})


def test_columns_without_mismatches_add_no_null_patterns(spark):
    n = 2**14
    df = make_null_pattern_df(spark, n, 14, lit(1))
    assert_same_rows(count_content_failures(df, df, "key"), [(0, n * n, n * n - n)])


def test_failure_counts_match_plain_join_with_many_null_patterns(spark):
    df = make_null_pattern_df(spark, 600, 8, col("id") % 3).drop("id")
    mismatch_condition = " OR ".join(f"a.{name} != b.{name}" for name in df.columns)
    n_failed = (
        df.alias("a").join(df.alias("b"), "key").filter(mismatch_condition).count()
    )
    assert_same_rows(count_content_failures(df, df, "key"), [(0, 600 * 600, n_failed)])


def test_null_pattern_join_receives_only_failing_duplicate_keys(frame, monkeypatch):
    source = frame(
        "key int, v int", (1, 1), (2, 1), (3, 1), (3, None), (4, 1), (4, 2), (4, 2)
    )
    target = frame("key int, v int", (1, 1), (2, 0), (3, 1), (4, 1))
    count_matching_spy = Mock(wraps=row_pairs._count_matching)
    monkeypatch.setattr(row_pairs, "_count_matching", count_matching_spy)
    assert_same_rows(
        count_content_failures(source, target, "key"), [(2, 1, 1), (4, 3, 2)]
    )
    versions = count_matching_spy.call_args.args[0]
    assert_same_rows(versions.select("key", "_weight"), [(4, 1), (4, 2), (4, 1)])


def test_keys_are_broadcast_only_up_to_the_threshold(spark):
    df, keys_df = spark.range(10), spark.range(3)
    with setting(spark, MAX_BROADCAST_KEYS, "3"):
        assert "BroadcastHashJoin" in physical_plan(
            prefilter_by_keys(df, keys_df, "id", 3)
        )
        assert prefilter_by_keys(df, keys_df, "id", 4) is df
