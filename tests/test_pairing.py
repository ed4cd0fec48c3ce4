"""Tests for key checks and pairing source and target rows by key."""

import pytest

from tests.support import assert_same_rows, has_cached_tables
from tieout import (
    SchemaError,
    copartition,
    duplicate_keys,
    first_violation,
    key_mismatches,
    key_status,
    pair_rows,
    sample_pairs,
    shared_columns,
    unique_pairs,
)


@pytest.fixture(scope="module")
def tables(frame):
    source = frame(
        "id int, v string",
        (1, "a"),
        (2, "b"),
        (3, "c"),
        (3, "c"),
        (5, None),
        (None, "x"),
    )
    target = frame(
        "v string, id long",
        ("a", 1),
        ("c", 3),
        ("C", 3),
        ("d", 4),
        (None, 5),
        ("x", None),
    )
    return source, target


def test_every_key_gets_a_status_and_null_keys_never_match(tables):
    mismatches = [
        (2, "missing", 1, 0),
        (4, "extra", 0, 1),
        (None, "missing", 1, 0),
        (None, "extra", 0, 1),
    ]
    matches = [(1, "ok", 1, 1), (3, "ok", 2, 2), (5, "ok", 1, 1)]
    assert_same_rows(key_status(*tables, "id"), matches + mismatches)
    assert_same_rows(key_mismatches(*tables, "id"), mismatches)


def test_composite_key_with_null_column_does_not_match(tables):
    statuses = key_status(*tables, ["id", "v"]).filter("id = 5").select("status")
    assert_same_rows(statuses, [("missing",), ("extra",)])


def test_duplicate_keys_distinguishes_exact_duplicates_from_versions(tables):
    source, target = tables
    assert_same_rows(duplicate_keys(source, "id"), [(3, 2)])
    assert_same_rows(duplicate_keys(source, "id", versions_by=["v"]), [(3, 2, 1)])
    assert_same_rows(duplicate_keys(target, "id", versions_by=["v"]), [(3, 2, 2)])


def test_unique_pairs_excludes_duplicate_and_null_keys(tables):
    assert_same_rows(
        unique_pairs(*tables, "id"), [(1, ("a",), ("a",)), (5, (None,), (None,))]
    )
    assert_same_rows(sample_pairs(*tables, "id", n=1), [(1, ("a",), ("a",))])


@pytest.mark.parametrize("num_partitions", [0, 3])
def test_pair_rows_returns_cartesian_product_for_duplicate_keys(tables, num_partitions):
    pairs = pair_rows(*tables, "id", num_partitions).select("id", "src.v", "tgt.v")
    assert_same_rows(
        pairs, [(1, "a", "a"), (5, None, None)] + 2 * [(3, "c", "c"), (3, "c", "C")]
    )


def test_shared_columns_follow_source_order(frame):
    source = frame("a int, id int, b int, c int, dropped int")
    target = frame("dropped int, B int, id int, a int")
    source_shared, target_shared = shared_columns(
        source, target, "id", exclude="dropped"
    )
    assert (source_shared.columns, target_shared.columns) == (
        ["id", "a", "b"],
        ["id", "a", "B"],
    )


def test_first_violation_returns_lowest_keys(tables):
    examples = first_violation(key_mismatches(*tables, "id"), "id", n=2)
    assert [row.id for row in examples.collect()] == [2, 4]


def test_copartition_unpersists_tables_on_error(spark, tables):
    with pytest.raises(KeyError), copartition(*tables, "id", 3) as partitioned_dfs:
        assert [df.rdd.getNumPartitions() for df in partitioned_dfs] == [3, 3]
        assert has_cached_tables(spark)
        raise KeyError
    assert not has_cached_tables(spark)


def test_copartition_with_zero_partitions_is_noop(spark, tables):
    with copartition(*tables, "id", 0) as (source, target):
        assert source is tables[0] and target is tables[1]
        assert not has_cached_tables(spark)


def test_rejects_invalid_join_keys(frame):
    df = frame("id int, src int")
    with pytest.raises(SchemaError, match="the target lacks the key column id"):
        unique_pairs(df, df.drop("id"), "id")
    with pytest.raises(SchemaError, match="rename the key column src"):
        unique_pairs(df, df, "src")
    with pytest.raises(SchemaError, match="one type on both sides"):
        unique_pairs(
            frame("id struct<a:int,b:int>"), frame("id struct<b:int,a:int>"), "id"
        )
    with pytest.raises(ValueError, match="at least one column"):
        unique_pairs(df, df, [])


@pytest.mark.parametrize(
    "operator", [key_status, key_mismatches, unique_pairs, pair_rows, sample_pairs]
)
def test_lossy_key_casts_require_lenient_mode(frame, operator):
    target = frame("id long, v int", (7, 1))
    for source in (
        frame("id string, v int", ("007", 1)),
        frame("id double, v int", (7.0, 1)),
    ):
        with pytest.raises(SchemaError, match="id: "):
            operator(source, target, "id")
        n_rows = operator(source, target, "id", mode="lenient").count()
        assert n_rows == (0 if operator is key_mismatches else 1)
