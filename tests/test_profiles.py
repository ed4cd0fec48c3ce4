"""Tests for schema coverage (against a Python reference), fingerprints and key discovery."""

import math
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq

from tests.support import assert_same_rows
from tieout.jobs.profiles import schema_coverage
from tieout.operators.discovery import find_minimal_keys
from tieout.operators.profiles import fingerprints, compare_schema_paths


def non_null_paths(record: dict, prefix: str = ""):
    for name, value in record.items():
        if value is not None:
            yield prefix + name
            for item in value if isinstance(value, list) else [value]:
                if isinstance(item, dict):
                    yield from non_null_paths(item, f"{prefix}{name}.")


def test_schema_coverage_counts_every_non_null_value(spark, odd_dir):
    rows = schema_coverage(spark, odd_dir).collect()
    for side in ("legacy", "target"):
        expected = Counter(
            (table_pair, path)
            for table_pair in ("accounts", "postings", "applications")
            for record in pq.read_table(
                f"{odd_dir}/{side}_{table_pair}.parquet"
            ).to_pylist()
            for path in non_null_paths(record)
        )
        assert (
            Counter({row[:2]: row[f"{side}_filled"] or 0 for row in rows}) == expected
        )
        assert all(
            (row[f"{side}_type"] is None) == (row[f"{side}_filled"] is None)
            for row in rows
        )

    assert {row[1:5] for row in rows} >= {
        ("address", "struct", "struct", "same"),
        ("address.delivery_zone", None, "string", "target_only"),
        ("housing", "array<struct>", "array<struct>", "same"),
        ("income.assets_amount", "bigint", None, "legacy_only"),
        ("amount", "decimal(12,2)", "decimal(18,4)", "type_differs"),
        ("bureau_scores", "array<int>", "array<bigint>", "type_differs"),
        ("form_fields", "map<string,string>", "map<string,string>", "same"),
    }


def test_schema_paths_traverse_nested_arrays(frame):
    df = frame(
        "a array<struct<b:array<struct<c:int>>>>",
        ([([(1,), (None,), None],), (None,)],),
    )
    counts = compare_schema_paths(df, df).select("path", "source_filled")
    assert_same_rows(counts, [("a", 1), ("a.b", 1), ("a.b.c", 1)])


def test_fingerprints_ignore_order_but_detect_content_changes(frame):
    timestamp = datetime(2025, 3, 1)
    first = ("x", None, [0.0, math.nan], (timestamp,))
    second = (None, None, [], None)
    groups = {
        "original": [first, second],
        "reordered": [second, ("x", None, [math.nan, -0.0], (timestamp,))],
        "row added twice": [first, second, second, second],
        "other row added twice": [first, first, first, second],
        "value moved": [(None, "x", *first[2:]), second],
        "microsecond": [(*first[:3], (timestamp.replace(microsecond=1),)), second],
        "null array": [first, (None, None, None, None)],
        "struct of nulls": [first, (None, None, [], (None,))],
    }
    df = frame(
        "name string, a string, b string, rates array<double>, seen struct<at:timestamp_ntz>",
        *[(name, *row) for name, rows in groups.items() for row in rows],
    )
    result = fingerprints(df, "name", df.drop("name").schema)
    fingerprint_by_group = {row.name: row.fingerprint for row in result.collect()}
    assert fingerprint_by_group.pop("reordered") == fingerprint_by_group["original"]
    assert len(set(fingerprint_by_group.values())) == len(fingerprint_by_group)


def test_minimal_keys_ignore_exact_duplicates_and_treat_null_as_a_value(frame):
    rows = [
        (1, 1, None, "x"),
        (1, 1, None, "x"),
        (1, 2, 5, "x"),
        (2, 1, 6, "x"),
        (None, 1, 7, "y"),
    ]
    df = frame("a int, b int, c int, d string", *rows)
    assert find_minimal_keys(df, ["a", "b", "c", "d"]) == [("a", "b"), ("c",)]
    assert find_minimal_keys(df, ["b", "d"]) == []
