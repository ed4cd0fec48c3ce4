"""Tests for value equality in strict and lenient modes, and for schema compatibility checks."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, collate, lit, raise_error

from tests.support import assert_same_rows, setting
from tieout import (
    Mode,
    SchemaError,
    canonical_json,
    compare_rows,
    content_mismatches,
    plan_comparison,
    summary,
    values_equal,
)
from tieout.operators.repair import plan_repair_actions

EARLY = datetime(2025, 1, 1, 0, 0, 0, 123456)
LATE = datetime(2025, 1, 1, 0, 0, 0, 123999)
OLD = datetime(1960, 1, 1)
MICROSECOND = timedelta(microseconds=1)
AB = "struct<a:int,b:int>"
BA = "struct<b:int,a:int>"
INTS, MAP = "array<int>", "map<string,int>"
TIMED = "struct<t:timestamp_ntz>"
ZONED = "struct<t:timestamp>"
ABS = f"array<{AB}>"
BAS = f"array<{BA}>"
MAPPED = f"struct<m:{MAP}>"
ENTRIES = [("a", 1), ("b", 2)]

# Each case: (source type, source value, target type, target value, strict match, lenient match).
CASES = {
    "null on both sides": ("int", None, "int", None, True, True),
    "NaN": ("double", math.nan, "double", math.nan, True, True),
    "signed zero": ("double", 0.0, "double", -0.0, True, True),
    "value lost to null": ("int", 5, "int", None, False, True),
    "padded text": ("string", "a", "string", "a ", False, False),
    "bytes": ("binary", b"\x00", "binary", b"", False, False),
    "microseconds": ("timestamp_ntz", EARLY, "timestamp_ntz", LATE, False, False),
    "interval": (
        "interval day",
        timedelta(1),
        "interval day",
        timedelta(1),
        True,
        True,
    ),
    "wider decimal": (
        "decimal(4,1)",
        Decimal("1.5"),
        "decimal(9,4)",
        Decimal("1.5"),
        True,
        True,
    ),
    "reordered elements": (
        INTS,
        [1, None, 2],
        "array<bigint>",
        [2, 1, None],
        True,
        True,
    ),
    "repeats count": (INTS, [1, 1, 2], INTS, [1, 2, 2], False, False),
    "empty array lost to null": (INTS, [], INTS, None, False, True),
    "reordered fields": (AB, (1, 2), BA, (2, 1), True, True),
    "swapped field values": (AB, (1, 2), BA, (1, 2), False, False),
    "null struct against nulls": (AB, None, AB, (None, None), False, True),
    "null struct against a value": (AB, None, AB, (1, None), False, False),
    "field of the target only": ("struct<a:int>", (1,), AB, (1, 2), True, True),
    "reordered records": (ABS, [(1, 2), None], BAS, [None, (2, 1)], True, True),
    "null record": (ABS, [None], ABS, [(None, None)], False, True),
    "records lost to null": (ABS, [(1, 2)], ABS, None, False, True),
    "inner array": (
        f"struct<x:{INTS}>",
        ([1, 2],),
        f"struct<x:{INTS}>",
        ([2, 1],),
        False,
        False,
    ),
    "inner fields": (
        f"struct<x:{AB}>",
        ((1, 2),),
        f"struct<x:{BA}>",
        ((2, 1),),
        True,
        False,
    ),
    "nested microseconds": (TIMED, (EARLY,), TIMED, (LATE,), False, True),
    "nested milliseconds": (
        TIMED,
        (EARLY,),
        TIMED,
        (LATE + MICROSECOND,),
        False,
        False,
    ),
    "nested zoned times": (ZONED, (EARLY,), ZONED, (LATE,), False, True),
    "nested old times": (TIMED, (OLD,), TIMED, (OLD + MICROSECOND,), False, True),
    "nested integer types": ("struct<a:int>", (1,), "struct<a:long>", (1,), True, True),
    "nested signed zero": (
        "struct<a:float>",
        (0.0,),
        "struct<a:float>",
        (-0.0,),
        True,
        False,
    ),
    "maps in an array": (
        f"array<{MAP}>",
        [ENTRIES],
        f"array<{MAP}>",
        [ENTRIES[::-1]],
        True,
        True,
    ),
    "nested number types": (
        "struct<a:int>",
        (1,),
        "struct<a:double>",
        (1.0,),
        True,
        False,
    ),
    "nested map": (MAPPED, (ENTRIES,), MAPPED, (ENTRIES[::-1],), True, False),
    "map": (MAP, ENTRIES, MAP, ENTRIES[::-1], True, True),
    "map lost to null": (MAP, ENTRIES, MAP, None, False, False),
}


@pytest.fixture(scope="module")
def case_tables(frame):
    """Return single-row source and target DataFrames with one column per case."""

    def build_df(offset: int):
        columns = ", ".join(f"`{name}` {case[offset]}" for name, case in CASES.items())
        return frame(
            f"id int, {columns}", (1, *[case[offset + 1] for case in CASES.values()])
        )

    return build_df(0), build_df(2)


def expected_flags(mode: Mode) -> dict[str, bool]:
    return {name: case[4 if mode is Mode.STRICT else 5] for name, case in CASES.items()}


@pytest.mark.parametrize("mode", Mode)
def test_columns_are_compared_by_data_type(case_tables, mode):
    row = compare_rows(*case_tables, "id", mode=mode).first()
    assert {name: row[f"{name}_match"] for name in CASES} == expected_flags(mode)
    assert row.row_match is False


@pytest.mark.parametrize("mode", Mode)
def test_values_equal_is_consistent_with_compare_rows(case_tables, mode):
    source, target = case_tables
    flags = [
        values_equal(
            source[name], target[name], source.schema[name].dataType, mode
        ).alias(name)
        for name in CASES
    ]
    assert source.join(target, "id").select(*flags).first().asDict() == expected_flags(
        mode
    )


def test_content_mismatches_lists_columns_and_respects_exclusions(case_tables):
    failing = sorted(
        name for name, matches in expected_flags(Mode.STRICT).items() if not matches
    )
    actual = content_mismatches(*case_tables, "id", exclude=failing[2:])
    assert_same_rows(actual, [(1, failing[:2])])
    assert content_mismatches(*case_tables, "id", exclude=failing).isEmpty()


def test_compat_is_alias_for_lenient():
    assert Mode("compat") is Mode.LENIENT
    with pytest.raises(ValueError):
        Mode("loose")


def test_canonical_json_sorts_fields_and_elements(frame):
    df = frame(f"items array<{BA}>", ([(2, 9), None, (None, 1)],))
    items = col("items")
    dtype = df.schema["items"].dataType
    actual = df.select(
        canonical_json(items, dtype), canonical_json(items, dtype, False)
    ).first()
    assert actual[0] == ['{"a":1}', '{"a":9,"b":2}', "{}"]
    assert actual[1] == ['{"a":1}', '{"b":2,"a":9}', "{}"]


@pytest.mark.parametrize("mode", Mode)
@pytest.mark.parametrize(
    ("source_type", "target_type", "message"),
    [
        (AB, "struct<a:int>", "the target lacks b"),
        (ABS, "array<struct<a:int>>", "the target lacks b"),
        (INTS, "int", "cannot compare"),
        ("boolean", "date", "cannot compare"),
        ("variant", "variant", "no equality"),
    ],
)
def test_incompatible_types_fail_at_planning_time(
    spark, source_type, target_type, message, mode
):
    source, target = (
        spark.range(1).withColumn("value", raise_error("read").cast(dtype))
        for dtype in (source_type, target_type)
    )
    with pytest.raises(SchemaError, match=message):
        plan_comparison(source, target, "id", mode=mode)


def test_only_lenient_mode_casts_across_type_families(frame):
    source = frame("id int, n string, day date", (1, "07", date(2025, 1, 1)))
    target = frame(
        "id string, n int, day timestamp_ntz", ("1", 7, datetime(2025, 1, 1))
    )
    assert compare_rows(source, target, "id", mode="lenient").first().row_match
    with pytest.raises(SchemaError, match="cannot compare int with string"):
        compare_rows(source, target, "id")


def test_decimals_without_common_type_are_compared_exactly(frame):
    delta = Decimal("0.0000000001")
    pairs = [
        (0, 0),
        (100, 100),
        (-7, -7),
        (0, delta),
        (100, 100 + delta),
        (100, 1),
        (10**37, 0),
    ]
    source, target = (
        frame(
            f"id {dtype}, n {dtype}",
            *[(10 * i, pair[side]) for i, pair in enumerate(pairs)],
        )
        for side, dtype in enumerate(["decimal(38,0)", "decimal(38,10)"])
    )
    flags = compare_rows(source, target, "id").orderBy("id").collect()
    assert [row.row_match for row in flags] == [left == right for left, right in pairs]


def test_strings_are_compared_exactly_regardless_of_collation(frame):
    source, target = (
        frame("id int, name string", (1, name)).withColumn(
            "name", collate("name", "UTF8_LCASE")
        )
        for name in ("a", "A")
    )
    assert not compare_rows(source, target, "id").first().row_match


def test_column_resolution_uses_session_case_sensitivity_unless_lenient(spark, frame):
    source = frame("id int, Name string", (1, "a"))
    target = frame("ID int, name string", (1, "b"))
    assert not compare_rows(source, target, "id").first().row_match
    assert compare_rows(source, target, "id", mode="lenient").first().row_match
    with setting(spark, "spark.sql.caseSensitive", "true"):
        plan = plan_comparison(source, target.withColumnRenamed("ID", "id"), "id")
        assert (plan.checks, plan.source_only, plan.target_only) == (
            (),
            ("Name",),
            ("name",),
        )


@pytest.mark.parametrize("mode", Mode)
def test_column_names_with_special_characters_are_quoted(frame, mode):
    schema = "`the.key` int, `a.b` int, `tick``ed` struct<`x.y`:int>, src int"
    source = frame(schema, (1, 2, (3,), 4))
    target = frame(schema, (1, 2, (9,), 4))
    assert_same_rows(
        content_mismatches(source, target, "the.key", mode=mode), [(1, ["tick`ed"])]
    )


def test_summary_handles_wide_tables(spark):
    source = spark.range(3).selectExpr("id", *[f"id + {i} AS c{i}" for i in range(300)])
    target = source.withColumn("c299", lit(300))
    failed = summary(source, target, "id").filter("n_failed > 0")
    assert_same_rows(
        failed, [("content", "c299", 3, 2), ("content", "any_column", 3, 2)]
    )


@pytest.mark.parametrize(
    ("exact_type", "cases"),
    [
        (
            "bigint",
            [
                (1, 1.0, True),
                (0, -0.0, True),
                (2**60, 2.0**60, True),
                (-(2**63), -(2.0**63), True),
                (None, None, True),
                (2**53 + 1, 2.0**53, False),
                (2**63 - 1, 2.0**63, False),
            ],
        ),
        (
            "decimal(21,4)",
            [
                (Decimal("0.1"), 0.1, True),
                (Decimal("12345678901234567.8901"), 12345678901234568.0, False),
                (Decimal("99999999999999999.9999"), 1e17, False),
            ],
        ),
    ],
)
def test_float_precision_loss_fails_only_in_strict_mode(frame, exact_type, cases):
    exact, rounded = (
        frame(
            f"id int, plain {dtype}, nested array<struct<n:{dtype}>>",
            *[(i, case[side], [(case[side],)]) for i, case in enumerate(cases)],
        )
        for side, dtype in enumerate((exact_type, "double"))
    )
    expected = [(i, matches, matches, matches) for i, (*_, matches) in enumerate(cases)]
    assert_same_rows(compare_rows(exact, rounded, "id"), expected)
    assert_same_rows(compare_rows(rounded, exact, "id"), expected)
    updates = [(i, "update") for i, (*_, matches) in enumerate(cases) if not matches]
    assert_same_rows(
        plan_repair_actions(exact, rounded, "id").select("id", "action"), updates
    )
    assert content_mismatches(exact, rounded, "id", ["nested"], Mode.LENIENT).isEmpty()
