"""Tests for change classification and tolerances, using deliberately corrupted synthetic text."""

import math
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tieout.functions import tolerance
from tieout.functions.changes import text_damage, time_shift

SOURCE, TARGET = "source", "target"
# Just before daylight saving time starts in the session time zone.
BASE_TIMESTAMP = datetime(2025, 3, 9, 1, 30)
SECOND = timedelta(seconds=1)


def evaluate(frame, dtype: str, cases: list[tuple], expression) -> list:
    df = frame(f"{SOURCE} {dtype}, {TARGET} {dtype}", *[case[:2] for case in cases])
    return [
        value for (value,) in df.select(expression(col(SOURCE), col(TARGET))).collect()
    ]


def test_text_damage_returns_first_matching_cause(frame):
    long_text = "x" * 40_000
    cases = [
        ("a", None, "lost"),
        (None, "", "filled"),
        ("a ", "a", "padding"),
        ("a\t", "a", "truncated"),
        ("straße", "STRASSE", "letter_case"),
        (long_text + "é", long_text + "e\u0301", "unicode_form"),
        ("Kelvin", "\u212aelvin", "unicode_form"),
        ("é\U0001d11ea", "??a", "encoding"),
        ("abc", "", "truncated"),
        (long_text + "a", long_text + "b", "other"),
    ]
    assert evaluate(frame, "string", cases, text_damage) == [case[2] for case in cases]


def test_time_shift_is_independent_of_session_time_zone(frame):
    cases = [
        (BASE_TIMESTAMP, None, ("lost", 0)),
        (BASE_TIMESTAMP, BASE_TIMESTAMP + timedelta(hours=2), ("whole_hours", 2)),
        (BASE_TIMESTAMP, BASE_TIMESTAMP - timedelta(days=1), ("whole_hours", -24)),
        (BASE_TIMESTAMP, BASE_TIMESTAMP - 0.999999 * SECOND, ("subsecond", 0)),
        (BASE_TIMESTAMP, BASE_TIMESTAMP + 3600.000001 * SECOND, ("other", 0)),
    ]
    assert evaluate(frame, "timestamp_ntz", cases, time_shift) == [
        case[2] for case in cases
    ]


@pytest.mark.parametrize(
    ("dtype", "test", "cases"),
    [
        (
            "decimal(18,4)",
            tolerance.absolute_tolerance(Decimal("0.01")),
            [
                (1, Decimal("1.01"), True),
                (1, Decimal("0.9899"), False),
                (1, None, False),
            ],
        ),
        (
            "double",
            tolerance.relative_tolerance(1e-6),
            [(2.0, 2.000001, True), (math.nan, math.nan, True), (math.inf, 1.0, False)],
        ),
        (
            "timestamp_ntz",
            tolerance.time_tolerance(SECOND),
            [
                (BASE_TIMESTAMP, BASE_TIMESTAMP - 0.999999 * SECOND, True),
                (BASE_TIMESTAMP, BASE_TIMESTAMP + SECOND, False),
            ],
        ),
        (
            "string",
            tolerance.ignoring_case_and_padding,
            [(" é", "É ", True), ("é", "e", False), (None, None, True)],
        ),
    ],
)
def test_tolerance_boundary_cases(frame, dtype, test, cases):
    actual = evaluate(
        frame,
        dtype,
        cases,
        lambda source, target: tolerance.equal_within_tolerance(source, target, test),
    )
    assert actual == [case[2] for case in cases]
