"""Tests for the backfill rule, using a small contacts table independent of the card jobs."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import assert_same_rows
from tieout import (
    BackfillRule,
    Mode,
    SchemaError,
    any_element,
    backfill,
    check_derived,
    check_empty,
    check_kept,
    classify_cases,
    filter_elements,
    is_empty,
    qualifier,
    remap_elements,
    rule_inputs,
    rule_violations,
    select_element_fields,
    summary,
)

RULE = BackfillRule(
    "lines", "calls", {"ext": "number", "tag": "label"}, ["ext"], {"kind": "own"}
)
CALLS_DDL = "calls array<struct<ext:int,tag:string,kind:string>>"
SOURCE_SCHEMA = f"id string, {CALLS_DDL}, lines array<struct<number:int,label:string>>"
TARGET_SCHEMA = "id string, lines array<struct<label:string,number:long,added:int>>"
OWN = (1, "x", "own")
FOREIGN = (2, "y", "other")
UNKNOWN = (3, "z", None)

# Each case: (source calls, source lines, target lines, strict violation, lenient violation).
CASES = {
    "kept": ([OWN], [(7, "k"), None], [None, ("k", 7, 0)], None, None),
    "derived instead of kept": ([OWN], [(7, "k")], [("x", 1, 0)], "keep", "keep"),
    "kept lines lost": (None, [(7, "k")], None, "keep", "keep"),
    "null line blanked": (None, [None], [(None, None, 0)], "keep", None),
    "derived": ([OWN, FOREIGN, None, OWN], [], [("x", 1, 0), ("x", 1, 5)], None, None),
    "repeat dropped": ([OWN, OWN], None, [("x", 1, 0)], "derive", "derive"),
    "nothing derived": ([OWN, UNKNOWN], None, None, "derive", "derive"),
    "left empty": ([FOREIGN], None, [], None, None),
    "left null": ([], [], None, None, None),
    "stray line": ([FOREIGN], None, [None], "empty", "empty"),
    "stray line without calls": (None, None, [("s", 9, 0)], "empty", None),
    "stray line of unknown kind": ([UNKNOWN], None, [("z", 3, 0)], "empty", None),
}


@pytest.fixture(scope="module")
def source(frame):
    return frame(SOURCE_SCHEMA, *[(name, *case[:2]) for name, case in CASES.items()])


@pytest.fixture(scope="module")
def target(frame):
    return frame(TARGET_SCHEMA, *[(name, case[2]) for name, case in CASES.items()])


def expected_violations(mode: Mode) -> list[tuple[str, str]]:
    violation_index = 3 if mode is Mode.STRICT else 4
    return [
        (name, case[violation_index])
        for name, case in CASES.items()
        if case[violation_index]
    ]


@pytest.mark.parametrize("mode", Mode)
def test_violations_report_their_rule_case(source, target, mode):
    assert_same_rows(
        rule_violations(source, target, "id", RULE, mode), expected_violations(mode)
    )


@pytest.mark.parametrize("mode", Mode)
def test_stepwise_checks_find_the_same_violations(source, target, mode):
    pairs = rule_inputs(source, target, "id", RULE)
    for step in (classify_cases, check_kept, check_derived, check_empty):
        pairs = step(pairs, RULE, mode)
    rows = pairs.collect()
    failed = [
        (r.id, c) for r in rows for c in ("keep", "derive", "empty") if not r[f"{c}_ok"]
    ]
    assert_same_rows(failed, expected_violations(mode))
    assert set(failed) <= {(row.id, row.rule_case) for row in rows}
    n_unchecked = sum(row.rule_case == "unchecked" for row in rows)
    assert n_unchecked == (0 if mode is Mode.STRICT else 2)


@pytest.mark.parametrize("mode", Mode)
def test_backfilled_table_has_no_rule_violations(source, mode):
    assert rule_violations(source, backfill(source, RULE), "id", RULE, mode).isEmpty()


def test_backfill_is_idempotent(source):
    backfilled = backfill(source, RULE)
    assert backfilled.filter("lines IS NULL").isEmpty()
    assert_same_rows(backfill(backfilled, RULE), backfilled)


@pytest.mark.parametrize("mode", Mode)
def test_rule_adapts_to_older_source_schema(frame, mode):
    source = frame(
        "id string, CALLS array<struct<EXT:int>>", ("a", [(1,)]), ("b", [(1,)])
    )
    target = frame(TARGET_SCHEMA, ("a", [(None, 1, 0)]), ("b", [("x", 1, 0)]))
    assert_same_rows(
        rule_violations(source, target, "id", RULE, mode), [("b", "derive")]
    )
    checked_pairs = check_derived(rule_inputs(source, target, "id", RULE), RULE, mode)
    assert_same_rows(
        checked_pairs.select("id", "derive_ok"), [("a", True), ("b", False)]
    )
    assert backfill(source, RULE).first().lines == [(1, None)]


@pytest.mark.parametrize("mode", Mode)
def test_keep_compares_all_fields_and_derive_compares_only_mapped_fields(frame, mode):
    schema = f"id string, {CALLS_DDL}, lines array<struct<number:int,added:int>>"
    source = frame(schema, ("kept", None, [(7, 1)]), ("derived", [OWN], None))
    target = frame(TARGET_SCHEMA, ("kept", [("k", 7, 2)]), ("derived", [("x", 1, 2)]))
    assert_same_rows(
        rule_violations(source, target, "id", RULE, mode), [("kept", "keep")]
    )


@pytest.mark.parametrize("mode", Mode)
def test_mapped_target_fields_are_optional_when_no_element_can_qualify(frame, mode):
    source = frame(
        "id string, calls array<struct<kind:string>>", ("a", [("own",)]), ("b", [])
    )
    target = frame(
        "id string, lines array<struct<other:int>>", ("a", [(1,)]), ("b", None)
    )
    assert_same_rows(
        rule_violations(source, target, "id", RULE, mode), [("a", "empty")]
    )


def test_multiple_rules_are_reported_separately(source, target):
    rules = [RULE, replace(RULE, column="spare")]
    target = target.withColumn("spare", F.slice("lines", 1, 0))
    counts = summary(source, target, "id", rules).filter(
        "stage = 'rule' AND n_failed > 0"
    )
    expected = [
        ("lines.keep", 3),
        ("lines.derive", 2),
        ("lines.empty", 3),
        ("spare.derive", 5),
    ]
    assert_same_rows(counts.select("check_name", "n_failed"), expected)


def test_rejects_invalid_or_schema_incompatible_rules(frame, source, target):
    with pytest.raises(SchemaError, match="the source lacks calls"):
        rule_violations(source.drop("calls"), target, "id", RULE)
    with pytest.raises(SchemaError, match="the target lacks lines"):
        rule_violations(source, target.drop("lines"), "id", RULE)
    with pytest.raises(SchemaError, match="not an array of structs"):
        rule_violations(source, frame("id string, lines string"), "id", RULE)
    with pytest.raises(SchemaError, match="the target lacks label"):
        rule_violations(
            source, frame("id string, lines array<struct<number:int>>"), "id", RULE
        )
    with pytest.raises(ValueError, match="same name"):
        replace(RULE, mapping={"ext": "number", "tag": "number"})


def test_array_element_functions(frame):
    df = frame(CALLS_DDL, ([OWN, FOREIGN, OWN],), ([UNKNOWN, None],), ([],), (None,))
    calls = col("calls")
    element_type = df.schema["calls"].dataType.elementType
    is_own = qualifier(element_type, ["ext", "absent"], {"kind": "own", "absent": 1})
    result = df.select(
        is_empty(calls),
        any_element(calls, is_own),
        any_element(calls, is_own, Mode.LENIENT),
        any_element(calls, qualifier(element_type, ["absent"], {})),
        remap_elements(filter_elements(calls, is_own), {"tag": "label"})["label"],
        select_element_fields(calls, ["ext"]),
    )
    assert [tuple(row) for row in result.collect()] == [
        (False, True, True, False, ["x", "x"], [(1,), (2,), (1,)]),
        (False, False, None, False, [], [(3,), None]),
        (True, False, False, False, [], []),
        (True, False, None, False, None, None),
    ]
