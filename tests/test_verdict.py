"""Tests for reconciliation stage execution, skipping and error handling."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit, raise_error, size, when

from tests import made_up_tables
from tests.support import assert_same_rows, has_cached_tables, sql_rows
from tieout import Mode, SchemaError, backfill, plan_comparison, reconcile
from tieout.jobs.tables import ASSETS_RULE, read_table
from tieout.jobs.verdicts import (
    run_account_probes,
    validate_accounts,
    validate_migration,
)
from tieout.jobs.verdicts_sql import PORTFOLIO_VERDICTS
from tieout.operators.reports import compute_verdicts_by_group


@pytest.fixture(scope="module")
def legacy(spark, tiny_dir, tmp_path_factory):
    """Return the legacy accounts with unique, non-null keys."""
    path = str(tmp_path_factory.mktemp("sound") / "accounts")
    accounts = read_table(spark, tiny_dir, "legacy_accounts")
    accounts.dropna(subset="acct_id").dropDuplicates(["acct_id"]).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def migrated(legacy):
    return (
        backfill(legacy, ASSETS_RULE).drop("branch_code").withColumn("load_id", lit(1))
    )


def unreadable(df, column):
    """Return ``df`` with ``column`` replaced by an expression that raises when evaluated."""
    error_expr = when(col("acct_id") > 0, raise_error("unreadable")).otherwise(
        col(column)
    )
    return df.withColumn(column, error_expr)


def stage_statuses(result) -> list[str]:
    return [stage.status for stage in result.stages.values()]


@pytest.mark.parametrize("num_partitions", [0, 3])
def test_correct_migration_passes(spark, legacy, migrated, num_partitions):
    result = validate_accounts(legacy, migrated, "acct_id", num_partitions)
    assert stage_statuses(result) == ["passed"] * 3 and result.passed
    assert (result.source_only, result.target_only) == (("branch_code",), ("load_id",))
    assert result.elapsed_seconds > 0
    assert (
        json.loads(json.dumps(result.as_dict()))["rules"]["checks"]["keep"]["n_failed"]
        == 0
    )
    assert not has_cached_tables(spark)


def test_summary_flags_match_sql_for_each_stage_outcome(spark, odd_dir, tmp_path):
    tables = made_up_tables.generate_edge_case_tables()
    verdicts = sorted(sql_rows(odd_dir, PORTFOLIO_VERDICTS))
    case_by_outcome = {
        tuple(flags[:3]): (portfolio, flags) for portfolio, *flags in verdicts
    }
    assert len(case_by_outcome) == 4
    for portfolio, flags in case_by_outcome.values():
        accounts = {
            name: [row for row in tables[name] if row["portfolio_id"] == portfolio]
            for name in ("legacy_accounts", "target_accounts")
        }
        portfolio_dir = made_up_tables.write(tmp_path / str(portfolio), accounts)
        assert_same_rows(validate_migration(spark, portfolio_dir), [flags])


def test_skips_remaining_stages_after_failure(legacy, migrated):
    broken = unreadable(migrated, "assets")
    incomplete = unreadable(broken, "apr").filter("portfolio_id <> 102")
    assert stage_statuses(validate_accounts(legacy, incomplete)) == [
        "failed",
        "skipped",
        "skipped",
    ]

    result = validate_accounts(legacy, broken.withColumn("acct_status", lit("?")))
    assert stage_statuses(result) == ["passed", "failed", "skipped"]
    assert result.rules.passed is None and not result.passed


def test_failed_rule_stage_flags_every_case_and_reports_example_key(legacy, migrated):
    assets_with_null = concat("assets", array(lit(None)))
    result = validate_accounts(legacy, migrated.withColumn("assets", assets_with_null))
    assert stage_statuses(result) == ["passed", "passed", "failed"]
    assert [
        result.rules.check_passed(case) for case in ("keep", "derive", "empty")
    ] == [False] * 3
    min_keep_case_id = (
        legacy.filter(size("assets") > 0).agg(F.min("acct_id")).first()[0]
    )
    assert result.rules.example_key == {"acct_id": min_keep_case_id}
    assert str(min_keep_case_id) in str(result)


@pytest.mark.parametrize("num_partitions", [0, 3])
def test_rule_stage_error_fails_validation(spark, legacy, migrated, num_partitions):
    result = validate_accounts(
        legacy, unreadable(migrated, "assets"), "acct_id", num_partitions
    )
    assert stage_statuses(result) == ["passed", "passed", "error"]
    assert "unreadable" in result.rules.error
    assert result.rules.check_passed("keep") is None and not result.passed
    assert not has_cached_tables(spark)


def test_error_marks_all_stages_in_same_spark_job(legacy, migrated):
    result = reconcile(legacy, unreadable(migrated, "assets"), "acct_id", [ASSETS_RULE])
    assert stage_statuses(result) == ["passed", "error", "error"]


def test_schema_error_propagates_to_caller(legacy, migrated):
    with pytest.raises(SchemaError):
        reconcile(legacy, migrated.drop("assets"), "acct_id", [ASSETS_RULE])


@pytest.mark.parametrize(
    ("source_keys", "target_keys", "strict", "lenient"),
    [([], [], True, True), ([1], [1, 1], False, True), ([None], [None], False, False)],
)
def test_empty_duplicate_and_null_keys(
    frame, source_keys, target_keys, strict, lenient
):
    dfs = [
        frame("id int", *[(key,) for key in keys])
        for keys in (source_keys, target_keys)
    ]
    assert [reconcile(*dfs, "id", mode=mode).passed for mode in Mode] == [
        strict,
        lenient,
    ]


def test_lenient_mode_requires_all_duplicates_to_match(frame):
    source = frame("id int, v int", (1, 5))
    assert reconcile(
        source, frame("id int, v int", (1, 5), (1, None)), "id", mode="lenient"
    ).passed
    result = reconcile(
        source, frame("id int, v int", (1, 5), (1, 6)), "id", mode="lenient"
    )
    assert stage_statuses(result) == ["passed", "failed", "skipped"]


def test_evaluates_all_stages_without_fail_fast(frame):
    source = frame("id int, v int", (1, 1), (2, 2), (3, 3))
    target = frame("id int, v int", (2, 0), (3, 0), (3, 0))
    result = reconcile(source, target, "id", fail_fast=False)
    assert stage_statuses(result) == ["failed", "failed", "passed"]
    assert result.keys.checks["repeated"].example_key == {"id": 3}
    assert (
        result.content.checks["v"].n_checked,
        result.content.checks["v"].n_failed,
    ) == (1, 1)


def test_probe_planning_error_does_not_stop_other_probes(legacy, migrated):
    report = run_account_probes(legacy.drop("income"), migrated, n=5)
    assert [name for name, error in report.errors.items() if error] == ["n_with_amount"]
    assert (
        report.rows.filter("target_empty IS NOT NULL AND n_with_amount IS NULL").count()
        == 5
    )


def test_probe_input_error_does_not_stop_other_probes(legacy, migrated):
    report = run_account_probes(unreadable(legacy, "assets"), migrated, n=5)
    assert [name for name, error in report.errors.items() if error] == ["assets_equal"]
    assert (
        report.rows.filter("target_empty IS NOT NULL AND assets_equal IS NULL").count()
        == 5
    )


def test_computes_verdict_per_multi_column_group(frame):
    schema = "land string, branch int, id int, v int"
    source = frame(schema, ("a", 1, 1, 0), ("a", 2, 1, 0), ("b", 1, 1, 0))
    target = frame(schema, ("a", 1, 1, 0), ("a", 2, 2, 0), ("b", 1, 1, 9))
    plan = plan_comparison(source, target, ["land", "branch", "id"])
    verdicts = compute_verdicts_by_group(source, target, plan, ["land", "branch"])
    assert_same_rows(
        verdicts.select("land", "branch", "keys_passed", "content_passed", "passed"),
        [
            ("a", 1, True, True, True),
            ("a", 2, False, None, False),
            ("b", 1, True, False, False),
        ],
    )
