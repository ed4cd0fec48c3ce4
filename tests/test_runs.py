"""Tests for recording validation run history."""

import pytest
from pyspark.sql.functions import col, isnull, raise_error, when

from tests.support import assert_same_rows, has_cached_tables
from tieout import StoredTable, record_run
from tieout.jobs.tables import ASSETS_RULE, read_table_pair
from tieout.jobs.verdicts import build_asset_probes, record_validation_run


def test_results_match_across_partition_counts_and_all_runs_are_recorded(
    spark, odd_dir, tmp_path
):
    first, second = (
        record_validation_run(spark, odd_dir, str(tmp_path), n) for n in (0, 8)
    )
    assert_same_rows(first, second)
    assert not has_cached_tables(spark)
    runs = StoredTable(spark, str(tmp_path)).read().filter("elapsed_seconds > 0")
    assert_same_rows(
        runs.groupBy("run_no", "num_partitions", "passed").count(),
        [(0, 0, False, 6), (1, 8, False, 6)],
    )


def test_null_key_alone_fails_the_run(spark, frame, tmp_path):
    history = StoredTable(spark, str(tmp_path))
    df = frame("id int, v int", (1, 1), (None, 2))
    failed_steps = record_run(df, df, "id", history).filter(
        "status = 'failed' AND NOT passed"
    )
    assert_same_rows(
        failed_steps.select("step", "n_failed", "n_null_keys"), [("keys", 0, 1)]
    )
    valid_df = df.dropna()
    assert all(
        row.passed for row in record_run(valid_df, valid_df, "id", history).collect()
    )


@pytest.mark.parametrize("fault", ["absent", "unreadable"])
def test_step_errors_do_not_affect_other_steps(spark, tiny_dir, tmp_path, fault):
    legacy, target = read_table_pair(spark, tiny_dir, "accounts")
    error_expr = when(isnull(raise_error("unreadable")), col("income"))
    legacy = (
        legacy.drop("income")
        if fault == "absent"
        else legacy.withColumn("income", error_expr)
    )
    history = StoredTable(spark, str(tmp_path))
    checks = [ASSETS_RULE], build_asset_probes()
    steps = record_run(
        legacy, target, "acct_id", history, *checks, num_partitions=4
    ).collect()
    assert {row.step for row in steps if row.status == "error"} == {
        "n_with_amount",
        "rule",
    }
    assert all((row.status == "error") == bool(row.message) for row in steps)
    assert len(steps) == 6 and not has_cached_tables(spark)
