"""Tests for the physical plan properties that determine whether a job scales to large tables."""

import re

import pytest

from tests.support import assert_same_rows, physical_plan, setting
from tieout import (
    Mode,
    StoredTable,
    compare_rows,
    copartition,
    plan_comparison,
    summary,
)
from tieout.jobs import assets, content, keys, ledger, verdicts
from tieout.jobs.tables import ASSETS_RULE, RULE_ONLY_COLUMNS, read_table_pair
from tieout.operators.skew import MAX_BROADCAST_KEYS
from tieout.sources.workspace import checkpoint_eagerly
from tieout.streaming.batches import check_batch


def count_shuffles(plan: str) -> int:
    return plan.count("Exchange hashpartitioning")


def get_read_schemas(df) -> list[str]:
    return re.findall(r"ReadSchema: struct<(.*)>", physical_plan(df, "formatted"))


def portfolios_read(filters: str) -> set[int]:
    """Return the portfolio IDs that satisfy every IN filter pushed down to a scan."""
    in_lists = re.findall(r"In\(portfolio_id, \[(.*?)]", filters)
    return set.intersection(
        *(set(map(int, in_list.split(","))) for in_list in in_lists)
    )


@pytest.mark.parametrize("mode", Mode)
def test_all_three_stages_share_one_shuffle_without_a_join(spark, tiny_dir, mode):
    legacy, target = read_table_pair(spark, tiny_dir, "accounts")
    plan = physical_plan(summary(legacy, target, "acct_id", [ASSETS_RULE], mode=mode))
    assert (plan.count("FileScan"), count_shuffles(plan)) == (2, 1)
    assert "Join" not in plan and "Python" not in plan
    assert "partial_count" in plan.partition("Exchange hashpartitioning")[2]


@pytest.mark.parametrize(
    "job",
    [
        content.account_content_mismatches,
        content.housing_element_differences,
        content.form_field_differences,
        content.income_carryover_check,
        assets.kept_assets_check,
        assets.account_rule_violations,
        ledger.posting_cell_differences,
    ],
    ids=lambda job: job.__name__,
)
def test_detail_jobs_use_a_single_shuffle(spark, tiny_dir, job):
    assert count_shuffles(physical_plan(job(spark, tiny_dir))) == 1


def test_scans_prune_unused_columns(spark, tiny_dir):
    assert (
        get_read_schemas(keys.account_key_status(spark, tiny_dir))
        == ["acct_id:bigint"] * 2
    )
    tag_schemas = get_read_schemas(content.tag_differences(spark, tiny_dir))
    assert tag_schemas == ["acct_id:bigint,tags:array<string>"] * 2
    _, target_schema = get_read_schemas(assets.account_rule_violations(spark, tiny_dir))
    assert "incm_source" not in target_schema and "holder_name" not in target_schema


def test_each_signoff_wave_reads_only_its_own_portfolios(spark, odd_dir, monkeypatch):
    plans, original_append = [], StoredTable.append

    def spy_append(table, df, step):
        plans.append(physical_plan(df, "formatted"))
        return original_append(table, df, step)

    monkeypatch.setattr(StoredTable, "append", spy_append)
    verdicts.resumable_portfolio_signoff(spark, odd_dir)
    for parity, plan in enumerate(plans):
        scan_filters = re.findall(r"_accounts.parquet]\nPushedFilters: (.*)", plan)
        assert len(scan_filters) == 2
        for filters in scan_filters:
            assert {portfolio_id % 2 for portfolio_id in portfolios_read(filters)} == {
                parity
            }


def test_only_portfolios_passing_key_checks_are_read_in_full(spark, odd_dir):
    result = verdicts.validate_portfolios(spark, odd_dir)
    scan_filters = re.findall(
        r"PushedFilters: (.*)", physical_plan(result, "formatted")
    )
    passed_ids = {row.portfolio_id for row in result.collect() if row.keys_passed}
    assert list(map(portfolios_read, scan_filters)) == [passed_ids, passed_ids]


def test_copartitioned_tables_are_not_shuffled_again(spark, tiny_dir):
    dfs = read_table_pair(spark, tiny_dir, "accounts")
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        copartition(*dfs, "acct_id", 4) as (legacy, target),
    ):
        plan = physical_plan(compare_rows(legacy, target, "acct_id", RULE_ONLY_COLUMNS))
    assert "ENSURE_REQUIREMENTS" not in plan


def test_tables_bucketed_by_key_are_not_shuffled(spark, tiny_dir, tmp_path):
    names = ["bucketed_source", "bucketed_target"]
    dfs = read_table_pair(spark, tiny_dir, "accounts")
    for name, df in zip(names, dfs):
        df.write.bucketBy(8, "acct_id").saveAsTable(name, path=str(tmp_path / name))
    legacy, target = map(spark.table, names)

    counts = summary(legacy, target, "acct_id", [ASSETS_RULE])
    assert count_shuffles(physical_plan(counts)) == 0
    assert_same_rows(counts, summary(*dfs, "acct_id", [ASSETS_RULE]))
    with setting(spark, MAX_BROADCAST_KEYS, "0"):
        plan = plan_comparison(legacy, target, "acct_id", [ASSETS_RULE])
        assert count_shuffles(physical_plan(check_batch(legacy, target, plan))) == 0


def test_batch_key_range_is_pushed_down_to_source_scan(spark, odd_dir):
    legacy, target = read_table_pair(spark, odd_dir, "accounts")
    plan = plan_comparison(legacy, target, "acct_id", [ASSETS_RULE])
    batch = checkpoint_eagerly(target.filter("acct_id IN (300, 310)"))
    formatted_plan = physical_plan(check_batch(legacy, batch, plan), "formatted")
    assert (
        "GreaterThanOrEqual(acct_id,300), LessThanOrEqual(acct_id,310)"
        in formatted_plan
    )
