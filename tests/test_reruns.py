"""Tests for persisted job outputs, crash recovery and idempotent reruns."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tests import made_up_tables
from tests.support import assert_matches_sql, assert_same_rows
from tieout import RepairError, StoredTable, plan_comparison, reconcile, write_report
from tieout.jobs import (
    history,
    history_sql,
    keys,
    messages,
    migration,
    repairs,
    reports,
    reports_sql,
    verdicts,
    verdicts_sql,
)
from tieout.jobs.tables import (
    ASSET_SCHEMA,
    ASSETS_RULE,
    POSTING_KEY,
    read_table_pair,
    read_table,
)
from tieout.sources.files import Folder
from tieout.streaming.findings import FindingsTracker


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the entire application."""


@pytest.fixture
def stored(spark, tmp_path):
    """Return a factory that opens a ``StoredTable`` in the output directory."""
    return lambda name="": StoredTable(spark, str(tmp_path / name))


def crash_before_commit(patch: pytest.MonkeyPatch, table_dir: Path, step: int) -> None:
    """Inject a crash after a step's data is written but before its commit marker is created."""
    original_create = Folder.create

    def create_or_crash(self, name, text=""):
        if self.path_of(name).startswith(f"{table_dir}/_commits/{step:010d}"):
            raise SimulatedCrash
        original_create(self, name, text)

    patch.setattr(Folder, "create", create_or_crash)


def test_report_contains_findings_summary_and_verdict(spark, odd_dir, tmp_path, stored):
    summary = reports.reconcile_accounts(spark, odd_dir, str(tmp_path))
    is_per_key_check = ~col("check_name").isin("null_key", "any_column")
    assert_same_rows(
        stored("findings")
        .read()
        .filter(is_per_key_check)
        .groupBy("stage", "check_name")
        .count(),
        summary.filter(is_per_key_check).filter("n_failed > 0").drop("n_checked"),
    )
    expected = (
        "strict",
        False,
        False,
        False,
        False,
        ["branch_code"],
        ["load_id", "loaded_ts"],
    )
    verdict = stored("verdict").read().filter("elapsed_seconds > 0")
    assert_same_rows(verdict.drop("elapsed_seconds"), [expected])


def test_report_needs_no_cache_and_is_replaced_atomically(
    frame, tmp_path, stored, monkeypatch
):
    source = frame("id int, v int", (1, 1), (2, 2))
    target = frame("id int, v int", (1, 0))
    monkeypatch.setattr(type(source), "persist", None)
    write_report(source, target, "id", str(tmp_path), num_partitions=3)
    with pytest.raises(SimulatedCrash):
        crash_before_commit(monkeypatch, tmp_path / "verdict", step=1)
        write_report(source, source, "id", str(tmp_path))
    assert_same_rows(
        stored("findings").read(), [(1, "content", "v"), (2, "keys", "missing")]
    )
    assert stored("summary").read().filter("n_failed = 1").count() == 3


def test_report_handles_inputs_the_optimizer_knows_are_empty(frame, tmp_path):
    report = write_report(
        frame("id int, v int"), frame("id int, v int"), "id", str(tmp_path)
    )
    assert (
        report.verdict.first().passed
        and report.summary.filter("n_checked = 0").count() == 6
    )


def test_writes_one_report_per_configured_table_pair(spark, tiny_dir, tmp_path, stored):
    overview = reports.reconcile_configured_tables(
        spark, tiny_dir, str(tmp_path)
    ).collect()
    assert {(row.table_pair, row.mode, row.table_passed) for row in overview} == {
        ("accounts", "lenient", False),
        ("postings", "strict", False),
        ("applications", "strict", False),
    }
    assert "agent_notes" not in {row.check_name for row in overview}
    postings = [row[2:6] for row in overview if row.table_pair == "postings"]
    assert_same_rows(stored("postings/summary").read(), postings)
    assert_matches_sql(
        stored("postings/summary").read(), tiny_dir, reports_sql.POSTING_SUMMARY
    )
    findings = stored("applications/findings").read()
    assert_matches_sql(findings, tiny_dir, reports_sql.APPLICATION_FINDINGS)


def test_migration_rerun_overwrites_the_table(spark, odd_dir, tmp_path, stored):
    legacy = read_table(spark, odd_dir, "legacy_accounts")
    migrated = migration.store_migrated(legacy, str(tmp_path))
    assert_same_rows(migrated.drop("assets", "rule_case"), legacy.drop("assets"))
    migration.store_migrated(migrated, str(tmp_path))
    assert_same_rows(stored().read().drop("rule_case"), migrated.drop("rule_case"))


@pytest.mark.parametrize(
    "harm",
    [
        lambda df: df.withColumn("branch_code", lit("?")),
        lambda df: df.union(df),
        lambda df: df.filter("acct_id IS NULL"),
    ],
    ids=["changed", "doubled", "lost"],
)
def test_validation_detects_faulty_migration(spark, tiny_dir, monkeypatch, harm):
    store = migration.store_migrated
    monkeypatch.setattr(
        migration, "store_migrated", lambda df, folder: store(harm(df), folder)
    )
    portfolios = migration.migrate_and_validate(spark, tiny_dir).collect()
    assert sum(row.n_failed for row in portfolios) > 100
    for row in portfolios:
        assert (
            row.n_failed == row.n_keep + row.n_derive + row.n_empty and not row.passed
        )


def test_signoff_resumes_from_interrupted_wave(spark, odd_dir, tmp_path, stored):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_commit(patch, tmp_path, step=2)
        verdicts.resumable_portfolio_signoff(spark, odd_dir, str(tmp_path))
    assert_same_rows(stored().read().select("wave").distinct(), [(1,)])
    first_wave_folders = stored().folders()

    for _ in range(2):
        signoff = verdicts.resumable_portfolio_signoff(spark, odd_dir, str(tmp_path))
        assert_matches_sql(signoff, odd_dir, verdicts_sql.PORTFOLIO_SIGNOFF)
    assert stored().folders()[:1] == first_wave_folders


def test_incremental_revalidation_after_crash_matches_full_run(
    spark, odd_dir, tmp_path
):
    def revalidate(end_date: date | None):
        return history.incremental_revalidation(spark, odd_dir, str(tmp_path), end_date)

    assert revalidate(date(2025, 3, 8)).count() == 1
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_commit(patch, tmp_path / "days", step=1)
        revalidate(date(2025, 3, 10))
    assert revalidate(date(2025, 3, 9)).count() == 2
    for _ in range(2):
        assert_matches_sql(revalidate(None), odd_dir, history_sql.DAILY_FINDINGS)


def test_partial_day_loads_preserve_all_findings(spark, tmp_path):
    data_dir = tmp_path / "data"
    tables = made_up_tables.generate_edge_case_tables()
    made_up_tables.write_file(data_dir, "legacy_accounts", tables["legacy_accounts"])
    rows = sorted(tables["target_accounts"], key=lambda row: row["loaded_ts"].date())
    size = len(rows) // 6 + 1
    for part in range(6):
        made_up_tables.write_file(
            data_dir, "target_accounts", rows[part * size :][:size], part
        )
        daily_log = history.incremental_revalidation(
            spark, str(data_dir), str(tmp_path / "parts")
        )
        assert_matches_sql(daily_log, str(data_dir), history_sql.DAILY_FINDINGS)

    history.incremental_revalidation(spark, str(data_dir), str(tmp_path / "whole"))
    legacy, target = read_table_pair(spark, str(data_dir), "accounts")
    plan = plan_comparison(legacy, target, "acct_id", [ASSETS_RULE])
    incremental_findings, full_run_findings = (
        FindingsTracker(legacy, plan, "loaded_ts", str(tmp_path / name)).open_findings()
        for name in ("parts", "whole")
    )
    assert_same_rows(incremental_findings, full_run_findings)


def test_finding_fixed_on_the_same_day_is_retracted(frame, tmp_path):
    source = frame("id int, v int", (1, 1))
    schema = "id int, v int, at timestamp_ntz"
    loads = [(1, 0, datetime(2025, 3, 1, 8)), (1, 1, datetime(2025, 3, 1, 9))]
    plan = plan_comparison(source, frame(schema), "id")
    for n_loads, n_open in ((1, 1), (2, 0)):
        tracker = FindingsTracker(source, plan, "at", str(tmp_path))
        tracker.catch_up(frame(schema, *loads[:n_loads]))
        assert_same_rows(
            tracker.daily_log(), [(date(2025, 3, 1), 1, n_open, 0, n_open)]
        )
        assert tracker.open_findings().count() == n_open


def test_change_feed_merge_is_idempotent(spark, odd_dir, tmp_path):
    first, second = (
        migration.merge_account_changes(spark, odd_dir, str(tmp_path)) for _ in "12"
    )
    assert_same_rows(second, first)


def test_ledger_repair_matches_source_and_is_idempotent(
    spark, odd_dir, tmp_path, stored
):
    legacy, target = read_table_pair(spark, odd_dir, "postings")
    repairs.repair_target_postings(spark, odd_dir, str(tmp_path))
    repaired = stored("postings").read()
    actions = stored("actions").read()
    assert repaired.dtypes == target.dtypes
    assert reconcile(legacy.distinct(), repaired, POSTING_KEY, fail_fast=False).passed
    assert repaired.join(actions, list(POSTING_KEY), "anti").subtract(target).isEmpty()
    assert_same_rows(repairs.apply_posting_actions(repaired, actions), repaired)
    assert repairs.repair_target_postings(spark, odd_dir, str(tmp_path)).isEmpty()


def test_ineffective_repair_raises_error(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(
        repairs, "apply_posting_actions", lambda ledger, actions: ledger
    )
    with pytest.raises(RepairError):
        repairs.repair_target_postings(spark, tiny_dir)


def test_asset_repair_preserves_other_columns_and_is_idempotent(
    spark, odd_dir, tmp_path, stored
):
    target = read_table(spark, odd_dir, "target_accounts")
    first_result = repairs.repair_target_assets(spark, odd_dir, str(tmp_path))
    repaired = stored("accounts").read()
    assert repaired.dtypes == target.dtypes
    assert_same_rows(repaired.drop("assets"), target.drop("assets"))
    assert_same_rows(
        repairs.repair_target_assets(spark, odd_dir, str(tmp_path)), first_result
    )
    assert_same_rows(stored("accounts").read(), repaired)


def test_every_row_is_published_or_quarantined_intact(
    spark, tiny_dir, odd_dir, tmp_path, stored
):
    for name in ("legacy_accounts", "target_accounts"):
        repartitioned = read_table(spark, tiny_dir, name).repartition(16)
        repartitioned.write.parquet(f"{tmp_path}/data/{name}.parquet")
    for _ in range(2):
        repairs.publish_verified_accounts(spark, f"{tmp_path}/data", str(tmp_path))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_commit(patch, tmp_path, step=2)
        repairs.publish_verified_accounts(spark, odd_dir, str(tmp_path))

    target, [folder] = (
        read_table(spark, tiny_dir, "target_accounts"),
        stored().folders(),
    )
    verified, quarantined = (
        spark.read.parquet(f"{folder}/outcome={name}").select(*target.columns)
        for name in ("verified", "quarantine")
    )
    assert_same_rows(verified.union(quarantined), target)
    assert Path(folder, "outcome=verified", "portfolio_id=101").is_dir()
    files = list(Path(folder).glob("*/*/*.parquet"))
    assert len(files) == len({file.parent for file in files})


def test_stored_pairs_keep_all_source_and_target_columns(
    spark, tiny_dir, tmp_path, stored
):
    keys.paired_account_rows(spark, tiny_dir, str(tmp_path), num_partitions=3)
    for side, df in zip(("src", "tgt"), read_table_pair(spark, tiny_dir, "accounts")):
        assert stored().read().select("acct_id", f"{side}.*").dtypes == df.dtypes


def test_messages_are_parsed_or_quarantined_with_raw_payload(
    spark, odd_dir, tmp_path, stored
):
    messages.ingest_asset_messages(spark, odd_dir, str(tmp_path))
    accepted = stored("accepted").read()
    quarantined = stored("quarantine").read()
    assert accepted.schema["assets"].dataType.elementType == ASSET_SCHEMA
    raw_messages = read_table(spark, odd_dir, "asset_messages").distinct()
    assert_same_rows(
        quarantined.drop("status"), raw_messages.join(accepted, "message_id", "anti")
    )
