"""Every job whose result SQL can state, against that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, has_cached_tables, setting
from tieout.jobs import (
    assets,
    assets_sql,
    content,
    content_sql,
    diagnosis,
    diagnosis_sql,
    history,
    history_sql,
    keys,
    keys_sql,
    ledger,
    ledger_sql,
    messages,
    messages_sql,
    migration,
    migration_sql,
    profiles,
    profiles_sql,
    renumberings,
    renumberings_sql,
    repairs,
    repairs_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    verdicts,
    verdicts_sql,
)
from tieout.operators.skew import MAX_BROADCAST_KEYS, ROWS_PER_SLICE

REFERENCE_QUERIES = {
    verdicts.record_validation_run: verdicts_sql.VALIDATION_STEPS,
    repairs.mend_accounts_until_valid: repairs_sql.REPAIR_RUNS,
    verdicts.validate_migration: verdicts_sql.MIGRATION_VERDICT,
    verdicts.validate_portfolios: verdicts_sql.PORTFOLIO_VERDICTS,
    verdicts.resumable_portfolio_signoff: verdicts_sql.PORTFOLIO_SIGNOFF,
    verdicts.smoke_check_sample: verdicts_sql.PROBED_SAMPLE,
    verdicts.first_failing_keys: verdicts_sql.FIRST_FAILING_KEYS,
    reports.reconcile_accounts: reports_sql.ACCOUNT_SUMMARY,
    reports.reconcile_accounts_leniently: reports_sql.LENIENT_ACCOUNT_SUMMARY,
    reports.reconcile_postings: reports_sql.POSTING_SUMMARY,
    reports.reconcile_applications: reports_sql.APPLICATION_FINDINGS,
    migration.migrate_accounts: migration_sql.MIGRATED_ASSETS,
    migration.migrate_applications: migration_sql.MIGRATED_APPLICATIONS,
    migration.migrate_and_validate: migration_sql.CLEAN_MIGRATION_COUNTS,
    migration.merge_account_changes: migration_sql.MERGED_ACCOUNTS,
    keys.account_key_status: keys_sql.ACCOUNT_KEY_STATUS,
    keys.posting_key_mismatches: keys_sql.POSTING_KEY_MISMATCHES,
    keys.duplicate_account_keys: keys_sql.DUPLICATE_ACCOUNT_KEYS,
    keys.duplicate_posting_keys: keys_sql.DUPLICATE_POSTING_KEYS,
    keys.paired_account_rows: keys_sql.PAIRED_ACCOUNT_ROWS,
    keys.orphaned_postings: keys_sql.ORPHANED_POSTINGS,
    keys.discover_candidate_keys: keys_sql.MINIMAL_POSTING_KEYS,
    content.account_match_flags: content_sql.ACCOUNT_MATCH_FLAGS,
    content.spot_check_accounts: content_sql.SPOT_CHECKS,
    content.account_content_mismatches: content_sql.CONTENT_MISMATCHES,
    content.lenient_content_mismatches: content_sql.LENIENT_CONTENT_MISMATCHES,
    content.silent_content_changes: content_sql.SILENT_CONTENT_CHANGES,
    content.tag_differences: content_sql.TAG_DIFFERENCES,
    content.address_field_differences: content_sql.ADDRESS_FIELD_DIFFERENCES,
    content.housing_element_differences: content_sql.HOUSING_ELEMENT_DIFFERENCES,
    content.form_field_differences: content_sql.FORM_FIELD_DIFFERENCES,
    content.income_carryover_check: content_sql.INCOME_CARRYOVER,
    content.canonical_account_json: content_sql.CANONICAL_ACCOUNT_JSON,
    assets.income_qualification: assets_sql.INCOME_QUALIFICATION,
    assets.qualifying_income_as_assets: assets_sql.QUALIFYING_INCOME,
    assets.qualification_by_layout: assets_sql.QUALIFICATION_BY_SCHEMA_VARIANT,
    assets.classify_rule_cases: assets_sql.RULE_CASES,
    assets.assets_rule_worksheet: assets_sql.RULE_WORKSHEET,
    assets.account_rule_violations: assets_sql.RULE_VIOLATIONS,
    assets.lenient_rule_violations: assets_sql.LENIENT_RULE_VIOLATIONS,
    assets.kept_assets_check: assets_sql.KEPT_ASSETS,
    assets.derived_asset_differences: assets_sql.DERIVED_ASSET_DIFFERENCES,
    assets.unexpected_assets: assets_sql.UNEXPECTED_ASSETS,
    assets.misplaced_assets: assets_sql.MISPLACED_ASSETS,
    assets.infer_field_mapping: assets_sql.FIELD_MAPPING_SCORES,
    ledger.tolerant_posting_mismatches: ledger_sql.TOLERANT_POSTING_MISMATCHES,
    ledger.keyless_posting_differences: ledger_sql.KEYLESS_POSTING_DIFFERENCES,
    ledger.rekeyed_postings: ledger_sql.REKEYED_POSTINGS,
    ledger.differing_time_slices: ledger_sql.DIFFERING_TIME_SLICES,
    ledger.daily_control_totals: ledger_sql.DAILY_CONTROL_TOTALS,
    ledger.missing_posting_runs: ledger_sql.MISSING_POSTING_RUNS,
    ledger.running_total_breaks: ledger_sql.RUNNING_TOTAL_BREAKS,
    profiles.column_profile_comparison: profiles_sql.COLUMN_PROFILES,
    profiles.asset_totals_rollup: profiles_sql.ASSET_TOTALS,
    diagnosis.mismatch_patterns: diagnosis_sql.MISMATCH_PATTERNS,
    diagnosis.load_defect_rates: diagnosis_sql.LOAD_DEFECT_RATES,
    diagnosis.code_transitions: diagnosis_sql.CODE_TRANSITIONS,
    diagnosis.text_damage_causes: diagnosis_sql.TEXT_CORRUPTION_CAUSES,
    diagnosis.timestamp_shift_report: diagnosis_sql.TIMESTAMP_SHIFTS,
    repairs.repair_target_postings: repairs_sql.POSTING_REPAIR_ACTIONS,
    repairs.repair_target_assets: repairs_sql.REPAIRED_ASSETS,
    repairs.publish_verified_accounts: repairs_sql.PUBLICATION_DECISIONS,
    history.reconcile_latest_versions: history_sql.LATEST_VERSION_MATCHES,
    history.incremental_revalidation: history_sql.DAILY_FINDINGS,
    history.reconcile_as_of_load: history_sql.VERDICTS_AS_OF_LOAD,
    messages.ingest_asset_messages: messages_sql.INGESTED_MESSAGES,
    messages.reconcile_asset_messages: messages_sql.LAST_MESSAGE_STATUS,
    streams.stream_validate_loads: streams_sql.LOAD_ALERTS,
    streams.stream_match_postings: streams_sql.POSTING_MATCHES,
    streams.stream_hourly_mismatch_rate: streams_sql.HOURLY_MISMATCH_RATES,
    streams.stream_drop_replayed_postings: streams_sql.DISTINCT_POSTING_TOTALS,
    streams.stream_backfill_changes: streams_sql.CURRENT_ACCOUNTS,
    streams.stream_migration_progress: streams_sql.MIGRATION_PROGRESS,
    renumberings.resolve_renumberings: renumberings_sql.RESOLVED_RENUMBERINGS,
    renumberings.reconcile_renumbered_keys: renumberings_sql.RENUMBERED_KEY_STATUS,
    renumberings.account_family_balances: renumberings_sql.FAMILY_BALANCES,
}


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_job_matches_its_sql(spark, sample_dir, odd_dir, empty_dir, job):
    def check(folder: str) -> None:
        assert_matches_sql(job(spark, folder), folder, REFERENCE_QUERIES[job])

    # On tables this small Spark mostly waits, so the three runs go side by side.
    with ThreadPoolExecutor() as pool:
        list(pool.map(check, [sample_dir, odd_dir, empty_dir]))
    assert not has_cached_tables(spark)


@pytest.mark.parametrize(
    "job",
    [
        assets.misplaced_assets,
        content.lenient_content_mismatches,
        diagnosis.code_transitions,
        history.reconcile_as_of_load,
        keys.paired_account_rows,
        ledger.rekeyed_postings,
        renumberings.account_family_balances,
        renumberings.reconcile_renumbered_keys,
        repairs.mend_accounts_until_valid,
        repairs.publish_verified_accounts,
        repairs.repair_target_assets,
        repairs.repair_target_postings,
        streams.stream_match_postings,
        streams.stream_validate_loads,
        verdicts.smoke_check_sample,
        verdicts.validate_portfolios,
    ],
    ids=lambda job: job.__name__,
)
def test_the_ways_taken_for_huge_tables_give_the_same_result(spark, odd_dir, job):
    with setting(spark, ROWS_PER_SLICE, "1"), setting(spark, MAX_BROADCAST_KEYS, "0"):
        assert_matches_sql(job(spark, odd_dir), odd_dir, REFERENCE_QUERIES[job])


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (ledger.posting_cell_differences, ledger_sql.DIFFERING_POSTING_CELLS),
        (content.account_cell_differences, content_sql.DIFFERING_ACCOUNT_CELLS),
    ],
    ids=["postings", "accounts"],
)
def test_differing_cells_match_sql_and_show_two_different_texts(
    spark, data_dir, job, statement
):
    cells = job(spark, data_dir)
    assert_matches_sql(cells.drop("legacy_value", "target_value"), data_dir, statement)
    assert cells.filter("legacy_value <=> target_value").isEmpty()


def test_fingerprints_are_equal_exactly_when_the_rows_are(spark, data_dir):
    prints = profiles.portfolio_fingerprints(spark, data_dir)
    equality = prints.drop("legacy_fingerprint", "target_fingerprint")
    assert_matches_sql(equality, data_dir, profiles_sql.PORTFOLIO_EQUALITY)
    for row in prints.collect():
        assert len(row.legacy_fingerprint) == len(row.target_fingerprint) == 64
        assert row.same == (row.legacy_fingerprint == row.target_fingerprint)
