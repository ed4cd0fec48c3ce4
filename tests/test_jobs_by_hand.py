"""Job tests on small synthetic datasets with manually computed expected results."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests import made_up_tables
from tests.support import assert_same_rows
from tieout import StoredTable
from tieout.jobs import assets, estimates, history, ledger, repairs
from tieout.jobs.tables import read_table


@pytest.fixture
def tables(tmp_path):
    """Return a function that writes the given tables, filling omitted columns with null."""
    return lambda **rows_by_table: made_up_tables.write(
        tmp_path / "data", rows_by_table
    )


def march_timestamp(day: int) -> datetime:
    return datetime(2025, 3, day)


def account(acct_id: int | None, **columns) -> dict:
    return {"acct_id": acct_id, "portfolio_id": 1, **columns}


def make_posting(acct_id: int | None, posting_seq: int | None, memo: str = "") -> dict:
    return {
        "acct_id": acct_id,
        "posting_seq": posting_seq,
        "posted_ts": march_timestamp(1),
        "memo": memo,
    }


def make_assets(*amounts: int | None) -> list[dict]:
    return [{"assets_amount": amount} for amount in amounts]


def test_rekeyed_postings_includes_ambiguous_matches(spark, tables):
    cases = {
        "one to one": ([(1, 1)], [(9, 1)]),
        "one to two": ([(2, 1)], [(None, 1), (9, 2)]),
        "two to one": ([(3, 1), (3, 2)], [(9, 3)]),
        "two to two": ([(4, 1), (4, 2)], [(9, 5), (9, 4), (9, 4)]),
        "stayed": ([(5, 1)], [(5, 1), (9, 6)]),
        "lost": ([(6, 1)], []),
    }
    legacy, target = (
        [
            make_posting(*key, memo)
            for memo, sides in cases.items()
            for key in sides[side]
        ]
        for side in (0, 1)
    )
    assert_same_rows(
        ledger.rekeyed_postings(
            spark, tables(legacy_postings=legacy, target_postings=target)
        ),
        [
            (1, 1, 9, 1, 1, 1),
            (2, 1, None, 1, 1, 2),
            (3, 1, 9, 3, 2, 1),
            (3, 2, 9, 3, 2, 1),
            (4, 1, 9, 4, 2, 2),
            (4, 2, 9, 4, 2, 2),
        ],
    )


def test_screen_missing_postings_distinguishes_keys_at_block_boundaries(spark, tables):
    missing = [-(2**63), -1, 63, 128]
    matched = [-64, 0, 62, 64, 2**63 - 1]
    data_dir = tables(
        legacy_postings=[make_posting(1, seq) for seq in missing + matched + missing],
        target_postings=[make_posting(1, seq) for seq in [*matched, None]]
        + [make_posting(2, 63)],
    )
    actual = estimates.screen_missing_postings(spark, data_dir)
    assert_same_rows(actual, [(1, seq, march_timestamp(1), None) for seq in missing])


def test_misplaced_assets_reports_lowest_owner_id(spark, tables):
    expected = {
        1: make_assets(10, 20),
        2: make_assets(30),
        3: make_assets(20, 10),
        4: make_assets(None),
        5: [],
        6: [],
    }
    migrated = {
        1: make_assets(30),
        2: make_assets(10, 20),
        3: make_assets(10, 20),
        5: make_assets(None),
        6: make_assets(99),
    }
    legacy, target = (
        [account(i, assets=records) for i, records in side.items()]
        for side in (expected, migrated)
    )
    data_dir = tables(legacy_accounts=legacy, target_accounts=target)
    assert_same_rows(assets.misplaced_assets(spark, data_dir), [(1, 2, 1), (2, 1, 2)])


def test_unexpected_assets_are_classified_by_origin(spark, tables):
    modeled = {"assets_source": "MODELED", "assets_amount": 5}
    legacy = [
        account(1, income=[{"incm_source": "MODELED", "assets_amount": 5}]),
        account(2, income=[{"incm_source": "CUSTOMER_PROVIDED", "assets_amount": 5}]),
        account(3, assets=make_assets(1)),
        account(4),
    ]
    target_assets = [modeled, modeled, None, {"currency_code": "USD"}, *make_assets(5)]
    target = [account(i, assets=target_assets) for i in (1, 2, 3)] + [
        account(4, assets=[])
    ]
    data_dir = tables(legacy_accounts=legacy, target_accounts=target)
    assert_same_rows(assets.unexpected_assets(spark, data_dir), [(1, 5, 2, 2)])


def test_changes_up_to_load_time_explain_mismatches(spark, tables):
    statuses = {1: "CLOSED", 2: "OPEN", 3: "CLOSED", 4: "OPEN", 5: "CLOSED"}
    changes = [(1, "U", 5), (2, "U", 4), (3, "U", 6), (4, "U", 6), (5, "D", 4)]
    data_dir = tables(
        legacy_accounts=[account(i, acct_status="OPEN") for i in statuses],
        target_accounts=[
            account(i, acct_status=s, loaded_ts=march_timestamp(5))
            for i, s in statuses.items()
        ],
        account_changes=[
            account(
                i,
                change_id=10 * i,
                change_type=t,
                changed_ts=march_timestamp(day),
                acct_status="CLOSED",
            )
            for i, t, day in changes
        ],
    )
    assert_same_rows(
        history.reconcile_as_of_load(spark, data_dir),
        [
            (1, "explained", 10),
            (2, "stale", 20),
            (3, "unexplained", None),
            (5, "unexplained", 50),
        ],
    )


def test_only_latest_versions_are_compared_including_ties(spark, tables):
    def make_version(
        acct_id: int, name: str, update_day: int | None, load_day: int = 1
    ) -> dict:
        timestamps = {
            "updated_ts": update_day and march_timestamp(update_day),
            "loaded_ts": march_timestamp(load_day),
        }
        return account(acct_id, holder_name=name, **timestamps)

    legacy = [
        make_version(1, "old", None),
        make_version(1, "old", 1),
        make_version(1, "new", 2),
    ]
    legacy += [make_version(2, "a", 1), make_version(3, "a", 1)]
    target = [make_version(1, "old", 1, 5), make_version(1, "new", 2, 6)]
    target += [make_version(2, "a", 1, 5), make_version(2, "b", 1, 5)]
    data_dir = tables(legacy_accounts=legacy, target_accounts=target)
    assert_same_rows(
        history.reconcile_latest_versions(spark, data_dir),
        [(1, 2, 1, True), (2, 0, 0, False)],
    )


def test_repair_quarantines_rows_and_preserves_target_only_fields(
    spark, tables, tmp_path
):
    legacy = [
        account(1, balance=Decimal(5), address={"city": "Rome"}),
        account(2, assets=make_assets(7, 8)),
        account(3, assets=make_assets(9)),
        *map(account, (4, 4, None)),
    ]
    target = [
        account(1, balance=Decimal(6), address={"city": "Rom", "delivery_zone": "Z"})
    ]
    target += map(account, (2, 3, 3, 4, None))
    data_dir = tables(legacy_accounts=legacy, target_accounts=target)
    assert_same_rows(
        repairs.mend_accounts_until_valid(spark, data_dir, str(tmp_path)),
        [
            (1, "keys", 3, 6, 0, 6),
            (2, "content", 1, 3, 1, 6),
            (3, "rule", 1, 3, 1, 5),
            (4, None, 0, 3, 3, 5),
        ],
    )

    repaired, legacy_quarantine, target_quarantine = (
        StoredTable(spark, str(tmp_path / name)).read()
        for name in ("accounts", "legacy_quarantine", "target_quarantine")
    )
    assert repaired.dtypes == read_table(spark, data_dir, "target_accounts").dtypes
    address = repaired.filter("acct_id = 1").select(
        "address.city", "address.delivery_zone"
    )
    assert_same_rows(address, [("Rome", "Z")])
    assert_same_rows(
        legacy_quarantine.select("acct_id", "reason"),
        [*[(4, "repeated_key")] * 2, (None, "null_key")],
    )
    assert_same_rows(
        target_quarantine.select("acct_id", "reason"),
        [*[(3, "repeated_key")] * 2, (4, "extra"), (None, "null_key")],
    )
