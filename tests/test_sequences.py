"""Tests for consecutive runs and running totals against a Python reference.

Blocks are kept small so that most rows fall on a block boundary.
"""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import assert_same_rows
from tieout.operators.sequences import running_total, find_consecutive_runs

SCHEMA = "account int, position long, amount long, lost boolean"


@pytest.fixture(scope="module")
def accounts() -> list[list[tuple]]:
    """Return ordered rows per account. The ``lost`` rate rises from 0% to 100% across accounts."""
    rng = random.Random(3)
    return [
        [
            (account, position, rng.randrange(-3, 4), rng.random() < account / 10)
            for position in sorted(
                [*rng.sample(range(-80, 80), 110), -(2**63), 2**63 - 1]
            )
        ]
        for account in range(11)
    ]


@pytest.mark.parametrize("tier_bits", [(), (1,), (2, 3)])
def test_consecutive_runs_merge_across_blocks(frame, accounts, tier_bits):
    expected = []
    for rows in accounts:
        for is_lost, run_rows in groupby(rows, key=lambda row: row[3]):
            account_ids, positions, amounts, _ = zip(*run_rows)
            expected += [
                (account_ids[0], positions[0], positions[-1], sum(amounts))
            ] * is_lost
    measures = {
        "first": (col("position"), F.min),
        "last": (col("position"), F.max),
        "total": (col("amount"), F.sum),
    }
    df = frame(SCHEMA, *sum(accounts, []))
    assert_same_rows(
        find_consecutive_runs(df, "account", "position", df.lost, measures, tier_bits),
        expected,
    )


@pytest.mark.parametrize("tier_bits", [(), (1,), (2, 3)])
def test_running_totals_accumulate_across_blocks(frame, accounts, tier_bits):
    expected = [
        (*row, total)
        for rows in accounts
        for row, total in zip(rows, accumulate(row[2] for row in rows))
    ]
    df = frame(SCHEMA, *sum(accounts, []))
    totals = running_total(df, "account", "position", "amount", "total", tier_bits)
    assert_same_rows(totals, expected)
