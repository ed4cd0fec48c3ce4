"""Tests that approximate jobs stay within their error bounds relative to exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest

from tests.support import assert_same_rows, sql_rows
from tieout.jobs import estimates, estimates_sql


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_key_overlap(spark, data_dir):
    [(*exact, exact_shared)] = sql_rows(data_dir, estimates_sql.EXACT_KEY_OVERLAP)
    [approx] = estimates.approx_key_overlap(spark, data_dir).collect()
    assert list(approx[:3]) == pytest.approx(exact, rel=0.02, abs=2)
    assert abs(approx.shared_keys - exact_shared) <= max(4, 0.04 * exact[2])
    assert 0 <= approx.shared_keys <= min(approx.legacy_keys, approx.target_keys)


def test_column_cardinalities(spark, data_dir):
    approx = estimates.approx_column_cardinality(spark, data_dir).collect()
    exact = sql_rows(data_dir, estimates_sql.EXACT_CARDINALITIES)
    assert_same_rows([row[:3] for row in approx], [row[:3] for row in exact])
    for (*_, approx_distinct), (*_, n_non_null, n_distinct) in zip(
        sorted(approx), sorted(exact)
    ):
        assert approx_distinct == pytest.approx(
            n_distinct, rel=0.05, abs=min(2, n_non_null)
        )


def test_asset_quantiles(spark, data_dir):
    exact = sql_rows(data_dir, estimates_sql.SORTED_ASSET_AMOUNTS)
    amounts = {(portfolio, side): values for portfolio, side, values in exact}
    approx = estimates.approx_asset_quantiles(spark, data_dir).collect()
    assert len(approx) == len(estimates.PERCENTILES) * len(amounts)
    for portfolio, side, percentile, n, amount in approx:
        values, tolerance = amounts[portfolio, side], 0.005 * n + 1
        min_rank = bisect_left(values, amount) + 1
        max_rank = bisect_right(values, amount)
        assert n == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= n * percentile / 100 <= max_rank + tolerance


def test_sampled_mismatch_rates(spark, data_dir):
    exact = sorted(sql_rows(data_dir, estimates_sql.EXACT_MISMATCH_RATES))
    approx = sorted(estimates.sampled_mismatch_rates(spark, data_dir).collect())
    assert [row[0] for row in approx] == [row[0] for row in exact]
    for (_, n, n_different, rate), (_, n_pairs, p) in zip(approx, exact):
        assert abs(n - n_pairs / 10) <= 1.5 * math.sqrt(n_pairs) + 1
        assert rate == (n_different / n if n else None)
        assert n == 0 or abs(rate - p) <= 5 * math.sqrt(p * (1 - p) / n) + 3 / n
    assert_same_rows(estimates.sampled_mismatch_rates(spark, data_dir), approx)


def test_screen_missing_postings_matches_exact_result(spark, data_dir):
    missing = sql_rows(data_dir, estimates_sql.MISSING_POSTINGS)
    assert_same_rows(estimates.screen_missing_postings(spark, data_dir), missing)
