"""Tests for source mixing by entropy balancing."""

import math
import random
from collections import defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import col

from tests.llm import corpora
from tests.llm.corpora import whitespace_tokens
from tests.support import assert_same_rows, physical_plan, setting
from tieout.llm.mixing import (
    round_robin_weights,
    mix_sources,
    weights_by_name,
    plan_mix,
)
from tieout.llm.queries import source_mix
from tieout.operators.skew import ROWS_PER_SLICE

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"
TOKEN_COUNTS_SCHEMA = "doc_id long, n_tokens int, source string"


def redistribute_budget(sizes, weights, budget, max_copies):
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    capped = {}
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        total_weight = sum(weights[s] for s in sizes if s not in capped) or 1
        allocations = {
            s: remaining_budget * weights[s] / total_weight
            for s in sizes
            if s not in capped
        }
        newly_capped = {
            s: max_copies * sizes[s]
            for s in allocations
            if allocations[s] > max_copies * sizes[s]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


def assert_meets_targets(rows, weights=None, budget=1.5, max_copies=2):
    rows_by_source = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.source is None, row.source or "")):
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    targets = redistribute_budget(
        sizes, weights or dict(zip(sizes, cycle([5, 2, 1]))), budget, max_copies
    )
    for source, source_rows in rows_by_source.items():
        target = pytest.approx(targets[source], rel=1e-5, abs=1e-5)
        size_by_key = defaultdict(int)
        for row in source_rows:
            size_by_key[row.doc_id, row.size] += row.size
            assert (row.source_size, row.target) == (sizes[source], target)
            assert (
                math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= max_copies
            )
        assert sum(row.rate * row.size for row in source_rows) == target
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert (
            abs(sampled_size - targets[source]) <= max(size_by_key.values()) / 2 + 1e-6
        )


def test_report_meets_targets_with_tilted_rates_and_no_python_udfs(spark, sample_dir):
    report = source_mix(spark, sample_dir)
    rows = report.collect()
    assert_meets_targets(rows)
    assert all(row.taken == row.size * row.copies for row in rows)
    tilts = defaultdict(list)
    for row in rows:
        if 0.01 < row.rate < 1.99:
            tilts[row.source].append(math.log(row.rate / (2 - row.rate)) / row.size)
    assert tilts and all(
        min(values) == pytest.approx(max(values)) for values in tilts.values()
    )
    assert not any(keyword in physical_plan(report) for keyword in ("Python", "Arrow"))


def test_mix_handles_edge_cases_and_is_deterministic(spark, frame):
    sources = cycle(["b", None, "a", "B", "a", "é", "", "a"])
    rows = [(*row, next(sources)) for row in corpora.make_edge_case_rows()] + [
        (1, None, "wordless")
    ]
    docs = frame(SOURCE_DOCS_SCHEMA, *rows, *rows[:9])
    weights = round_robin_weights([5, 2, 1])
    mix_plan = plan_mix(docs, weights, 1.5).collect()
    assert [row.size for row in mix_plan] == [
        len(whitespace_tokens(row.text)) for row in mix_plan
    ]
    assert_meets_targets(mix_plan)
    with setting(spark, ROWS_PER_SLICE, "10"):
        mixed_docs = mix_sources(docs.repartition(3), weights, 1.5)
        assert_same_rows(
            mixed_docs, [row[:3] for row in mix_plan for _ in range(row.copies)]
        )


@pytest.mark.parametrize("budget, max_copies", [(0, 2), (0.001, 1), (1.4, 5), (9, 3)])
def test_extreme_budgets_with_skewed_sources(frame, budget, max_copies):
    rng = random.Random(1)
    weights = {"web": 1, "books": 3, "code": 2, "spam": 0}
    sources = ["web"] * 3 + list(weights)
    rows = [
        (i, int(rng.lognormvariate(4, 1.5)), rng.choice(sources)) for i in range(20_000)
    ]
    docs = frame(TOKEN_COUNTS_SCHEMA, *rows)
    mix_plan = plan_mix(
        docs, weights_by_name(weights), budget, max_copies, col("n_tokens")
    )
    assert_meets_targets(mix_plan.collect(), weights, budget, max_copies)


def test_meets_target_just_below_source_cap(frame):
    docs = frame(TOKEN_COUNTS_SCHEMA, *[(i, 10**i, "only") for i in range(7)])
    mix_plan = plan_mix(docs, round_robin_weights([1]), 1.99999, size=col("n_tokens"))
    assert_meets_targets(mix_plan.collect(), budget=1.99999)
