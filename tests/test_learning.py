"""Evaluate the models on held-out data against simple baselines and ground truth."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import mean

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, expr

from tests.support import assert_same_rows, sql_rows
from tieout import StoredTable
from tieout.jobs import models, models_sql
from tieout.jobs.renumberings_sql import RENUMBERED_KEY_STATUS
from tieout.learning.classifier import score, train_and_score
from tieout.learning.linkage import link_unmatched_records
from tieout.learning.segments import find_failure_segments

EXAMPLE_QUERIES = {
    models.learn_mismatch_triage: models_sql.TRIAGE_EXAMPLES,
    models.learn_defect_risk: models_sql.RISK_EXAMPLES,
}


def roc_auc(scored: list[tuple[float, bool]]) -> float:
    negatives = sorted(value for value, label in scored if not label)
    return mean(
        (bisect_left(negatives, value) + bisect_right(negatives, value))
        / (2 * len(negatives))
        for value, label in scored
        if label
    )


@pytest.mark.parametrize("job", EXAMPLE_QUERIES, ids=lambda job: job.__name__)
def test_model_outperforms_baseline_on_test_split(spark, large_dir, tmp_path, job):
    examples = sql_rows(large_dir, EXAMPLE_QUERIES[job])
    scored = job(spark, large_dir, str(tmp_path)).collect()
    assert_same_rows([row[:3] for row in scored], [row[:3] for row in examples])

    labels = defaultdict(list)
    for _, label, split, group in examples:
        if split == "train":
            labels[group].append(label)
    all_labels = sum(labels.values(), [])
    priors = defaultdict(
        lambda: mean(all_labels), {group: mean(y) for group, y in labels.items()}
    )
    baseline_auc = roc_auc(
        [(priors[row[3]], row[1]) for row in examples if row[2] == "test"]
    )
    model_auc = roc_auc([(row[3], row[1]) for row in scored if row.split == "test"])
    assert model_auc > baseline_auc
    metrics = StoredTable(spark, str(tmp_path / "quality")).read().first()
    assert metrics.roc_auc == pytest.approx(model_auc, abs=0.005)


@pytest.mark.parametrize("job", EXAMPLE_QUERIES, ids=lambda job: job.__name__)
def test_edge_case_scores_are_valid_and_deterministic(spark, odd_dir, job):
    scored = job(spark, odd_dir).collect()
    examples = sql_rows(odd_dir, EXAMPLE_QUERIES[job])
    assert_same_rows([row[:3] for row in scored], [row[:3] for row in examples])
    assert all(0 <= row[3] <= 1 for row in scored)
    assert_same_rows(job(spark, odd_dir), scored)


def test_fits_on_train_split_only_and_saved_model_reproduces_scores(
    spark, frame, tmp_path
):
    examples = frame(
        "tokens array<string>, label boolean, split string", (["a"], True, "test")
    )
    scored = train_and_score(examples, str(tmp_path))
    assert_same_rows(scored, [(True, "test", 0.5)])
    metrics = StoredTable(spark, str(tmp_path / "quality")).read().first()
    assert metrics[1:] == (0, 1, None, 0.25)
    assert_same_rows(score(PipelineModel.load(metrics.model_path), examples), scored)


@pytest.mark.parametrize("tables", ["large_dir", "odd_dir", "empty_dir"])
def test_relinking_finds_all_unambiguous_matches_and_is_one_to_one(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    actual = models.relink_unmatched_accounts(spark, data_dir).collect()
    unmatched = sql_rows(data_dir, models_sql.ACCOUNTS_TO_RELINK)
    expected_links = sql_rows(data_dir, models_sql.EVIDENT_LINKS)
    links = {row[:2] for row in actual if row.score is not None}
    assert_same_rows([row[:1] for row in actual], unmatched)
    assert set(expected_links) <= links
    assert len({target for _, target in links}) == len(links)


def test_links_match_held_out_renumbering_log(spark, large_dir):
    links = dict(
        row[:2] for row in models.relink_unmatched_accounts(spark, large_dir).collect()
    )
    statuses = sql_rows(large_dir, RENUMBERED_KEY_STATUS)
    true_links = [
        (old, new) for old, new, status, _ in statuses if status == "renumbered"
    ]
    is_correct = [
        links[old] == new for old, new in true_links if links.get(old) is not None
    ]
    assert len(is_correct) > 100 and mean(is_correct) > 0.95


def test_ambiguous_and_single_field_matches_are_not_linked(frame):
    matched = [(i, i, i, i) for i in range(100, 130)]
    schema = "id int, a int, b int, c int"
    source = frame(
        schema, *matched, (1, 1, 1, 1), (2, 2, 2, 2), (3, 2, 2, 2), (4, 4, None, None)
    )
    target = frame(schema, *matched, (11, 1, 1, 0), (12, 2, 2, 2), (14, 4, None, None))
    links = link_unmatched_records(
        source, target, "id", {name: col(name) for name in "abc"}
    )
    assert_same_rows(links.drop("score"), [(1, 11), (2, None), (3, None), (4, None)])


def test_injected_failure_segments_are_detected(spark):
    df = spark.range(6000).selectExpr(
        "id % 10 AS batch", "id % 7 AS noise", "nullif(id DIV 300, 19) AS age"
    )
    failed_checks = expr(
        "CASE WHEN batch = 3 THEN array('balance')"
        " WHEN batch = 5 AND age < 8 THEN array('tags') ELSE array() END"
    )
    segments = find_failure_segments(
        df.withColumn("failed_checks", failed_checks), ["batch", "noise"], ["age"]
    )
    assert_same_rows(
        segments.select(
            "segment", "condition", "n_failed", "failure_rate", "leading_check"
        ),
        [
            (1, "batch = 3", 600, 1.0, "balance"),
            (2, "batch = 5 AND age < 8", 240, 1.0, "tags"),
        ],
    )


def test_top_segments_cover_most_failed_accounts(spark, sample_dir, empty_dir):
    segments = models.explain_failure_segments(spark, sample_dir).collect()
    assert len(segments) <= 8 and segments[-1].cumulative_coverage > 0.5
    assert all(segment.lift > 1 for segment in segments)
    assert models.explain_failure_segments(spark, empty_dir).isEmpty()
