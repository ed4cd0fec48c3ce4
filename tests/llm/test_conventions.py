"""Contract tests for how operators and stages handle edge-case input and extra columns."""

from functools import partial

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm import corpora
from tests.llm.corpora import random_text
from tests.support import make_frame
from tieout.llm.decontamination import find_contamination
from tieout.llm.language import identify_languages, train_language_model
from tieout.llm.mixing import round_robin_weights, plan_mix
from tieout.llm.quality import judge_repetition
from tieout.llm.sharding import assign_shards
from tieout.llm.substring_dedup import remove_repeated_passages
from tieout.llm.suffix_dedup import remove_seen_strings
from tieout.llm.token_counts import count_tokens

SCHEMA = "doc_id int, text string, lang string, source string"
ROWS = [(i, random_text(i % 5, 60), "ab"[i % 2], "web") for i in range(8)]


def contamination(docs):
    benchmark = make_frame(
        docs.sparkSession, "item_id int, text string", (1, random_text(1, 12))
    )
    return find_contamination(docs, corpora.with_conflicting_columns(benchmark))


def languages(docs):
    return identify_languages(docs, train_language_model(docs))


@pytest.mark.parametrize(
    "operator, result_column",
    [
        (contamination, "n_hit"),
        (languages, "score"),
        (partial(assign_shards, weights=[1, 2]), "slot"),
        (remove_seen_strings, "n_bytes"),
        (judge_repetition, "kept"),
        (partial(count_tokens, pieces=[b" w"]), "n_tokens"),
        (partial(plan_mix, weights=round_robin_weights([1])), "size"),
        (remove_repeated_passages, "n_removed"),
    ],
)
def test_extra_columns_pass_through_and_output_columns_are_overwritten(
    frame, operator, result_column
):
    docs = corpora.with_conflicting_columns(frame(SCHEMA, *ROWS))
    result = operator(docs.withColumn(result_column.upper(), lit("stale")))
    corpora.assert_conflicting_columns_intact(result)
    assert [
        dtype for name, dtype in result.dtypes if name.lower() == result_column
    ] != ["string"]
    assert [name.lower() for name in result.columns].count(result_column) == 1


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_extra_columns(
    spark, frame, tiny_dir, name, stage
):
    rows = [(*row, None, None) for row in corpora.make_edge_case_rows()] + ROWS
    docs = corpora.with_conflicting_columns(frame(SCHEMA.replace("int", "long"), *rows))
    result = stage(spark, docs, tiny_dir)
    corpora.assert_conflicting_columns_intact(result)
    assert result.dtypes[: len(docs.dtypes)] == docs.dtypes
    assert result.columns[len(docs.columns) :] == (
        ["shard", "slot"] if name == "sharding" else []
    )
