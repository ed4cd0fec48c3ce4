"""Tests for rendezvous hashing and slot assignment within shards."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.llm import corpora
from tests.llm.corpora import DOCUMENTS_SCHEMA
from tests.support import assert_same_rows, physical_plan, setting
from tieout.llm import sharding
from tieout.llm.queries import document_shards
from tieout.llm.sharding import assign_shards, rendezvous_shard
from tieout.operators.skew import ROWS_PER_SLICE

N_KEYS = 40_000


def count_shard_moves(spark, old_weights, new_weights):
    shards = [
        rendezvous_shard(col("id"), weights) for weights in (old_weights, new_weights)
    ]
    return Counter(map(tuple, spark.range(N_KEYS).select(*shards).collect()))


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_keys_are_distributed_by_weight_and_move_only_to_new_shard(spark):
    moves = count_shard_moves(spark, [1, 2, 5], [1, 2, 5, 2])
    expected = {(i, i): 0.8 * w / 8 for i, w in enumerate([1, 2, 5])}
    expected |= {(i, 3): 0.2 * w / 8 for i, w in enumerate([1, 2, 5])}
    assert {pair: n / N_KEYS for pair, n in moves.items()} == pytest.approx(
        expected, abs=0.01
    )


def test_removing_a_shard_moves_only_its_keys(spark):
    assert set(count_shard_moves(spark, [1, 1, 1], [1, 0, 1])) == {
        (0, 0),
        (2, 2),
        (1, 0),
        (1, 2),
    }


def test_edge_case_rows_get_unique_deterministic_slots(frame):
    rows = [
        *corpora.make_edge_case_rows(),
        *[(5, f"version {i % 40}") for i in range(60)],
    ]
    docs = frame(DOCUMENTS_SCHEMA, *rows)
    assigned = assign_shards(docs, [1, 1, 1]).collect()
    assert_same_rows([row[:2] for row in assigned], rows)
    assert_contiguous_slots(assigned)
    assert len({(row.doc_id, row.shard) for row in assigned}) == len(
        {row[0] for row in rows}
    )
    assert_same_rows(assign_shards(docs.repartition(5), [1, 1, 1]), assigned)


def test_heavily_duplicated_row_is_spread_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_COPIES_PER_RUN", 70)
    docs = spark.range(9000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id"
    )
    with setting(spark, ROWS_PER_SLICE, "100"):
        assigned = (
            assign_shards(docs, [1, 2])
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert_contiguous_slots(assigned)
    assert_same_rows([row[:3] for row in assigned], assign_shards(docs, [1, 2]))
    assert (
        max(Counter(row.task for row in assigned if row.doc_id is None).values()) < 1000
    )


def test_hot_key_rows_differing_only_in_map_values_stay_distinct(spark):
    map_expr = "map('seen', timestamp_micros(id % 7)) AS times"
    docs = spark.range(300).selectExpr(
        "5 AS doc_id", map_expr, "parse_json(string(id % 2)) AS note"
    )
    projection = ["doc_id", "times", "to_json(note)", "slot"]
    with setting(spark, ROWS_PER_SLICE, "20"):
        assigned = assign_shards(docs, [1, 1]).selectExpr(*projection).collect()
    assert_same_rows([row[:3] for row in assigned], docs.selectExpr(*projection[:3]))
    assert_same_rows(assigned, assign_shards(docs, [1, 1]).selectExpr(*projection))


def test_document_shards_avoids_python_udfs_and_single_partition_shuffle(
    spark, sample_dir
):
    report = document_shards(spark, sample_dir)
    rows = report.collect()
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} == set(range(8))
    assert all(row.grown_shard in (row.shard, 8) for row in rows)
    assert not any(
        term in physical_plan(report) for term in ("Python", "Arrow", "SinglePartition")
    )


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        rendezvous_shard(lit(1), weights)
