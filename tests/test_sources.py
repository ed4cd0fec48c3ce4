"""Tests for reading inputs, persisting outputs and resolving the shared working directory."""

import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, isnull

from tests.support import assert_same_rows
from tieout import Location, StoredTable, load_pair
from tieout.operators.verdict import SPARK_ERRORS
from tieout.sources.stored import MergeOnReadTable
from tieout.sources.workspace import cached, get_shared_folder


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_load_pair_reads_each_file_format(spark, frame, tmp_path, file_format):
    schema = "id int, name string"
    options = {"header": "true"}
    df = frame(schema, (1, "a"), (2, None))
    df.write.save(str(tmp_path / "table"), file_format, **options)
    source, target = load_pair(
        spark, df, Location(str(tmp_path / "table"), file_format, schema, options)
    )
    assert source is df
    assert_same_rows(target, df)


def test_load_pair_reads_catalog_table(spark):
    spark.range(2).createOrReplaceTempView("two_ids")
    assert ids(load_pair(spark, Location("two_ids", "table"), spark.range(1))[0]) == [
        0,
        1,
    ]


def test_append_is_idempotent_per_step(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    for step, input_id, expected_id in [(-1, 0, 0), (4, 10, 10), (4, 20, 10)]:
        assert ids(table.append(spark.range(input_id, input_id + 1), step)) == [
            expected_id
        ]
    reopened = StoredTable(spark, str(tmp_path))
    assert (reopened.steps(), ids(reopened.read())) == ([-1, 4], [0, 10])
    assert ids(reopened.read(before=4)) == [0]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    failing_df = spark.range(100, numPartitions=4).filter(
        isnull(assert_true(col("id") < 99))
    )
    for write in (table.replace, table.append):
        with pytest.raises(SPARK_ERRORS):
            write(failing_df)
    assert (table.steps(), ids(table.read())) == ([0], [0, 1])


def test_cleanup_removes_only_versions_written_by_the_same_run(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    StoredTable(spark, str(tmp_path)).replace(spark.range(1))
    table = StoredTable(spark, str(tmp_path))
    versions = table.folders()
    for _ in range(3):
        table.replace(table.read().select((col("id") + 1).alias("id")))
        versions += table.folders()
    assert ids(table.read()) == [3]
    assert [Path(version).exists() for version in versions] == [True, False, True, True]
    assert (tmp_path / "notes.txt").exists()


def test_upsert_results_are_unchanged_by_compaction(spark, frame, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = MergeOnReadTable(spark, str(tmp_path), sum_by_id, fan_in=2)
    for step in (0, 1, 1, 2, 2, 3):
        table.upsert(frame("id int, n long", (7, 1), (7, 1)), step)
        assert_same_rows(table.read(), [(7, 2 * step + 2)])
        assert len(table.changes.folders()) <= 2


def test_tiered_compaction_resumes_across_runs(spark, tmp_path):
    for step in range(14):
        table = MergeOnReadTable(spark, str(tmp_path), sort_by=["id"], fan_in=3)
        table.upsert(spark.range(step, step + 1, numPartitions=1), step)
    tiers = [ids(spark.read.parquet(folder)) for folder in table.changes.folders()]
    assert tiers == [list(range(9)), [9, 10, 11], [12], [13]]
    assert ids(table.read(before=11)) == list(range(11))


def test_deleting_superseded_folders_preserves_last_two_versions(spark, tmp_path):
    (tmp_path / "notes").mkdir()
    for run in range(4):
        StoredTable(spark, str(tmp_path)).replace(spark.range(run, run + 1))
    table = StoredTable(spark, str(tmp_path))
    for folder in table.superseded_folders():
        shutil.rmtree(folder)
    assert len(list(tmp_path.glob("*-full-*"))) == 2 and (tmp_path / "notes").exists()
    assert (ids(table.read()), ids(table.read(before=3))) == ([3], [2])
    assert table.superseded_folders() == []


def test_multi_table_writes_commit_atomically(spark, tmp_path):
    def read_committed_ids() -> list[list[int]]:
        return [ids(StoredTable(spark, str(tmp_path / name)).read()) for name in "ab"]

    first, second = (StoredTable(spark, str(tmp_path / name)) for name in "ab")
    for table in (first, second):
        table.replace(spark.range(1))
    with pytest.raises(KeyboardInterrupt), StoredTable.together(first, second):
        first.replace(spark.range(2))
        raise KeyboardInterrupt
    with StoredTable.together(first, second):
        first.replace(spark.range(3))
        second.append(spark.range(1, 3))
        assert read_committed_ids() == [[0], [0]]
    assert read_committed_ids() == [[0, 1, 2], [0, 1, 2]]


def test_dataframe_cached_by_caller_is_not_unpersisted(spark):
    df = spark.range(3).cache()
    with cached(df):
        pass
    assert df.storageLevel.useMemory
    df.unpersist()


def mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_folder_requires_checkpoint_dir_on_a_cluster():
    assert (
        get_shared_folder(mock_session("yarn", "hdfs:///shared/")) == "hdfs:///shared"
    )
    assert Path(get_shared_folder(mock_session("local[2]", None))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session("yarn", None))
