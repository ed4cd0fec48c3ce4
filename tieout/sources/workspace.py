"""Scratch storage that survives executor loss.

Intermediate results are written to the shared folder configured in ``spark.checkpoint.dir``.
Only a local session without that setting falls back to a temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tieout.sources.files import Folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate results, accessible from every cluster node."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tieout-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_eagerly(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder for reuse without recomputation."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lost partitions are recomputed from their lineage.

    A DataFrame that the caller has already cached stays cached on exit.
    """
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


class ScratchSpace:
    """Stores one job's intermediate tables in a dedicated subfolder of the shared folder.

    Unlike a checkpoint, a Parquet table is compressed, supports column pruning and gives the
    planner accurate size statistics, so it is broadcast only if it really is small.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = Folder(spark, make_unique_path(spark, prefix))

    def table(self, name: str, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet and read them back from storage.

        Upstream shuffle files are cleaned up immediately, so a multi-step job only needs enough
        disk for its largest step rather than for all steps combined.
        """
        with _shuffle_cleanup_enabled(self._spark):
            self._folder.write(name, rows)
        return self._spark.read.schema(rows.schema).parquet(self._folder.path_of(name))

    def discard(self, *names: str) -> None:
        """Delete the named tables written by this instance. They must no longer be in use."""
        for name in names:
            self._folder.discard(name)


class IterationStore:
    """Materializes each state of an iterative job as a table in the shared folder.

    With checkpoints, the planner's size estimate for a repeated self-join would be squared on
    every iteration. Each state is deleted as soon as the next one is successfully written.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._scratch = ScratchSpace(spark, prefix)
        self._step = 0

    def advance(self, state: DataFrame) -> DataFrame:
        """Write the next state and read it back from storage."""
        self._step += 1
        materialized_df = self._scratch.table(str(self._step), state)
        self._scratch.discard(str(self._step - 1))
        return materialized_df


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF).lower() == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
