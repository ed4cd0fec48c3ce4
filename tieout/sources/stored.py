"""Parquet tables with atomic commits, so an interrupted job never exposes a partial write.

Every write goes to a new folder and becomes visible only once its empty commit marker exists. No
folder is renamed or overwritten, so this is as safe on an object store as on HDFS, and a job may
read the table that it is replacing. Each table supports one writer at a time.

    <table>/0000000000-full-<id>/      full snapshot as of step 0
    <table>/0000000001-added-<id>/     rows appended by step 1
    <table>/0000000002-since1-<id>/    compacted rows of steps 1 and 2, replacing their own folders
    <table>/_commits/<folder name>     one marker for each committed step
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tieout.functions.names import quote_all
from tieout.sources.files import Folder

_COMMITS = "_commits"
_JOINT_COMMITS = "_joint_commits"
_SCHEMA = "_schema.json"
_FULL = "full"
_ADDED = "added"
_SINCE = "since"
_JOINT = "joint"


class _Part(NamedTuple):
    step: int
    kind: str
    name: str

    @property
    def first_step(self) -> float:
        """The earliest step whose rows this part contains or replaces."""
        if self.kind == _FULL:
            return -math.inf
        return self.step if self.kind == _ADDED else int(self.kind.removeprefix(_SINCE))


class StoredTable:
    """A versioned table that is updated in atomic, numbered steps.

    Writing an already committed step is a no-op. Jobs number their steps by micro-batch, wave or
    run, which makes retries idempotent. An instance sees the steps committed before it was
    created, plus its own writes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._joint_id: str | None = None
        self._parts: dict[int, _Part] = {}
        markers = self._folder.names_in(_COMMITS)
        has_transactions = any(_JOINT in name for name in markers)
        committed_ids = set(
            self._folder.names_in(f"../{_JOINT_COMMITS}") if has_transactions else ()
        )
        for name in markers:
            step, kind, write_id = name.rsplit("-", 2)
            if write_id in committed_ids or not write_id.startswith(_JOINT):
                self._parts.setdefault(int(step), _Part(int(step), kind, name))

    @staticmethod
    @contextmanager
    def together(*tables: StoredTable) -> Iterator[None]:
        """Commit the block's writes to ``tables`` as one transaction, or roll back on error.

        The tables must share a parent folder, where the transaction's commit marker is written.
        """
        transaction_id = _JOINT + uuid.uuid4().hex
        original_parts = [dict(table._parts) for table in tables]
        for table in tables:
            table._joint_id = transaction_id
        try:
            yield
            tables[0]._folder.create(f"../{_JOINT_COMMITS}/{transaction_id}")
        except BaseException:
            for table, parts in zip(tables, original_parts):
                table._parts = parts
            raise
        finally:
            for table in tables:
                table._joint_id = None

    def steps(self) -> list[int]:
        """Return the committed steps in ascending order."""
        return sorted(self._parts)

    def next_step(self) -> int:
        """Return the step number after the last committed one."""
        return max(self._parts, default=-1) + 1

    def folders(self, before: int | None = None) -> list[str]:
        """Return the Parquet folders that make up the table, for tools that read it directly."""
        return [self._folder.path_of(part.name) for part in self._live_parts(before)]

    def superseded_folders(self) -> list[str]:
        """Return the folders on disk that neither the current nor the previous version needs.

        They are safe to delete. Cleanup is left to the table's owner, since the library never
        deletes data written by an earlier run.
        """
        on_disk = set(self._folder.names_in("."))
        return [
            self._folder.path_of(name) for name in self._superseded() if name in on_disk
        ]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or the version preceding step ``before``."""
        parts = self._live_parts(before)
        if not parts:
            raise FileNotFoundError(
                f"nothing has been written to {self._folder.path} yet"
            )
        return self._read(parts)

    def append(self, rows: DataFrame, step: int | None = None) -> DataFrame:
        """Append ``rows`` at ``step`` (default: the next step) and read them back from storage."""
        return self._write(rows, step, _ADDED)

    def replace(
        self, rows: DataFrame, step: int | None = None, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table's contents with ``rows`` and read them back from storage.

        The previous version stays readable. Older versions are deleted if this instance wrote them.
        """
        return self._write(rows, step, _FULL, partition_by)

    def rewrite_since(
        self, first_step: int, transform: Callable[[DataFrame], DataFrame], step: int
    ) -> None:
        """Rewrite the rows added from ``first_step`` onward by applying ``transform`` to them."""
        live_parts = self._live_parts(before=step)
        recent_parts = [part for part in live_parts if part.step >= first_step]
        kind = (
            _FULL
            if recent_parts == live_parts
            else f"{_SINCE}{recent_parts[0].first_step}"
        )
        self._write(transform(self._read(recent_parts)), step, kind)

    def _read(self, parts: Sequence[_Part]) -> DataFrame:
        schema = json.loads(self._folder.read_text(f"{parts[-1].name}/{_SCHEMA}"))
        reader = self._spark.read.schema(StructType.fromJson(schema))
        return reader.parquet(*[self._folder.path_of(part.name) for part in parts])

    def _write(
        self,
        rows: DataFrame,
        step: int | None,
        kind: str,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        step = self.next_step() if step is None else step
        if step not in self._parts:
            name = f"{step:010d}-{kind}-{self._joint_id or uuid.uuid4().hex}"
            self._folder.write(name, rows, partition_by)
            self._folder.create(f"{name}/{_SCHEMA}", rows.schema.json())
            self._folder.create(f"{_COMMITS}/{name}")
            self._parts[step] = _Part(step, kind, name)
            for superseded_name in self._superseded():
                self._folder.discard(superseded_name)
        return self._read([self._parts[step]])

    def _live_parts(self, before: int | None) -> list[_Part]:
        parts: list[_Part] = []
        for step in reversed(self.steps()):
            if (before is None or step < before) and (
                not parts or step < parts[-1].first_step
            ):
                parts.append(self._parts[step])
        return parts[::-1]

    def _superseded(self) -> list[str]:
        retained_parts = {
            *self._live_parts(None),
            *self._live_parts(before=self.next_step() - 1),
        }
        return sorted(
            part.name for part in self._parts.values() if part not in retained_parts
        )


class MergeOnReadTable:
    """A stored table whose upsert cost scales with the size of the change, not the table.

    Changes are appended, and ``merge`` reduces any combination of them to one row per key; without
    it, the table is append-only. Compaction is tiered: ``fan_in`` folders of one tier become one of
    the next. After n steps, a row has been rewritten about log n times, and about log n folders are
    live. With ``fan_in=1`` the stored files are always fully merged, which suits small tables.

    Files are sorted by ``sort_by``, so filters on those columns can skip most files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        sort_by: Sequence[str] = (),
        fan_in: int = 4,
    ):
        self.changes = StoredTable(spark, path)
        self._merge = merge
        self._sort_by = quote_all(sort_by)
        self._fan_in = fan_in

    def upsert(self, rows: DataFrame, step: int) -> None:
        """Merge ``rows`` into the table, unless ``step`` is already committed."""
        steps = self.changes.steps()
        if step in steps:
            return
        n_prior_steps = self._steps_to_compact(len(steps) + 1) - 1
        if n_prior_steps == 0:
            rows = self._merge(rows)
            rows = rows.sortWithinPartitions(self._sort_by) if self._sort_by else rows
            self.changes.append(rows, step)
            return

        def compact(recent_df: DataFrame) -> DataFrame:
            merged_df = self._merge(recent_df.unionByName(rows))
            return merged_df.orderBy(self._sort_by) if self._sort_by else merged_df

        self.changes.rewrite_since(steps[-n_prior_steps], compact, step)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current merged table, or the version preceding step ``before``."""
        rows = self.changes.read(before)
        return rows if len(self.changes.folders(before)) == 1 else self._merge(rows)

    def changes_before(self, step: int) -> DataFrame | None:
        """Return the unmerged rows stored before ``step``, or None if no earlier step exists."""
        return self.changes.read(step) if self.changes.folders(step) else None

    def _steps_to_compact(self, n_steps: int) -> int:
        """Return the highest power of ``fan_in`` that divides ``n_steps``.

        With ``fan_in=1``, return ``n_steps`` so that all steps are compacted.
        """
        if self._fan_in == 1:
            return n_steps
        span = 1
        while n_steps % (span * self._fan_in) == 0:
            span *= self._fan_in
        return span
