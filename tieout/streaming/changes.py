"""Keep a migrated table up to date from the source's change data capture (CDC) feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tieout.functions.names import Key
from tieout.operators.rules import backfill
from tieout.operators.versions import get_latest_rows
from tieout.plans.rule import BackfillRule
from tieout.sources.stored import MergeOnReadTable


class ChangeMigrator:
    """Applies a backfill rule and upserts the latest change for each key into a stored table.

    The latest change is determined by ``order_by``, not arrival order. Deletes are retained as
    tombstones, so an older, late-arriving change cannot restore a deleted row.
    """

    def __init__(
        self,
        spark: SparkSession,
        key: Key,
        order_by: Sequence[str],
        is_delete: Column,
        rule: BackfillRule,
        folder: str,
    ):
        self.folder = folder
        self._key = key
        self._order_by = order_by
        self._is_delete = is_delete
        self._rule = rule
        self._table = MergeOnReadTable(spark, f"{folder}/current", self._last_changes)

    def process(self, batch: DataFrame, step: int) -> None:
        """Migrate and merge one micro-batch of changes."""
        migrated_df = backfill(batch, self._rule, "rule_case").drop(
            self._rule.derive_from
        )
        self._table.upsert(migrated_df, step)

    def current(self) -> DataFrame:
        """Return the latest migrated row and its ``rule_case`` for each non-deleted key."""
        return self._table.read().filter(~self._is_delete)

    def _last_changes(self, changes: DataFrame) -> DataFrame:
        return get_latest_rows(changes, self._key, self._order_by)
