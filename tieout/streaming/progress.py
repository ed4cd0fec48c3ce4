"""Track how many source keys in each group have reached the target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, isnull, lit

from tieout.functions.logic import key_is_complete
from tieout.functions.names import Key, key_names, quote, quote_all
from tieout.operators.skew import prefilter_by_keys
from tieout.sources.stored import MergeOnReadTable
from tieout.sources.workspace import cached
from tieout.streaming.batches import get_count_and_range_filter

_COUNTS = ("n_expected", "n_arrived", "n_unexpected")


class ProgressTracker:
    """Tracks distinct counts of expected, arrived and unexpected keys per group.

    Each key is counted under the group value in its own row. A batch adds only previously unseen
    keys, so duplicate rows have no effect. Reads of the source and of previously seen keys are
    limited to the batch's range of groups and keys.
    """

    def __init__(
        self, source: DataFrame, group: str, key: Key, time_column: str, folder: str
    ):
        spark = source.sparkSession
        self.folder = folder
        self._group = quote(group)
        self._member = [group, *key_names(key)]
        self._time_column = time_column
        self._expected = self._members(source)
        self._seen = MergeOnReadTable(spark, f"{folder}/seen", sort_by=self._member)
        self._progress = MergeOnReadTable(
            spark, f"{folder}/progress", self._add_up, fan_in=1
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Count the previously unseen keys in one micro-batch of target rows."""
        batch = batch.filter(key_is_complete(self._member))
        batch_keys = self._members(batch)
        n_rows, range_filter = get_count_and_range_filter(batch_keys, self._member)
        changes = batch.groupBy(self._group).agg(
            F.max(quote(self._time_column)).alias("last_arrival"),
            lit(0).alias("n_expected"),
        )
        new_keys = batch_keys.distinct()
        if (seen_keys := self._seen.changes_before(batch_id)) is not None:
            seen_keys = prefilter_by_keys(
                seen_keys.filter(range_filter), batch_keys, self._member, n_rows
            )
            new_keys = new_keys.join(seen_keys, self._member, "left_anti")
        else:
            initial_counts = self._expected.distinct().select(
                self._group, lit(1).alias("n_expected")
            )
            changes = changes.unionByName(initial_counts, allowMissingColumns=True)

        expected_keys = prefilter_by_keys(
            self._expected.filter(range_filter), batch_keys, self._member, n_rows
        )
        expected_keys = expected_keys.distinct().withColumn("expected", lit(True))
        with cached(new_keys):
            self._seen.upsert(new_keys, batch_id)
            arrival_counts = new_keys.join(expected_keys, self._member, "left").select(
                self._group,
                isnotnull("expected").cast("int").alias("n_arrived"),
                isnull("expected").cast("int").alias("n_unexpected"),
            )
            self._progress.upsert(
                changes.unionByName(arrival_counts, allowMissingColumns=True), batch_id
            )

    def progress(self) -> DataFrame:
        """Return ``n_expected, n_arrived, n_unexpected, last_arrival`` for each group."""
        return self._progress.read()

    def _members(self, df: DataFrame) -> DataFrame:
        return df.filter(key_is_complete(self._member)).select(*quote_all(self._member))

    def _add_up(self, changes: DataFrame) -> DataFrame:
        return changes.groupBy(self._group).agg(
            *[coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNTS],
            F.max("last_arrival").alias("last_arrival"),
        )
