"""Validate incoming target rows against the source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from tieout.functions.logic import key_is_complete
from tieout.functions.names import quoted_col, quote_all
from tieout.functions.times import truncate_timestamp
from tieout.operators.pairing import SOURCE_ROWS
from tieout.plans.comparison import Comparison
from tieout.sources.stored import MergeOnReadTable
from tieout.streaming.batches import FAILED_STAGE, check_batch


class LoadValidator:
    """Appends an alert for each incoming row that fails validation.

    The first applicable reason is reported, in this order: ``null_key``, ``extra``, ``ambiguous``
    (duplicate key in the source), ``content``, ``rule``.
    """

    def __init__(
        self,
        source: DataFrame,
        plan: Comparison,
        folder: str,
        carry: Sequence[str] = (),
    ):
        self.folder = folder
        self._carry = list(carry)
        self._source = source
        self._plan = plan
        self._alerts = MergeOnReadTable(source.sparkSession, f"{folder}/alerts")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Validate one micro-batch of target rows."""
        key_columns = self._plan.key
        reason = (
            when(~key_is_complete(key_columns), "null_key")
            .when(isnull(SOURCE_ROWS), "extra")
            .when(col(SOURCE_ROWS) > 1, "ambiguous")
            .otherwise(col(FAILED_STAGE))
        )
        results = check_batch(self._source, batch, self._plan, self._carry).select(
            *quote_all([*key_columns, *self._carry]), reason.alias("reason")
        )
        self._alerts.upsert(results.filter(isnotnull("reason")), batch_id)

    def alerts(self) -> DataFrame:
        """Return the key, passthrough (``carry``) columns and ``reason`` of each invalid row so far."""
        return self._alerts.read()


class HourlyMismatchMonitor:
    """Counts incoming rows that are missing from or differ from the source, per event-time hour.

    Source rows that share a key must be exact duplicates. Rows with a null timestamp are excluded.
    """

    _COUNTS = ("n_rows", "n_unknown", "n_different")

    def __init__(
        self, source: DataFrame, plan: Comparison, time_column: str, folder: str
    ):
        self.folder = folder
        self._time_column = time_column
        self._source = source
        self._plan = plan
        self._hours = MergeOnReadTable(
            source.sparkSession, f"{folder}/hours", self._add_up, fan_in=1
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Update the hourly counts with one micro-batch, no matter how late its rows arrive."""
        event_time = quoted_col(self._time_column)
        timestamped_rows = batch.filter(isnotnull(event_time))
        counts = check_batch(
            self._source, timestamped_rows, self._plan, [self._time_column]
        ).select(
            truncate_timestamp("hour", event_time).alias("hour_start"),
            lit(1).alias("n_rows"),
            isnull(SOURCE_ROWS).cast("int").alias("n_unknown"),
            isnotnull(FAILED_STAGE).cast("int").alias("n_different"),
        )
        self._hours.upsert(self._add_up(counts), batch_id)

    def rates(self) -> DataFrame:
        """Return ``hour_start, n_rows, n_unknown, n_different, mismatch_rate`` for each hour so far."""
        return self._hours.read()

    def _add_up(self, counts: DataFrame) -> DataFrame:
        mismatch_rate = (F.sum("n_unknown") + F.sum("n_different")) / F.sum("n_rows")
        return counts.groupBy("hour_start").agg(
            *[F.sum(name).alias(name) for name in self._COUNTS],
            mismatch_rate.alias("mismatch_rate"),
        )
