"""Deduplicate rows that a stream delivers more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull

from tieout.functions.logic import key_is_complete
from tieout.functions.names import Key, key_names, quoted_col, quote_all
from tieout.operators.skew import prefilter_by_keys
from tieout.sources.stored import MergeOnReadTable

_DAY = "event_date"


class ReplayDeduplicator:
    """Deduplicates rows across micro-batches, no matter how late a replay arrives.

    Rows are duplicates if they match on the key and ``value_columns``. Rows with a null in any key
    column go to a quarantine table. ``time_column`` must be one of ``value_columns``: a replay has
    the same timestamp as the original, so each batch is compared only with stored rows in its date
    range.
    """

    def __init__(
        self,
        spark: SparkSession,
        key: Key,
        value_columns: Sequence[str],
        time_column: str,
        folder: str,
    ):
        if time_column not in value_columns:
            raise ValueError(
                f"{time_column} must be one of the values that identify a row"
            )
        self.folder = folder
        self._key = key_names(key)
        self._identity = [*self._key, *value_columns]
        self._time_column = time_column
        self._kept = MergeOnReadTable(
            spark, f"{folder}/kept", sort_by=[_DAY, *self._key]
        )
        self._quarantine = MergeOnReadTable(spark, f"{folder}/quarantine")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Store the previously unseen rows of one micro-batch."""
        has_complete_key = key_is_complete(self._key)
        self._quarantine.upsert(batch.filter(~has_complete_key), batch_id)

        event_date = quoted_col(self._time_column).cast("date").alias(_DAY)
        valid_rows = batch.filter(has_complete_key).select(
            *quote_all(self._identity), event_date
        )
        new_rows = valid_rows.distinct()
        if (seen_rows := self._kept.changes_before(batch_id)) is not None:
            n_rows, min_date, max_date = valid_rows.agg(
                count("*"), F.min(_DAY), F.max(_DAY)
            ).first()
            seen_rows = seen_rows.filter(
                col(_DAY).between(min_date, max_date) | isnull(_DAY)
            )
            new_rows = new_rows.subtract(
                prefilter_by_keys(seen_rows, valid_rows, self._key, n_rows)
            )
        self._kept.upsert(new_rows, batch_id)

    def kept(self) -> DataFrame:
        """Return the key and value columns of all deduplicated rows so far."""
        return self._kept.read().drop(_DAY)

    def quarantined(self) -> DataFrame:
        """Return the rows with a null in any key column, with all their original columns."""
        return self._quarantine.read()
