"""Match two streams to check that each source event reaches the target on time and unchanged."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tieout.functions.logic import key_is_complete
from tieout.functions.names import Key, key_names, quoted_col, quote_all
from tieout.functions.times import interval_literal
from tieout.operators.skew import find_hot_keys_if_large, salted_join, prefilter_by_keys
from tieout.sources.stored import MergeOnReadTable
from tieout.sources.workspace import cached

_SENT_DAY = "sent_date"
_ARRIVAL_DAY = "arrival_date"
_BALANCE = "balance"
_EVENT_COLUMNS = ("sent_at", "sent_value", _SENT_DAY)


class ArrivalMatcher:
    """Maintains one match outcome per source key, regardless of which stream delivers first.

    A target arrival matches the source event with the same key if it occurs within ``deadline``
    after the event, both bounds inclusive. Source events that share a key must be exact duplicates.
    If an arrival's event is known, the arrival is merged into the outcome and discarded; otherwise
    it is buffered. Both tables are sorted by date, and each batch reads only the dates within the
    deadline of its own rows.

    When the event for a buffered arrival is found, the arrival is written again with its balance
    negated. The two rows cancel out at their next compaction, so matched arrivals do not accumulate.
    """

    def __init__(self, spark: SparkSession, key: Key, deadline: timedelta, folder: str):
        self.folder = folder
        self._key = key_names(key)
        self._deadline = deadline
        self._outcomes = MergeOnReadTable(
            spark, f"{folder}/outcomes", self._best_outcome, [_SENT_DAY]
        )
        self._waiting = MergeOnReadTable(
            spark, f"{folder}/waiting", _get_nonzero_balances, [_ARRIVAL_DAY]
        )

    def feed(
        self,
        source: DataFrame,
        source_time_column: str,
        target: DataFrame,
        target_time_column: str,
        value: str,
    ) -> DataFrame:
        """Union both streams' key, time and value columns into the input for :meth:`process`."""

        def normalize_stream(
            stream: DataFrame, time_column: str, is_source: bool
        ) -> DataFrame:
            return stream.filter(key_is_complete(self._key)).select(
                *quote_all(self._key),
                lit(is_source).alias("is_source"),
                quoted_col(time_column).alias("moment"),
                quoted_col(value).alias("value"),
            )

        return normalize_stream(source, source_time_column, True).union(
            normalize_stream(target, target_time_column, False)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Create an outcome for each new event and match arrivals against known events."""
        key_columns = quote_all(self._key)
        event_time = col("moment")
        events = batch.filter("is_source").select(
            *key_columns,
            event_time.alias("sent_at"),
            col("value").alias("sent_value"),
            event_time.cast("date").alias(_SENT_DAY),
        )
        new_arrivals = batch.filter(~col("is_source")).select(
            *key_columns,
            event_time,
            "value",
            event_time.cast("date").alias(_ARRIVAL_DAY),
            lit(1).alias(_BALANCE),
        )
        arrivals = new_arrivals.withColumn("is_fresh", lit(True))
        known_events = events

        event_stats, arrival_stats = self._reach(batch)
        if (buffered := self._waiting.changes_before(batch_id)) is not None:
            buffered = buffered.filter(
                col(_ARRIVAL_DAY).between(event_stats.first_day, event_stats.last_day)
            )
            buffered = prefilter_by_keys(
                buffered, events, self._key, event_stats.n_rows
            )
            arrivals = arrivals.unionByName(buffered, allowMissingColumns=True)
        if (prior_events := self._outcomes.changes_before(batch_id)) is not None:
            prior_events = prior_events.filter(
                col(_SENT_DAY).between(arrival_stats.first_day, arrival_stats.last_day)
            )
            prior_events = prefilter_by_keys(
                prior_events.select(*key_columns, *_EVENT_COLUMNS),
                new_arrivals,
                self._key,
                arrival_stats.n_rows,
            )
            known_events = events.unionByName(prior_events)

        known_events = known_events.groupBy(*key_columns).agg(
            *[F.max(name).alias(name) for name in _EVENT_COLUMNS]
        )
        hot_keys = find_hot_keys_if_large(
            arrivals, self._key, event_stats.n_rows + arrival_stats.n_rows
        )
        sent_at = col("sent_at")
        is_on_time = event_time.between(
            sent_at, sent_at + interval_literal(self._deadline)
        )
        with cached(
            salted_join(arrivals, known_events, self._key, hot=hot_keys)
        ) as joined:
            should_buffer = col("is_fresh") & isnull(sent_at)
            should_retract = isnull("is_fresh") & isnotnull(sent_at)
            balance = when(should_retract, -col(_BALANCE)).otherwise(col(_BALANCE))
            buffer_changes = joined.filter(should_buffer | should_retract).withColumn(
                _BALANCE, balance
            )
            self._waiting.upsert(
                buffer_changes.select(*quote_all(new_arrivals.columns)), batch_id
            )
            matches = joined.filter(is_on_time).select(
                *quote_all(events.columns),
                equal_null("value", "sent_value").alias("value_agrees"),
                event_time.alias("first_arrived_at"),
            )
            self._outcomes.upsert(
                matches.unionByName(events, allowMissingColumns=True), batch_id
            )

    def outcomes(self) -> DataFrame:
        """Return ``key, sent_at, sent_value, value_agrees, first_arrived_at`` per source key.

        The last two columns are null until there is an on-time arrival. ``value_agrees`` is true if
        any on-time arrival matches the source value.
        """
        return self._outcomes.read().drop(_SENT_DAY)

    def _reach(self, batch: DataFrame) -> Row:
        """Return the row count and date range of possible matches, for events and for arrivals."""
        event_time = col("moment")
        deadline = interval_literal(self._deadline)

        def build_stats(
            condition: Column, lower_bound: Column, upper_bound: Column
        ) -> Column:
            return struct(
                count_if(condition).alias("n_rows"),
                F.min(when(condition, lower_bound)).cast("date").alias("first_day"),
                F.max(when(condition, upper_bound)).cast("date").alias("last_day"),
            )

        is_source = col("is_source")
        return batch.agg(
            build_stats(is_source, event_time, event_time + deadline),
            build_stats(~is_source, event_time - deadline, event_time),
        ).first()

    def _best_outcome(self, outcomes: DataFrame) -> DataFrame:
        return outcomes.groupBy(*quote_all(self._key), *_EVENT_COLUMNS).agg(
            bool_or("value_agrees").alias("value_agrees"),
            F.min("first_arrived_at").alias("first_arrived_at"),
        )


def _get_nonzero_balances(waiting: DataFrame) -> DataFrame:
    arrival_columns = quote_all(waiting.drop(_BALANCE).columns)
    balances = waiting.groupBy(*arrival_columns).agg(F.sum(_BALANCE).alias(_BALANCE))
    return balances.filter(col(_BALANCE) != 0)
