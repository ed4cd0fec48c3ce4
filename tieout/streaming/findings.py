"""Incrementally update open findings by load date, without revalidating the whole table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    first,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from tieout.functions.names import quoted_col, quote_all
from tieout.operators.pairing import SOURCE_ROWS
from tieout.operators.versions import get_latest_rows
from tieout.plans.comparison import Comparison
from tieout.sources.readers import create_literal_table
from tieout.sources.stored import MergeOnReadTable, StoredTable
from tieout.sources.workspace import cached
from tieout.streaming.batches import FAILED_STAGE, check_batch

_DAILY_LOG_SCHEMA = (
    "load_date date, n_checked long, n_opened long, n_closed long, n_open long"
)


class FindingsTracker:
    """Tracks keys whose latest target rows fail validation, with a daily log of changes.

    Only keys that appear exactly once in the source are validated. A key fails if any row with its
    latest load timestamp fails a content or rule check.

    The last logged day may have been only partially loaded when it was validated, so every run
    reprocesses it. To support this, each finding records whether its key was failing before its
    load date.
    """

    def __init__(
        self, source: DataFrame, plan: Comparison, time_column: str, folder: str
    ):
        self._spark = source.sparkSession
        self._key = plan.key
        self._time_column = time_column
        self._source = source
        self._plan = plan
        self._log = StoredTable(self._spark, f"{folder}/days")
        self._findings = MergeOnReadTable(
            self._spark,
            f"{folder}/findings",
            lambda changes: get_latest_rows(changes, self._key, ["load_date", "run"]),
        )

    def daily_log(self) -> DataFrame:
        """Return ``load_date, n_checked, n_opened, n_closed, n_open`` for each logged day."""
        return (
            self._log.read()
            if self._log.steps()
            else create_literal_table(self._spark, [], _DAILY_LOG_SCHEMA)
        )

    def open_findings(self) -> DataFrame:
        """Return ``key, load_date, reason`` for keys that fail as of the last logged day."""
        return (
            self._findings.read()
            .filter(isnotnull("reason"))
            .drop("failed_before", "run")
        )

    def catch_up(self, target: DataFrame, end_date: date | None = None) -> None:
        """Validate rows loaded from the last logged day through ``end_date``, inclusive.

        A multi-day backlog is processed in one pass. The result does not depend on how loads are
        split across runs, and the findings and log are updated atomically.
        """
        log_rows = sorted(self.daily_log().collect())
        resume_date = log_rows.pop().load_date if log_rows else None
        if resume_date and end_date and end_date < resume_date:
            return
        date_col = quoted_col(self._time_column).cast("date")
        target = target.filter(date_col <= end_date) if end_date else target
        states = self._daily_states(
            target.filter(date_col >= resume_date) if resume_date else target
        )
        if resume_date:
            states = states.unionByName(
                self._states_before(resume_date), allowMissingColumns=True
            )

        # Each key has at most one row per day, preceded by a null-dated row if its prior state
        # was loaded from the findings table.
        key_window = Window.partitionBy(*quote_all(self._key)).orderBy("load_date")
        is_failing = col("fails")
        was_failing = col("failed_before")
        transitions = states.withColumns(
            {
                "failed_before": lag(is_failing, default=False).over(key_window),
                "is_registered": isnull(first("load_date").over(key_window)),
            }
        )
        with cached(transitions.filter(isnotnull("load_date"))) as checked:
            daily_counts = checked.groupBy("load_date").agg(
                count("*"),
                count_if(is_failing & ~was_failing),
                count_if(was_failing & ~is_failing),
            )
            n_open = log_rows[-1].n_open if log_rows else 0
            for load_date, n_checked, n_opened, n_closed in sorted(
                daily_counts.collect()
            ):
                n_open += n_opened - n_closed
                log_rows.append((load_date, n_checked, n_opened, n_closed, n_open))

            run_id = self._log.next_step()
            changes = checked.filter(is_failing | was_failing | col("is_registered"))
            changes = changes.drop("fails", "is_registered").withColumn(
                "run", lit(run_id)
            )
            with StoredTable.together(self._findings.changes, self._log):
                self._findings.upsert(changes, run_id)
                self._log.replace(
                    create_literal_table(self._spark, log_rows, _DAILY_LOG_SCHEMA),
                    run_id,
                )

    def _states_before(self, resume_date: date) -> DataFrame:
        """Return ``key, fails`` as of just before ``resume_date``, the last logged day.

        Only includes keys whose finding is open or was updated on that day.
        """
        on_resume_date = col("load_date") == resume_date
        is_open = isnotnull("reason")
        was_failing = (
            when(on_resume_date, col("failed_before")).otherwise(is_open).alias("fails")
        )
        relevant_findings = self._findings.read().filter(on_resume_date | is_open)
        return relevant_findings.select(*quote_all(self._key), was_failing)

    def _daily_states(self, target: DataFrame) -> DataFrame:
        """Return the latest state per key and load date as ``key, load_date, reason, fails``."""
        load_time = quoted_col(self._time_column)
        # Nulls sort first, so a failing row takes precedence when timestamps tie.
        latest_result = F.max(struct(load_time, FAILED_STAGE))
        timestamped_rows = target.filter(isnotnull(load_time))
        return (
            check_batch(self._source, timestamped_rows, self._plan, [self._time_column])
            .filter(col(SOURCE_ROWS) == 1)
            .groupBy(*quote_all(self._key), load_time.cast("date").alias("load_date"))
            .agg(latest_result[FAILED_STAGE].alias("reason"))
            .withColumn("fails", isnotnull("reason"))
        )
