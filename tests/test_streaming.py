"""Streams that arrive in pieces and out of order, and are stopped halfway through a batch."""

import random
import re
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    has_cached_tables,
    setting,
    sql_rows,
    written_plans,
)
from tieout import StoredTable
from tieout.jobs import streams, streams_sql
from tieout.jobs.tables import (
    POSTING_KEY,
    POSTING_VALUE_COLUMNS,
    read_table,
    table_path,
)
from tieout.sources.files import Folder
from tieout.sources.readers import BYTES_PER_BATCH, load_stream
from tieout.streaming.matching import ArrivalMatcher
from tieout.streaming.progress import ProgressTracker
from tieout.streaming.replays import ReplayDeduplicator
from tieout.streaming.runner import start

# Each job's SQL, the tables that it streams, and the table after whose write it is stopped.
STREAMS = {
    streams.stream_validate_loads: (
        streams_sql.LOAD_ALERTS,
        ["target_accounts"],
        "alerts",
    ),
    streams.stream_match_postings: (
        streams_sql.POSTING_MATCHES,
        ["legacy_postings", "target_postings"],
        "waiting",
    ),
    streams.stream_hourly_mismatch_rate: (
        streams_sql.HOURLY_MISMATCH_RATES,
        ["target_postings"],
        "hours",
    ),
    streams.stream_drop_replayed_postings: (
        streams_sql.DISTINCT_POSTING_TOTALS,
        ["target_postings"],
        "kept",
    ),
    streams.stream_backfill_changes: (
        streams_sql.CURRENT_ACCOUNTS,
        ["account_changes"],
        "current",
    ),
    streams.stream_migration_progress: (
        streams_sql.MIGRATION_PROGRESS,
        ["target_accounts"],
        "seen",
    ),
}


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_a_stream_resumes_without_losing_or_doubling_rows(spark, tmp_path, job):
    statement, streamed, last_written = STREAMS[job]
    data = tmp_path / "data"
    output = str(tmp_path / "output")
    tables = made_up_tables.generate_edge_case_tables(seed=11)
    for name, rows in tables.items():
        random.Random(name).shuffle(rows)
        if name not in streamed:
            made_up_tables.write_file(data, name, rows)

    def deliver(part: int) -> None:
        for name in streamed:
            made_up_tables.write_file(data, name, tables[name][part::3], part)

    create = Folder.create

    def create_then_stop(self, name, text=""):
        create(self, name, text)
        if f"/{last_written}/_commits/" in self.path_of(name):
            raise RuntimeError("stopped")

    deliver(0)
    assert_matches_sql(job(spark, str(data), output), str(data), statement)
    deliver(1)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "create", create_then_stop)
        job(spark, str(data), output)
    deliver(2)
    assert_matches_sql(job(spark, str(data), output), str(data), statement)
    assert not has_cached_tables(spark)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_a_backlog_is_committed_batch_by_batch_in_few_folders(spark, tmp_path, job):
    statement, streamed, _ = STREAMS[job]
    n_files = 18 if job is streams.stream_drop_replayed_postings else 5
    data = tmp_path / "data"
    output = tmp_path / "output"
    for name, rows in made_up_tables.generate_edge_case_tables(seed=12).items():
        random.Random(name).shuffle(rows)
        n_parts = n_files if name in streamed else 1
        for part in range(n_parts):
            made_up_tables.write_file(data, name, rows[part::n_parts], part)

    with setting(spark, BYTES_PER_BATCH, "1"):
        assert_matches_sql(job(spark, str(data), str(output)), str(data), statement)
    for commits in output.glob("*/_commits"):
        table = StoredTable(spark, str(commits.parent))
        assert len(table.steps()) == n_files
        assert len(list(commits.parent.glob("0*"))) <= 3


def get_pushed_state_filters(plans: list[str], table: str) -> list[str]:
    """The filters that were pushed into scans of a stored table."""
    pattern = rf"Location: .*/{table}/0.*\nPushedFilters: (.*)"
    return [filters for plan in plans for filters in re.findall(pattern, plan)]


def test_matching_reads_only_the_days_within_the_deadline(spark, frame, tmp_path):
    schema = "id int, is_source boolean, moment timestamp_ntz, value int"
    matcher = ArrivalMatcher(spark, "id", timedelta(hours=24), str(tmp_path))
    noon = {day: datetime(2025, 3, day, 12) for day in (1, 8, 9, 20, 21)}
    first = [(1, True, noon[1], 0), (2, True, noon[8], 0), (3, False, noon[21], 0)]
    matcher.process(frame(schema, *first), 0)
    with written_plans(spark) as plans:
        later = [(1, False, noon[9], 0), (2, False, noon[9], 0), (3, True, noon[20], 1)]
        matcher.process(frame(schema, *later), 1)

    outcomes = matcher.outcomes().select("id", "value_agrees")
    assert_same_rows(outcomes, [(1, None), (2, True), (3, False)])
    for table, bounds in (
        ("outcomes", ("03-08", "03-09")),
        ("waiting", ("03-20", "03-21")),
    ):
        pushed = get_pushed_state_filters(plans, table)
        assert pushed and all(day in filters for filters in pushed for day in bounds)


def test_arrivals_stop_waiting_once_they_are_matched(spark, frame, tmp_path):
    schema = "id int, is_source boolean, moment timestamp_ntz, value int"
    matcher = ArrivalMatcher(spark, "id", timedelta(hours=24), str(tmp_path))
    noon = datetime(2025, 3, 1, 12)
    event = (1, True, noon, None)
    arrival = (1, False, noon, None)
    stray = (2, False, noon, 0)
    for step, rows in enumerate(
        [[arrival, arrival, stray], [arrival], [event], [event]]
    ):
        matcher.process(frame(schema, *rows), step)

    assert_same_rows(matcher.outcomes().select("id", "value_agrees"), [(1, True)])
    assert_same_rows(
        StoredTable(spark, f"{tmp_path}/waiting").read().select("id"), [(2,)]
    )


def test_progress_reads_only_the_keys_seen_in_the_range_of_a_batch(
    spark, frame, tmp_path
):
    schema = "team int, id int, at int"
    source = frame(schema, (1, 1, 0), (2, 7, 0))
    tracker = ProgressTracker(source, "team", "id", "at", str(tmp_path))
    tracker.process(frame(schema, (1, 1, 0)), 0)
    with written_plans(spark) as plans:
        tracker.process(frame(schema, (2, 7, 1), (2, 9, 1)), 1)
    assert_same_rows(tracker.progress(), [(1, 1, 1, 0, 0), (2, 1, 1, 1, 1)])
    pushed = get_pushed_state_filters(plans, "seen")
    assert pushed and all(
        "Equal(team,2)" in each and "Equal(id,7)" in each for each in pushed
    )


def test_a_consumer_can_be_left_running(spark, odd_dir, tmp_path):
    replays = ReplayDeduplicator(
        spark, POSTING_KEY, POSTING_VALUE_COLUMNS, "posted_ts", str(tmp_path)
    )
    feed = load_stream(spark, table_path(odd_dir, "target_postings"), files_per_batch=1)
    query = start(feed, replays, interval="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    postings = read_table(spark, odd_dir, "target_postings")
    keyed = postings.dropna(subset=list(POSTING_KEY))
    assert_same_rows(replays.kept(), keyed.drop("loaded_ts").distinct())
    assert_same_rows(replays.quarantined(), postings.exceptAll(keyed))


def test_a_table_with_a_folder_per_portfolio_can_be_streamed(spark, odd_dir, tmp_path):
    for name in ("legacy_accounts", "target_accounts", "portfolios"):
        few = read_table(spark, odd_dir, name).filter("portfolio_id <= 3")
        few.write.partitionBy("portfolio_id").parquet(table_path(str(tmp_path), name))
    expected = sql_rows(
        odd_dir, f"FROM ({streams_sql.MIGRATION_PROGRESS}) WHERE portfolio_id <= 3"
    )
    assert_same_rows(streams.stream_migration_progress(spark, str(tmp_path)), expected)


def test_replays_without_a_time_are_recognised(spark, frame, tmp_path):
    replays = ReplayDeduplicator(spark, "id", ["at"], "at", str(tmp_path))
    rows = [(1, None), (1, datetime(2025, 3, 1))]
    replays.process(frame("id int, at timestamp_ntz", *rows), 0)
    replays.process(frame("id int, at timestamp_ntz", (1, None), (2, None)), 1)
    assert_same_rows(replays.kept(), [*rows, (2, None)])
