"""Ledger reconciliation jobs: cell diffs, control totals, missing ranges and running balances."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    when,
)

from tieout.functions.logic import all_of, key_is_complete
from tieout.functions.tolerance import (
    absolute_tolerance,
    ignoring_case_and_padding,
    time_tolerance,
    relative_tolerance,
)
from tieout.jobs.tables import (
    ACCOUNT_KEY,
    POSTING_KEY,
    POSTING_VALUE_COLUMNS,
    money_total,
    read_table_pair,
    with_legacy_names,
)
from tieout.operators.content import content_mismatches_with_tolerance
from tieout.operators.differences import (
    diff_cells,
    count_rows_by_value,
    diff_rows_without_key,
    find_rekeyed_rows,
)
from tieout.operators.pairing import SOURCE_ROWS, union_sides
from tieout.operators.profiles import find_mismatched_time_slices
from tieout.operators.sequences import running_total, find_consecutive_runs

POSTING_TOLERANCES = {
    "posted_ts": time_tolerance(timedelta(seconds=1)),
    "posting_type": ignoring_case_and_padding,
    "amount": absolute_tolerance(Decimal("0.01")),
    "currency_code": ignoring_case_and_padding,
    "fx_rate": relative_tolerance(1e-6),
    "memo": ignoring_case_and_padding,
}


def posting_cell_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each differing cell of the paired postings with its legacy and target values."""
    legacy, target = read_table_pair(spark, data_dir, "postings")
    return with_legacy_names(diff_cells(legacy, target, POSTING_KEY))


def tolerant_posting_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List mismatched postings, ignoring rounding, sub-second, padding and case differences."""
    legacy, target = read_table_pair(spark, data_dir, "postings")
    mismatches = content_mismatches_with_tolerance(
        legacy, target, POSTING_KEY, POSTING_TOLERANCES
    )
    return mismatches.withColumn(
        "differing_columns", array_join("differing_columns", ",")
    )


def keyless_posting_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ledgers as multisets of rows, for when the sequence number is unreliable.

    Lists each combination of account and values whose row count differs between the sides.
    Duplicates are counted, so the result is empty exactly when the ledgers contain the same rows.
    """
    legacy, target = read_table_pair(spark, data_dir, "postings")
    return with_legacy_names(
        diff_rows_without_key(legacy, target, [ACCOUNT_KEY, *POSTING_VALUE_COLUMNS])
    )


def rekeyed_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the postings that were loaded with the correct values but a wrong or null key.

    The key checks report these as missing, extra or changed, although only their key needs fixing.
    If identical postings have several source or target keys, the lowest candidate key is returned,
    and ``n_departed`` and ``n_candidates`` give the source and target key counts.
    """
    rekeyed = find_rekeyed_rows(
        *read_table_pair(spark, data_dir, "postings"),
        POSTING_KEY,
        POSTING_VALUE_COLUMNS,
    )
    key_columns = [
        f"{side}_{name}" for side in ("legacy", "target") for name in POSTING_KEY
    ]
    count_columns = ["n_departed", "n_candidates"]
    return rekeyed.select("source_key.*", "target_key.*", *count_columns).toDF(
        *key_columns, *count_columns
    )


def differing_time_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days, hours and minutes in which the ledgers differ, so they can be reloaded.

    A slice differs if its postings do, even when the counts match. Legacy rows are deduplicated.
    """
    legacy, target = read_table_pair(spark, data_dir, "postings")
    row_counts = count_rows_by_value(
        legacy, target, [*POSTING_KEY, *POSTING_VALUE_COLUMNS]
    )
    deduplicated_counts = row_counts.withColumn(SOURCE_ROWS, least(SOURCE_ROWS, lit(1)))
    return with_legacy_names(
        find_mismatched_time_slices(deduplicated_counts, "posted_ts")
    )


def daily_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts, debits and credits per day and currency. Legacy rows are deduplicated.

    A null day or currency forms its own group, so every row is included in the totals.
    """
    legacy, target = read_table_pair(spark, data_dir, "postings")
    entry_columns = [
        col("posted_ts").cast("date").alias("posted_date"),
        "currency_code",
        "amount",
    ]
    entries = union_sides(
        legacy.select(*POSTING_KEY, *entry_columns).distinct().drop(*POSTING_KEY),
        target.select(*entry_columns),
        ["posted_date", "currency_code"],
    )
    metrics = {}
    for name, side in (("legacy", col("src")), ("target", col("tgt"))):
        amount = side["amount"]
        metrics[name] = {
            "rows": count(side),
            "debits": money_total(when(amount > 0, amount)),
            "credits": money_total(when(amount < 0, amount)),
        }
    legacy_metrics, target_metrics = metrics.values()
    return entries.groupBy("posted_date", "currency_code").agg(
        *[
            metrics[side][metric].alias(f"{side}_{metric}")
            for metric in legacy_metrics
            for side in metrics
        ],
        all_of(
            legacy_metrics[metric] == target_metrics[metric]
            for metric in legacy_metrics
        ).alias("balanced"),
    )


def missing_posting_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group missing postings into consecutive runs per account, each a range to reload.

    A run ends only at a posting present in the target, not at a gap in the source sequence.
    """
    legacy, target = read_table_pair(spark, data_dir, "postings")
    postings = (
        union_sides(
            legacy.select(*POSTING_KEY, "posted_ts", "amount"),
            target.select(*POSTING_KEY).filter(key_is_complete(POSTING_KEY)),
            POSTING_KEY,
        )
        .groupBy(*POSTING_KEY)
        .agg(
            F.max("src.posted_ts").alias("posted_ts"),
            F.max("src.amount").alias("amount"),
            (count("src") > 0).alias("in_legacy"),
            (count("tgt") == 0).alias("missing"),
        )
        .filter("in_legacy")
    )
    measures = {
        "first_seq": (col("posting_seq"), F.min),
        "last_seq": (col("posting_seq"), F.max),
        "n_postings": (lit(1), F.sum),
        "first_posted_ts": (col("posted_ts"), F.min),
        "last_posted_ts": (col("posted_ts"), F.max),
        "lost_amount": (col("amount"), money_total),
    }
    return find_consecutive_runs(
        postings, ACCOUNT_KEY, "posting_seq", col("missing"), measures
    )


def running_total_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where each account's running totals first diverge, and their largest and final gaps.

    The gap at a sequence number is the target running total minus the legacy running total. Only
    accounts with a nonzero gap at some point are listed; a ``final_gap`` of 0 means that later
    errors offset it.
    """
    legacy, target = (
        df.select(*POSTING_KEY, "amount").filter(key_is_complete(POSTING_KEY))
        for df in read_table_pair(spark, data_dir, "postings")
    )
    zero = lit(0)
    # Legacy rows with the same key are exact duplicates and count once; all target rows are summed.
    delta = coalesce(F.sum("tgt.amount"), zero) - coalesce(F.max("src.amount"), zero)
    deltas = (
        union_sides(legacy, target, POSTING_KEY)
        .groupBy(*POSTING_KEY)
        .agg(delta.alias("step"))
    )
    has_gap = col("gap") != 0
    return (
        running_total(deltas, ACCOUNT_KEY, "posting_seq", "step", "gap")
        .groupBy(ACCOUNT_KEY)
        .agg(
            F.min(when(has_gap, col("posting_seq"))).alias("first_break_seq"),
            count_if(has_gap).alias("n_broken"),
            F.max(F.abs("gap")).cast("decimal(38,4)").alias("largest_gap"),
            money_total("step").alias("final_gap"),
        )
        .filter(col("n_broken") > 0)
    )
