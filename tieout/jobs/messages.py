"""Ingest and reconcile the JSON messages in which the target publishes account assets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    first,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import ArrayType

from tieout.functions.equality import struct_array_equal
from tieout.jobs.tables import ACCOUNT_KEY, ASSET_SCHEMA, asset_metrics, read_table
from tieout.operators.messages import ACCEPTED, NO_RECORDS, parse_records
from tieout.operators.versions import get_latest_rows
from tieout.sources.stored import StoredTable
from tieout.sources.workspace import cached, make_unique_path


def ingest_asset_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate messages, write the valid ones with typed assets, and quarantine the rest.

    Returns every message with its status (``accepted``, ``malformed``, ``no_assets`` or
    ``bad_field``) and, if it was accepted, the count, total and latest timestamp of its assets.
    """
    base_dir = output_dir or make_unique_path(spark, "messages")
    messages = read_table(spark, data_dir, "asset_messages").distinct()
    parsed = parse_records(messages, "payload", "assets", ASSET_SCHEMA)
    is_valid = col("status") == ACCEPTED
    classified = parsed.replace(NO_RECORDS, "no_assets", "status").withColumn(
        "payload", when(~is_valid, col("payload"))
    )
    accepted_table, quarantine_table = (
        StoredTable(spark, f"{base_dir}/{name}") for name in ("accepted", "quarantine")
    )
    with cached(classified) as df, StoredTable.together(
        accepted_table, quarantine_table
    ):
        accepted = accepted_table.replace(
            df.filter(is_valid)
            .drop("payload", "status")
            .withColumnRenamed("records", "assets")
        )
        quarantined = quarantine_table.replace(df.filter(~is_valid).drop("records"))
    return accepted.select(
        "message_id",
        ACCOUNT_KEY,
        lit(ACCEPTED).alias("status"),
        *asset_metrics(),
        array_max("assets.assets_reported_utc_timestamp").alias("latest_reported_ts"),
    ).unionByName(
        quarantined.select("message_id", ACCOUNT_KEY, "status"),
        allowMissingColumns=True,
    )


def reconcile_asset_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each account's latest message matches the assets stored in the target.

    The status is the first that applies of ``unreadable``, ``no_account``, ``ambiguous`` (duplicate
    account key in the target), ``match`` and ``mismatch``.
    """
    messages = read_table(spark, data_dir, "asset_messages")
    latest_messages = get_latest_rows(
        messages, ACCOUNT_KEY, ["published_ts", "message_id"]
    )
    accounts = (
        read_table(spark, data_dir, "target_accounts")
        .groupBy(ACCOUNT_KEY)
        .agg(count("*").alias("n_rows"), first("assets").alias("assets"))
    )
    target_assets = coalesce("assets", array())
    status = (
        when(col("status") != ACCEPTED, "unreadable")
        .when(isnull("n_rows"), "no_account")
        .when(col("n_rows") > 1, "ambiguous")
        .when(
            struct_array_equal(col("records"), target_assets, ArrayType(ASSET_SCHEMA)),
            "match",
        )
        .otherwise("mismatch")
    )
    return (
        parse_records(latest_messages, "payload", "assets", ASSET_SCHEMA)
        .join(accounts, ACCOUNT_KEY, "left")
        .select(ACCOUNT_KEY, "message_id", status.alias("status"))
    )
