"""Root cause analysis jobs for differences between legacy and target data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    inline,
    lit,
    struct,
)

from tieout.functions.changes import text_damage, time_shift
from tieout.jobs.tables import (
    ACCOUNT_KEY,
    RULE_ONLY_COLUMNS,
    POSTING_KEY,
    audit_accounts,
    read_table_pair,
)
from tieout.operators.audit import audit
from tieout.operators.differences import (
    COLUMN_NAME,
    SOURCE_VALUE,
    TARGET_VALUE,
    diff_cells,
    pair_column_values,
)
from tieout.operators.pairing import unique_pairs
from tieout.operators.skew import salted_join
from tieout.plans.checks import CONTENT, RULE
from tieout.plans.comparison import plan_comparison
from tieout.sources.workspace import checkpoint_eagerly

CODE_COLUMNS = ("posting_type", "currency_code")
TEXT_COLUMNS = ("holder_name", "acct_status", "agent_notes")


def mismatch_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group mismatched accounts by their set of differing columns to reveal shared root causes."""
    legacy, target = read_table_pair(spark, data_dir, "accounts")
    plan = plan_comparison(legacy, target, ACCOUNT_KEY, exclude=RULE_ONLY_COLUMNS)
    audit_result = audit(legacy, target, plan, carry_source=["portfolio_id"])
    patterns = checkpoint_eagerly(
        audit_result.rows.filter(~audit_result.passed(CONTENT))
        .groupBy(array_join(audit_result.failed_names(CONTENT), ",").alias("pattern"))
        .agg(
            count("*").alias("n_pairs"),
            count_distinct("src.portfolio_id").alias("n_portfolios"),
            F.min(ACCOUNT_KEY).alias("example_acct_id"),
        )
    )
    return patterns.withColumn(
        "share", col("n_pairs") / patterns.agg(F.sum("n_pairs")).scalar()
    )


def load_defect_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the defect rate of each load to identify which loads to rerun.

    ``defect_rate`` is the fraction of a load's paired accounts that fail the content check or the
    assets rule. It is null if the load has no paired accounts.
    """
    legacy, target = read_table_pair(spark, data_dir, "accounts")
    audit_result = audit_accounts(legacy, target, carry_target=["load_id"])
    defects = (
        audit_result.pairs()
        .groupBy("tgt.load_id")
        .agg(
            count("*").alias("n_pairs"),
            count_if(~audit_result.passed(CONTENT)).alias("n_content"),
            count_if(~audit_result.passed(RULE)).alias("n_rule"),
            (count_if(~audit_result.passed(CONTENT, RULE)) / count("*")).alias(
                "defect_rate"
            ),
        )
    )
    return (
        target.groupBy("load_id")
        .agg(count("*").alias("n_rows"))
        .join(defects, "load_id", "left")
        .fillna(0, subset=["n_pairs", "n_content", "n_rule"])
    )


def code_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate legacy and target posting codes to reveal remapped or dropped values.

    ``share`` is the fraction of paired postings with a given legacy code that map to the target
    code. Null is treated as a distinct code.
    """
    legacy, target = (
        df.select(*POSTING_KEY, *CODE_COLUMNS)
        for df in read_table_pair(spark, data_dir, "postings")
    )
    cells = [
        struct(
            lit(name).alias(COLUMN_NAME),
            col(f"src.{name}").alias("legacy_value"),
            col(f"tgt.{name}").alias("target_value"),
        )
        for name in CODE_COLUMNS
    ]
    # Wrap the join key in a struct to make the join on legacy codes null-safe.
    transitions = checkpoint_eagerly(
        unique_pairs(legacy, target, POSTING_KEY)
        .select(inline(array(*cells)))
        .groupBy(COLUMN_NAME, "legacy_value", "target_value")
        .agg(
            count("*").alias("n_pairs"),
            struct(COLUMN_NAME, "legacy_value").alias("origin"),
        )
    )
    totals = transitions.groupBy("origin").agg(F.sum("n_pairs").alias("n_from_origin"))
    return salted_join(transitions, totals, "origin", "inner").select(
        COLUMN_NAME,
        "legacy_value",
        "target_value",
        "n_pairs",
        (col("n_pairs") / col("n_from_origin")).alias("share"),
        (~equal_null("legacy_value", "target_value")).alias("changed"),
    )


def text_damage_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify text changes by likely cause: padding, case, Unicode form, encoding, truncation."""
    legacy, target = read_table_pair(spark, data_dir, "accounts")
    cell_diffs = diff_cells(
        legacy.select(ACCOUNT_KEY, *TEXT_COLUMNS), target, ACCOUNT_KEY
    )
    cause = text_damage(col(SOURCE_VALUE), col(TARGET_VALUE))
    return cell_diffs.select(ACCOUNT_KEY, COLUMN_NAME, cause.alias("cause"))


def timestamp_shift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posting timestamps per day that shifted by hours, lost precision or became null."""
    pairs = pair_column_values(
        *read_table_pair(spark, data_dir, "postings"), POSTING_KEY, "posted_ts"
    )
    legacy_ts = col(SOURCE_VALUE)
    target_ts = col(TARGET_VALUE)
    shift = time_shift(legacy_ts, target_ts)
    return (
        pairs.filter(~equal_null(legacy_ts, target_ts))
        .groupBy(
            legacy_ts.cast("date").alias("posted_date"),
            shift["kind"].alias("kind"),
            shift["shift_hours"].alias("shift_hours"),
        )
        .agg(
            count("*").alias("n_pairs"),
            count_if(legacy_ts.cast("date") != target_ts.cast("date")).alias(
                "n_date_changed"
            ),
        )
    )
