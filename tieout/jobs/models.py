"""Machine learning jobs: mismatch triage, defect risk, record linkage and failure segmentation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    equal_null,
    floor,
    isnotnull,
    isnull,
    length,
    trim,
    when,
    year,
    zip_with,
)

from tieout.functions.changes import NON_ASCII
from tieout.jobs.tables import (
    ACCOUNT_KEY,
    RULE_ONLY_COLUMNS,
    audit_accounts,
    read_table_pair,
    read_table,
)
from tieout.learning.classifier import TEST, TRAIN, UNLABELLED, train_and_score
from tieout.learning.features import (
    classify_difference,
    order_of_magnitude,
    build_feature_token,
)
from tieout.learning.linkage import link_unmatched_records
from tieout.learning.segments import find_failure_segments
from tieout.operators.audit import PAIRED, audit
from tieout.operators.differences import pair_check_values
from tieout.operators.versions import get_latest_rows
from tieout.plans.checks import CONTENT, STAGES
from tieout.plans.comparison import plan_comparison
from tieout.sources.workspace import make_unique_path

FIRST_TEST_DAY = date(2025, 4, 16)
TEST_SPLIT_MODULUS = 5


def learn_mismatch_triage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_test_day: date = FIRST_TEST_DAY,
) -> DataFrame:
    """Train a classifier on analyst reviews to identify real defects, and score every mismatch.

    An account's label is its latest non-null review decision. Reviews from ``first_test_day`` on
    form the test set. Features are the differing columns, their combination and difference types.
    """
    legacy, target = read_table_pair(spark, data_dir, "accounts")
    plan = plan_comparison(legacy, target, ACCOUNT_KEY, exclude=RULE_ONLY_COLUMNS)
    pairs, values = pair_check_values(legacy, target, plan)
    diff_names, diff_kinds = [], []
    for check, (legacy_value, target_value) in zip(plan.checks, values):
        differs = ~equal_null(legacy_value, target_value)
        diff_names.append(when(differs, check.name))
        diff_kinds.append(
            when(differs, classify_difference(legacy_value, target_value, check.dtype))
        )
    mismatches = pairs.filter(isnotnull(coalesce(*diff_names))).select(
        ACCOUNT_KEY,
        array_compact(array(*diff_names)).alias("names"),
        array_compact(array(*diff_kinds)).alias("kinds"),
    )
    tokens = concat(
        "names",
        "kinds",
        zip_with("names", "kinds", lambda name, kind: concat_ws(":", name, kind)),
        array(build_feature_token("pattern", array_join("names", ","))),
    )

    labelled_reviews = read_table(spark, data_dir, "pair_reviews").filter(
        isnotnull("is_defect")
    )
    latest_reviews = get_latest_rows(
        labelled_reviews, ACCOUNT_KEY, ["reviewed_ts", "review_id"]
    )
    split = (
        when(isnull("is_defect"), UNLABELLED)
        .when(col("reviewed_ts").cast("date") < first_test_day, TRAIN)
        .otherwise(TEST)
    )
    examples = mismatches.join(latest_reviews, ACCOUNT_KEY, "left").select(
        ACCOUNT_KEY,
        col("is_defect").alias("label"),
        split.alias("split"),
        tokens.alias("tokens"),
    )
    return train_and_score(
        examples, output_dir or make_unique_path(spark, "triage-model")
    )


def learn_defect_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on legacy attributes to predict each account's risk of migration defects.

    Every account is scored, loaded or not. Paired accounts with a key divisible by 5 are test data.
    """
    legacy, target = read_table_pair(spark, data_dir, "accounts")
    holder_name = col("holder_name")
    open_year = year("open_date")
    features = {
        "portfolio": col("portfolio_id"),
        "status": col("acct_status"),
        "open_year": open_year,
        "open_period": floor(open_year / 4),
        "name_non_ascii": holder_name.rlike(NON_ASCII),
        "name_padded": holder_name != trim(holder_name),
        "notes_length": order_of_magnitude(length("agent_notes")),
        "housing_records": order_of_magnitude(array_size("housing"), base=2.0),
        "has_address": isnotnull("address"),
    }
    featurized = legacy.withColumn(
        "tokens",
        array(*[build_feature_token(*feature) for feature in features.items()]),
    )
    plan = plan_comparison(legacy, target, ACCOUNT_KEY, exclude=RULE_ONLY_COLUMNS)
    audit_result = audit(featurized, target, plan, carry_source=["tokens"])

    split = (
        when(~col(PAIRED), UNLABELLED)
        .when(col(ACCOUNT_KEY) % TEST_SPLIT_MODULUS == 0, TEST)
        .otherwise(TRAIN)
    )
    examples = audit_result.unique_in_source().select(
        ACCOUNT_KEY,
        when(col(PAIRED), ~audit_result.passed(CONTENT)).alias("label"),
        split.alias("split"),
        "src.tokens",
    )
    scored = train_and_score(
        examples, output_dir or make_unique_path(spark, "risk-model")
    )
    return scored.withColumnsRenamed({"label": "failed", "score": "risk"})


def relink_unmatched_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link missing accounts to extra ones by attribute values, without the renumbering log."""
    columns = ("holder_id", "holder_name", "open_date", "card_token", "updated_ts")
    fields = {**{name: col(name) for name in columns}, "street": col("address.street")}
    legacy, target = read_table_pair(spark, data_dir, "accounts")
    links = link_unmatched_records(
        legacy, target, ACCOUNT_KEY, fields, ["holder_id", "open_date", "street"]
    )
    return links.toDF("legacy_acct_id", "target_acct_id", "score")


def explain_failure_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a few interpretable conditions that cover most failed accounts, for root cause analysis.

    Considers only accounts that are unique in the source. An account fails if it is missing or
    duplicated in the target, differs in content or violates the assets rule.
    """
    legacy, target = read_table_pair(spark, data_dir, "accounts")
    audit_result = audit_accounts(
        legacy,
        target,
        carry_source=[
            "portfolio_id",
            "acct_status",
            "paperless",
            "open_date",
            "credit_limit",
        ],
        carry_target=["load_id"],
    )
    accounts = audit_result.unique_in_source().select(
        "src.*",
        year("src.open_date").alias("open_year"),
        when(col(PAIRED), col("tgt.load_id")).alias("load_id"),
        concat(*[audit_result.failed_names(stage) for stage in STAGES]).alias(
            "failed_checks"
        ),
    )
    portfolios = read_table(spark, data_dir, "portfolios")
    segments = find_failure_segments(
        accounts.join(portfolios, "portfolio_id", "left"),
        categorical=["wave", "portfolio_id", "load_id", "acct_status", "paperless"],
        ordered=["open_year", "credit_limit"],
    )
    return segments.withColumnRenamed("n_rows", "n_accounts")
