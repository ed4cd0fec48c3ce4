"""Assets rule jobs: income qualification, case classification and violation analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count_distinct,
    count_if,
    exists,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tieout.functions.elements import (
    element_count,
    filter_elements,
    is_empty,
    qualifier,
    select_element_fields,
)
from tieout.functions.logic import any_of
from tieout.jobs.tables import (
    ACCOUNT_KEY,
    ASSET_FIELDS,
    ASSETS_RULE,
    read_table_pair,
    read_table,
)
from tieout.modes import Mode
from tieout.operators.differences import (
    ELEMENT,
    SOURCE_COUNT,
    SOURCE_VALUE,
    TARGET_COUNT,
    TARGET_VALUE,
    count_unmatched_elements,
    diff_array_elements,
)
from tieout.operators.discovery import score_field_mappings
from tieout.operators.pairing import unique_pairs
from tieout.operators.row_pairs import count_rule_failures
from tieout.operators.rules import (
    check_derived,
    check_empty,
    check_kept,
    classify_cases,
    get_expected_and_actual,
    rule_inputs,
    rule_violations,
)
from tieout.operators.skew import salted_join
from tieout.plans.rule import DERIVE, EMPTY, KEEP
from tieout.sources.workspace import checkpoint_eagerly

# Older variants of the income schema, each mapped to its missing fields.
INCOME_SCHEMA_VARIANTS = {
    "full": (),
    "no_source": ("incm_source",),
    "no_assets_amount": ("assets_amount",),
    "no_untaxed": ("untaxed_income_amount",),
    "no_amounts": ("assets_amount", "untaxed_income_amount"),
}


def income_qualification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag empty income, empty assets and qualifying income (null if unknown) per legacy row."""
    legacy = read_table(spark, data_dir, "legacy_accounts")
    rule = ASSETS_RULE.on(legacy)
    return legacy.select(
        ACCOUNT_KEY,
        is_empty(col("income")).alias("income_empty"),
        is_empty(col("assets")).alias("assets_empty"),
        element_count(rule.qualifying).alias("n_qualifying"),
        rule.has_qualifying(Mode.LENIENT).alias("has_qualifying"),
    )


def qualifying_income_as_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map all qualifying income to assets, flagging records skipped in favor of existing assets."""
    legacy = read_table(spark, data_dir, "legacy_accounts")
    rule = ASSETS_RULE.on(legacy)
    return legacy.select(
        ACCOUNT_KEY, inline(rule.derived), rule.keeps.alias("passed_over")
    )


def qualification_by_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts per rule case, simulating the missing fields of each income schema variant."""
    legacy = read_table(spark, data_dir, "legacy_accounts")
    income_schema = legacy.schema["income"].dataType.elementType

    def count_qualifying(missing: Sequence[str]) -> Column:
        schema = StructType(
            [field for field in income_schema if field.name not in missing]
        )
        predicate = qualifier(schema, ASSETS_RULE.any_not_null, ASSETS_RULE.equals)
        return element_count(filter_elements(col("income"), predicate))

    def aggregate_variant(variant: str) -> Column:
        n_qualifying = col(variant)
        keeps_assets = col("keeps")
        return struct(
            lit(variant).alias("layout"),
            coalesce(F.sum(n_qualifying), lit(0)).alias("n_elements"),
            count_if(keeps_assets).alias("n_keep"),
            count_if(~keeps_assets & (n_qualifying > 0)).alias("n_derive"),
            count_if(~keeps_assets & (n_qualifying == 0)).alias("n_empty"),
        )

    qualifying_counts = legacy.select(
        ASSETS_RULE.on(legacy).keeps.alias("keeps"),
        *[
            count_qualifying(missing).alias(name)
            for name, missing in INCOME_SCHEMA_VARIANTS.items()
        ],
    )
    variant_totals = array(
        *[aggregate_variant(name) for name in INCOME_SCHEMA_VARIANTS]
    )
    return qualifying_counts.agg(variant_totals.alias("layouts")).select(
        inline("layouts")
    )


def classify_rule_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each paired account by rule case and flag those that the lenient check skips.

    ``lenient_case`` is ``unchecked`` when qualification is unknown because income is null or an
    amount has an unknown source. ``n_expected`` and ``n_target`` count expected and actual assets.
    """
    legacy, target = read_table_pair(spark, data_dir, "accounts")
    rule = ASSETS_RULE.on(legacy)
    n_assets = element_count(col("assets"))
    cases = legacy.select(
        ACCOUNT_KEY,
        rule.case().alias("rule_case"),
        rule.case(Mode.LENIENT).alias("lenient_case"),
        when(rule.keeps, n_assets)
        .otherwise(element_count(rule.qualifying))
        .alias("n_expected"),
    )
    target_counts = target.select(ACCOUNT_KEY, n_assets.alias("n_target"))
    return unique_pairs(cases, target_counts, ACCOUNT_KEY).select(
        ACCOUNT_KEY, "src.*", "tgt.*"
    )


def assets_rule_worksheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paired account's rule case and the pass/fail result of all three case checks."""
    pairs = rule_inputs(
        *read_table_pair(spark, data_dir, "accounts"), ACCOUNT_KEY, ASSETS_RULE
    )
    for step in (classify_cases, check_kept, check_derived, check_empty):
        pairs = step(pairs, ASSETS_RULE)
    return pairs.drop("src", "tgt")


def account_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paired accounts that violate the assets rule, with their target ``load_id``."""
    legacy, target = read_table_pair(spark, data_dir, "accounts")
    return rule_violations(
        legacy, target, ACCOUNT_KEY, ASSETS_RULE, carry_target=["load_id"]
    )


def lenient_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that fail the lenient assets check, with a count of failing row pairs."""
    return count_rule_failures(
        *read_table_pair(spark, data_dir, "accounts"), ACCOUNT_KEY, ASSETS_RULE
    )


def kept_assets_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the assets kept, lost and added for each paired account with legacy assets."""
    pairs = _get_asset_pairs_for_case(spark, data_dir, KEEP)
    counts = count_unmatched_elements(
        pairs.withColumn("n_before", element_count(col(SOURCE_VALUE)))
    )
    n_lost = col("n_lost")
    n_added = col("n_added")
    return counts.select(
        ACCOUNT_KEY,
        (col("n_before") - n_lost).alias("n_kept"),
        n_lost,
        n_added,
        (n_lost + n_added == 0).alias("keep_ok"),
    )


def derived_asset_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing or extra asset records for accounts whose assets are derived from income."""
    return diff_array_elements(
        _get_asset_pairs_for_case(spark, data_dir, DERIVE)
    ).select(
        ACCOUNT_KEY,
        isnull(ELEMENT).alias("null_element"),
        *[f"{ELEMENT}.{name}" for name in ASSET_FIELDS],
        col(SOURCE_COUNT).alias("expected_count"),
        TARGET_COUNT,
    )


def unexpected_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that have target assets when none are expected, with asset counts.

    ``n_blank`` counts records whose fields are all null. ``n_from_income`` counts records that
    match a non-qualifying income record, which indicates an overly permissive filter.
    """
    legacy, target = read_table_pair(spark, data_dir, "accounts")
    rule = ASSETS_RULE.on(legacy)
    all_income = coalesce(rule.renamed(col("income")), array())
    pairs = unique_pairs(
        legacy.select(
            ACCOUNT_KEY, when(rule.case() == EMPTY, all_income).alias("income")
        ),
        target.select(
            ACCOUNT_KEY,
            select_element_fields(col("assets"), ASSET_FIELDS).alias("assets"),
        ),
        ACCOUNT_KEY,
    )
    income = col("src.income")
    assets = col("tgt.assets")
    non_blank = filter_elements(
        assets, lambda asset: _any_field_not_null(asset, ASSET_FIELDS)
    )
    from_income = filter_elements(
        non_blank, lambda asset: array_contains(income, asset)
    )
    return pairs.filter(isnotnull(income) & ~is_empty(assets)).select(
        ACCOUNT_KEY,
        element_count(assets).alias("n_assets"),
        (element_count(assets) - element_count(non_blank)).alias("n_blank"),
        element_count(from_income).alias("n_from_income"),
    )


def misplaced_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose incorrect assets exactly match another account's expected assets.

    Asset arrays with no amounts are too common to identify an owner and are excluded. Owners are
    aggregated per asset array before the join to avoid fan-out when many accounts share one.
    """
    legacy, target = read_table_pair(spark, data_dir, "accounts")
    expected, actual = get_expected_and_actual(legacy, target, ASSETS_RULE)
    expected_df = legacy.filter(isnotnull(ACCOUNT_KEY)).select(
        ACCOUNT_KEY, expected.alias("assets")
    )
    has_amount = exists(
        "assets", lambda asset: _any_field_not_null(asset, ASSETS_RULE.any_not_null)
    )
    mismatches = checkpoint_eagerly(
        unique_pairs(
            expected_df, target.select(ACCOUNT_KEY, actual.alias("assets")), ACCOUNT_KEY
        )
        .filter(col("src.assets") != col("tgt.assets"))
        .select(ACCOUNT_KEY, "tgt.assets")
        .filter(has_amount)
    )
    # A mismatched account's expected and actual assets differ, so it never joins to itself.
    owners = (
        expected_df.filter(size("assets") > 0)
        .groupBy("assets")
        .agg(
            F.min(ACCOUNT_KEY).alias("owner_acct_id"),
            count_distinct(ACCOUNT_KEY).alias("n_owners"),
        )
    )
    return salted_join(mismatches, owners, "assets", "inner").drop("assets")


def infer_field_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the income-to-assets field mapping from the data, to audit the configured mapping.

    Uses only accounts with no legacy assets, since only their target assets were derived.
    """
    legacy, target = read_table_pair(spark, data_dir, "accounts")
    assets_empty = is_empty(col("assets"))
    pairs = unique_pairs(
        legacy.select(
            ACCOUNT_KEY,
            assets_empty.alias("had_none"),
            when(assets_empty, col("income")).alias("income"),
        ),
        target.select(ACCOUNT_KEY, "assets"),
        ACCOUNT_KEY,
    )
    scores = score_field_mappings(
        pairs.filter("src.had_none"), "income", "assets", ASSET_FIELDS
    )
    return scores.withColumnsRenamed(
        {"derived_field": "assets_field", "origin_field": "income_field"}
    )


def _get_asset_pairs_for_case(
    spark: SparkSession, data_dir: str, rule_case: str
) -> DataFrame:
    """Pair expected assets (source value) with actual assets (target value) for one rule case."""
    legacy, target = read_table_pair(spark, data_dir, "accounts")
    expected, actual = get_expected_and_actual(legacy, target, ASSETS_RULE)
    matches_case = ASSETS_RULE.on(legacy).case() == rule_case
    pairs = unique_pairs(
        legacy.select(ACCOUNT_KEY, when(matches_case, expected).alias(SOURCE_VALUE)),
        target.select(ACCOUNT_KEY, actual.alias(TARGET_VALUE)),
        ACCOUNT_KEY,
    )
    return pairs.select(ACCOUNT_KEY, "src.*", "tgt.*").filter(isnotnull(SOURCE_VALUE))


def _any_field_not_null(struct_col: Column, fields: Sequence[str]) -> Column:
    return any_of(isnotnull(struct_col[name]) for name in fields)
