"""Table readers, keys and the assets backfill rule for the card migration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from tieout.functions.elements import element_count, element_total
from tieout.operators.audit import Audit, audit
from tieout.plans.comparison import plan_comparison
from tieout.plans.rule import BackfillRule
from tieout.sources.readers import load, load_pair, load_stream

ACCOUNT_KEY = "acct_id"
POSTING_KEY = ("acct_id", "posting_seq")
APPLICATION_KEY = "app_ref"
POSTING_VALUE_COLUMNS = (
    "posted_ts",
    "posting_type",
    "amount",
    "currency_code",
    "fx_rate",
    "memo",
)
CHANGE_ORDER = ("changed_ts", "change_id")

# Existing assets are preserved. If an account has none, they are derived from customer-provided
# income records with a non-null amount. The mapping is from income fields to assets fields.
ASSETS_RULE = BackfillRule(
    column="assets",
    derive_from="income",
    mapping={
        "incm_source": "assets_source",
        "income_channel_name": "assets_channel_name",
        "strategy_name": "assets_strategy_name",
        "income_last_modified_source_system": "assets_last_modified_source_system",
        "income_reported_ts": "assets_reported_utc_timestamp",
        "assets_amount": "assets_amount",
        "untaxed_income_amount": "untaxed_income_amount",
    },
    any_not_null=("assets_amount", "untaxed_income_amount"),
    equals={"incm_source": "CUSTOMER_PROVIDED"},
)
ASSET_SCHEMA = (
    StructType()
    .add("assets_source", StringType())
    .add("assets_channel_name", StringType())
    .add("assets_strategy_name", StringType())
    .add("assets_last_modified_source_system", StringType())
    .add("assets_reported_utc_timestamp", TimestampNTZType())
    .add("assets_amount", LongType())
    .add("untaxed_income_amount", LongType())
)
ASSET_FIELDS = tuple(ASSET_SCHEMA.names)
# The common account columns are those present in both tables, excluding the key and these two.
RULE_ONLY_COLUMNS = (ASSETS_RULE.derive_from, ASSETS_RULE.column)


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its stored schema."""
    return load(spark, table_path(data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a streaming file source."""
    return load_stream(spark, table_path(data_dir, name))


def read_table_pair(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[DataFrame, DataFrame]:
    """Read the legacy and target tables for ``accounts``, ``postings`` or ``applications``."""
    return load_pair(
        spark,
        table_path(data_dir, f"legacy_{name}"),
        table_path(data_dir, f"target_{name}"),
    )


def audit_accounts(
    legacy: DataFrame,
    target: DataFrame,
    carry_source: Sequence[str] = (),
    carry_target: Sequence[str] = (),
) -> Audit:
    """Audit accounts in strict mode, checking keys, all common columns and the assets rule."""
    plan = plan_comparison(legacy, target, ACCOUNT_KEY, [ASSETS_RULE])
    return audit(legacy, target, plan, carry_source, carry_target)


def with_legacy_names(df: DataFrame) -> DataFrame:
    """Replace the ``source_`` column prefix with ``legacy_`` to match the naming in reports."""
    return df.withColumnsRenamed(
        {
            name: "legacy_" + name.removeprefix("source_")
            for name in df.columns
            if name.startswith("source_")
        }
    )


def asset_metrics() -> list[Column]:
    """Return per-row ``n_assets`` and ``assets_total`` columns; both are 0 for a null array."""
    return [
        element_count(col("assets")).alias("n_assets"),
        element_total(col("assets"), "assets_amount").alias("assets_total"),
    ]


def money_total(amount: Column | str, scale: int = 4) -> Column:
    """Return the exact decimal sum of ``amount``, or 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(f"decimal(38,{scale})")


def is_delete() -> Column:
    """Return a predicate that matches delete records in the change feed."""
    return col("change_type") == "D"
