"""Shared DuckDB SQL fragments and helpers for the other ``_sql`` modules.

These reference queries use plain joins and windows so that they are easy to verify, and share no
code with the jobs. Each table must be registered as a view with the same name.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

SCALAR_COLUMNS = (
    "portfolio_id",
    "holder_id",
    "holder_name",
    "acct_status",
    "open_date",
    "credit_limit",
    "balance",
    "apr",
    "paperless",
    "card_token",
    "updated_ts",
    "agent_notes",
)
COMMON_COLUMNS = (*SCALAR_COLUMNS, "tags", "address", "housing")
VALUE_COLUMNS = (
    "posted_ts",
    "posting_type",
    "amount",
    "currency_code",
    "fx_rate",
    "memo",
)
ADDRESS_FIELDS = ("street", "city", "postcode")
HOUSING_FIELDS = ("housing_type", "monthly_payment", "reported_ts")
# Maps each migrated income field to its corresponding assets field.
RENAMED_FIELDS = {
    "incm_source": "assets_source",
    "income_channel_name": "assets_channel_name",
    "strategy_name": "assets_strategy_name",
    "income_last_modified_source_system": "assets_last_modified_source_system",
    "income_reported_ts": "assets_reported_utc_timestamp",
    "assets_amount": "assets_amount",
    "untaxed_income_amount": "untaxed_income_amount",
}
INCOME_FIELDS = tuple(RENAMED_FIELDS)
ASSET_FIELDS = tuple(RENAMED_FIELDS.values())


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render ``template`` once per name, substituting it for every ``$``, and join the results."""
    return separator.join(template.replace("$", name) for name in names)


def union_all_sql(template: str, names: Iterable[str]) -> str:
    """Render one query per name and combine them with ``UNION ALL``."""
    return expand_template(template, names, "\nUNION ALL ")


def struct_sql(
    value: str, fields: Sequence[str], aliases: Sequence[str] | None = None
) -> str:
    """Build SQL projecting a struct to ``fields``, in order, as ``aliases``. Preserves nulls."""
    entries = ", ".join(
        f"'{alias}': {value}.{field}" for field, alias in zip(fields, aliases or fields)
    )
    return f"CASE WHEN {value} IS NOT NULL THEN {{{entries}}} END"


def multiset(
    array: str, fields: Sequence[str], aliases: Sequence[str] | None = None
) -> str:
    """Build SQL that projects and sorts an array of structs for order-insensitive comparison."""
    return f"list_sort([{struct_sql('e', fields, aliases)} FOR e IN {array}])"


def lenient_multiset(array: str, fields: Sequence[str], time_field: str) -> str:
    """Build a lenient-mode multiset: millisecond precision, and null structs as all-null fields."""
    entries = expand_template("'$': e.$", fields).replace(
        f"e.{time_field}", f"date_trunc('millisecond', e.{time_field})"
    )
    return f"list_sort([{{{entries}}} FOR e IN {array}])"


def differing_columns_sql(columns: Sequence[str]) -> str:
    """Build SQL listing the columns that differ between rows ``l`` and ``t``, sorted by name."""
    cases = expand_template(
        "CASE WHEN l.$ IS DISTINCT FROM t.$ THEN '$' END", sorted(columns)
    )
    return f"[name FOR name IN [{cases}] IF name IS NOT NULL]"


def count_occurrences_sql(array: str, value: str) -> str:
    """Build SQL counting null-safe matches of ``value`` in ``array``; null for a null array."""
    return f"len([1 FOR other IN {array} IF other IS NOT DISTINCT FROM {value}])"


def surplus(array: str, other: str) -> str:
    """Build SQL for the size of the multiset difference ``array`` minus ``other``."""
    running_count = count_occurrences_sql(f"{array}[:i]", "e")
    other_count = count_occurrences_sql(other, "e")
    return f"coalesce(len(list_filter({array}, lambda e, i: {running_count} > coalesce({other_count}, 0))), 0)"


def total(array: str, field: str = "assets_amount") -> str:
    """Build SQL summing ``field`` over an array of structs, defaulting to 0."""
    return f"coalesce(list_sum([e.{field} FOR e IN {array}]), 0)::DECIMAL(38, 0)"


HAS_AMOUNT = "coalesce(e.assets_amount, e.untaxed_income_amount) IS NOT NULL"
QUALIFYING_INCOME_EXPR = (
    f"[e FOR e IN income IF e.incm_source = 'CUSTOMER_PROVIDED' AND {HAS_AMOUNT}]"
)

RULE_COLUMNS = f"""
    coalesce({multiset(QUALIFYING_INCOME_EXPR, INCOME_FIELDS, ASSET_FIELDS)}, []) AS derived,
    CASE WHEN len(assets) > 0 THEN 'keep' WHEN len(derived) > 0 THEN 'derive' ELSE 'empty' END
      AS rule_case,
    CASE WHEN len(assets) > 0 THEN {multiset("assets", ASSET_FIELDS)} ELSE derived END AS expected,
    income IS NULL OR len([e FOR e IN income IF e.incm_source IS NULL AND {HAS_AMOUNT}]) > 0
      AS undecided"""

_APPLICATION_INCOME = """[
      struct_insert(e, strategy_name := NULL::VARCHAR, untaxed_income_amount := NULL::BIGINT)
      FOR e IN income IF e.incm_source = 'CUSTOMER_PROVIDED' AND e.assets_amount IS NOT NULL]"""
APPLICATION_ASSETS = (
    f"coalesce({multiset(_APPLICATION_INCOME, INCOME_FIELDS, ASSET_FIELDS)}, [])"
)

_CANONICAL_ACCOUNT = f"""* REPLACE (
      list_sort(tags) AS tags,
      {struct_sql("address", ADDRESS_FIELDS)} AS address,
      {multiset("housing", HOUSING_FIELDS)} AS housing,
      {multiset("assets", ASSET_FIELDS)} AS assets),
    count(*) OVER (PARTITION BY acct_id) AS n_rows"""

ACCOUNT_CTES = f"""
WITH legacy AS (SELECT {_CANONICAL_ACCOUNT}, {RULE_COLUMNS} FROM legacy_accounts),
target AS (SELECT {_CANONICAL_ACCOUNT} FROM target_accounts),
row_pairs AS (
  SELECT l.acct_id, l, t, {differing_columns_sql(COMMON_COLUMNS)} AS differing,
    l.expected IS DISTINCT FROM coalesce(t.assets, []) AS violation
  FROM legacy l JOIN target t ON l.acct_id = t.acct_id),
pairs AS (FROM row_pairs WHERE l.n_rows = 1 AND t.n_rows = 1),
keys AS (
  SELECT acct_id, count(*) FILTER (in_legacy) AS legacy_rows,
    count(*) FILTER (NOT in_legacy) AS target_rows, acct_id IS NOT NULL AS complete
  FROM (SELECT acct_id, true AS in_legacy FROM legacy_accounts
    UNION ALL SELECT acct_id, false FROM target_accounts)
  GROUP BY acct_id)"""

_ASSET_TIME_FIELD = "assets_reported_utc_timestamp"

LENIENT_ACCOUNT_CTES = f"""{ACCOUNT_CTES},
lenient_pairs AS (
  SELECT acct_id, l, t,
    [name FOR name IN [
      {expand_template("CASE WHEN l.$ <> t.$ THEN '$' END", SCALAR_COLUMNS)},
      CASE WHEN l.tags IS NOT NULL AND t.tags IS NOT NULL AND l.tags IS DISTINCT FROM t.tags
        THEN 'tags' END,
      CASE WHEN {expand_template("l.address.$ IS DISTINCT FROM t.address.$", ADDRESS_FIELDS, " OR ")}
        THEN 'address' END,
      CASE WHEN l.housing IS NOT NULL AND t.housing IS NOT NULL
        AND {lenient_multiset("l.housing", HOUSING_FIELDS, "reported_ts")}
        IS DISTINCT FROM {lenient_multiset("t.housing", HOUSING_FIELDS, "reported_ts")} THEN 'housing' END
    ] IF name IS NOT NULL] AS differing,
    CASE WHEN l.rule_case = 'empty' AND l.undecided THEN 'unchecked' ELSE l.rule_case END
      AS rule_case,
    NOT (l.rule_case = 'empty' AND l.undecided)
      AND {lenient_multiset("l.expected", ASSET_FIELDS, _ASSET_TIME_FIELD)}
      IS DISTINCT FROM {lenient_multiset("coalesce(t.assets, [])", ASSET_FIELDS, _ASSET_TIME_FIELD)} AS violation
  FROM row_pairs)"""

POSTING_CTES = f"""
WITH legacy AS (SELECT DISTINCT * FROM legacy_postings),
keyed_target AS (FROM target_postings WHERE acct_id IS NOT NULL AND posting_seq IS NOT NULL),
keys AS (
  SELECT acct_id, posting_seq, count(*) FILTER (in_legacy) AS legacy_rows,
    count(*) FILTER (NOT in_legacy) AS target_rows,
    acct_id IS NOT NULL AND posting_seq IS NOT NULL AS complete
  FROM (SELECT acct_id, posting_seq, true AS in_legacy FROM legacy_postings
    UNION ALL SELECT acct_id, posting_seq, false FROM target_postings)
  GROUP BY acct_id, posting_seq),
pairs AS (
  SELECT acct_id, posting_seq, l, t, {differing_columns_sql(VALUE_COLUMNS)} AS differing
  FROM keys JOIN legacy l USING (acct_id, posting_seq)
    JOIN keyed_target t USING (acct_id, posting_seq)
  WHERE legacy_rows = 1 AND target_rows = 1)"""
