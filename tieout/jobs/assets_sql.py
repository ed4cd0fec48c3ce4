"""DuckDB reference queries for the assets rule jobs."""

from itertools import product

from tieout.jobs.tables_sql import (
    ACCOUNT_CTES,
    ASSET_FIELDS,
    HAS_AMOUNT,
    INCOME_FIELDS,
    LENIENT_ACCOUNT_CTES,
    expand_template,
    multiset,
    count_occurrences_sql,
    surplus,
)

INCOME_QUALIFICATION = f"""{ACCOUNT_CTES}
SELECT acct_id, coalesce(len(income), 0) = 0 AS income_empty,
  coalesce(len(assets), 0) = 0 AS assets_empty, len(derived) AS n_qualifying,
  CASE WHEN len(derived) > 0 THEN true WHEN NOT undecided THEN false END AS has_qualifying
FROM legacy
"""

QUALIFYING_INCOME = f"""{ACCOUNT_CTES}
SELECT acct_id, {expand_template("e.$", ASSET_FIELDS)}, rule_case = 'keep' AS passed_over
FROM (SELECT acct_id, rule_case, unnest(derived) AS e FROM legacy)
"""

_IS_CUSTOMER_PROVIDED = "e.incm_source = 'CUSTOMER_PROVIDED'"
_SCHEMA_VARIANT_PREDICATES = {
    "full": f"{_IS_CUSTOMER_PROVIDED} AND {HAS_AMOUNT}",
    "no_source": HAS_AMOUNT,
    "no_assets_amount": f"{_IS_CUSTOMER_PROVIDED} AND e.untaxed_income_amount IS NOT NULL",
    "no_untaxed": f"{_IS_CUSTOMER_PROVIDED} AND e.assets_amount IS NOT NULL",
    "no_amounts": "false",
}

QUALIFICATION_BY_SCHEMA_VARIANT = "UNION ALL".join(f"""
SELECT '{variant}' AS layout, coalesce(sum(n), 0)::BIGINT AS n_elements,
  count(*) FILTER (keeps) AS n_keep, count(*) FILTER (NOT keeps AND n > 0) AS n_derive,
  count(*) FILTER (NOT keeps AND n = 0) AS n_empty
FROM (
  SELECT coalesce(len(assets), 0) > 0 AS keeps, coalesce(len([e FOR e IN income IF {predicate}]), 0) AS n
  FROM legacy_accounts)
""" for variant, predicate in _SCHEMA_VARIANT_PREDICATES.items())

RULE_CASES = f"""{ACCOUNT_CTES}
SELECT acct_id, l.rule_case,
  if(l.rule_case = 'empty' AND l.undecided, 'unchecked', l.rule_case) AS lenient_case,
  len(l.expected) AS n_expected, coalesce(len(t.assets), 0) AS n_target
FROM pairs
"""

RULE_WORKSHEET = f"""{ACCOUNT_CTES}
SELECT acct_id, l.rule_case,
  {expand_template("NOT (violation AND l.rule_case = '$') AS $_ok", ("keep", "derive", "empty"))}
FROM pairs
"""

RULE_VIOLATIONS = f"""{ACCOUNT_CTES}
SELECT acct_id, l.rule_case, t.load_id FROM pairs WHERE violation
"""

LENIENT_RULE_VIOLATIONS = f"""{LENIENT_ACCOUNT_CTES}
SELECT acct_id, rule_case, count(*) AS n_failed FROM lenient_pairs WHERE violation GROUP BY ALL
"""

KEPT_ASSETS = f"""{ACCOUNT_CTES}
SELECT acct_id, n_before - n_lost AS n_kept, n_lost, n_added, n_lost + n_added = 0 AS keep_ok
FROM (
  SELECT acct_id, len(l.assets) AS n_before, {surplus("l.assets", "t.assets")} AS n_lost,
    {surplus("t.assets", "l.assets")} AS n_added
  FROM pairs WHERE l.rule_case = 'keep')
"""

DERIVED_ASSET_DIFFERENCES = f"""{ACCOUNT_CTES}
SELECT DISTINCT acct_id, e IS NULL AS null_element, {expand_template("e.$", ASSET_FIELDS)},
  {count_occurrences_sql("l.expected", "e")} AS expected_count,
  coalesce({count_occurrences_sql("t.assets", "e")}, 0) AS target_count
FROM (
  SELECT *, unnest(list_concat(l.expected, t.assets)) AS e FROM pairs WHERE l.rule_case = 'derive')
WHERE expected_count <> target_count
"""

UNEXPECTED_ASSETS = f"""{ACCOUNT_CTES}
SELECT acct_id, count(*) AS n_assets, count(*) FILTER (blank) AS n_blank,
  count(*) FILTER (NOT blank AND {count_occurrences_sql("renamed", "asset")} > 0) AS n_from_income
FROM (
  SELECT *, {expand_template("asset.$ IS NULL", ASSET_FIELDS, " AND ")} AS blank
  FROM (
    SELECT acct_id, {multiset("l.income", INCOME_FIELDS, ASSET_FIELDS)} AS renamed,
      unnest(t.assets) AS asset
    FROM pairs WHERE l.rule_case = 'empty'))
GROUP BY acct_id
"""

MISPLACED_ASSETS = f"""{ACCOUNT_CTES}
SELECT pairs.acct_id, min(legacy.acct_id) AS owner_acct_id,
  count(DISTINCT legacy.acct_id) AS n_owners
FROM pairs JOIN legacy
  ON legacy.expected IS NOT DISTINCT FROM t.assets AND legacy.acct_id <> pairs.acct_id
WHERE violation AND len([e FOR e IN t.assets IF {HAS_AMOUNT}]) > 0
GROUP BY pairs.acct_id
"""

_SAME_TYPED_FIELDS = [
    *product(ASSET_FIELDS[:4], INCOME_FIELDS[:4]),
    ("assets_reported_utc_timestamp", "income_reported_ts"),
    *product(ASSET_FIELDS[5:], (*INCOME_FIELDS[5:], "annual_income")),
]
_FIELD_SCORES = "UNION ALL".join(f"""
  SELECT '{assets_field}' AS assets_field, '{income_field}' AS income_field, count(*) AS n_pairs,
    count(*) FILTER (list_has_all([e.{income_field} FOR e IN l.income], [e.{assets_field} FOR e IN t.assets]))
      AS n_agree
  FROM pairs WHERE l.rule_case <> 'keep' AND list_count([e.{assets_field} FOR e IN t.assets]) > 0
""" for assets_field, income_field in _SAME_TYPED_FIELDS)

FIELD_MAPPING_SCORES = f"""{ACCOUNT_CTES}
SELECT *, n_agree > 0
  AND row_number() OVER (PARTITION BY assets_field ORDER BY n_agree DESC, income_field) = 1
  AS chosen
FROM ({_FIELD_SCORES})
"""
