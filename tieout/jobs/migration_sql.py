"""DuckDB SQL reference queries for the migration jobs."""

from tieout.jobs.tables_sql import (
    ACCOUNT_CTES,
    APPLICATION_ASSETS,
    ASSET_FIELDS,
    RULE_COLUMNS,
    expand_template,
    total,
)

MIGRATED_ASSETS = f"""{ACCOUNT_CTES}
SELECT acct_id, rule_case, n_assets, {expand_template("e.$", ASSET_FIELDS)}
FROM (
  SELECT acct_id, rule_case, len(expected) AS n_assets,
    unnest(if(len(expected) = 0, [NULL], expected)) AS e
  FROM legacy)
"""

MIGRATED_APPLICATIONS = f"""
SELECT app_ref, if(len(assets) > 0, 'derive', 'empty') AS rule_case, len(assets) AS n_assets,
  {total("assets")} AS assets_total
FROM (SELECT app_ref, {APPLICATION_ASSETS} AS assets FROM legacy_applications)
"""

CLEAN_MIGRATION_COUNTS = f"""{ACCOUNT_CTES}
SELECT portfolio_id, count(*) AS rows_written, sum(len(expected))::BIGINT AS assets_written,
  count(*) FILTER (NOT paired) AS bad_key_rows,
  {expand_template("count(*) FILTER (paired AND rule_case = '$') AS n_$", ("keep", "derive", "empty"))},
  0::BIGINT AS n_failed, bool_and(paired) AS passed
FROM (SELECT *, acct_id IS NOT NULL AND n_rows = 1 AS paired FROM legacy)
GROUP BY portfolio_id
"""

LATEST_CHANGE_CTES = f"""
WITH last_changes AS (
  SELECT *, {RULE_COLUMNS} FROM account_changes
  QUALIFY row_number() OVER (PARTITION BY acct_id ORDER BY changed_ts DESC, change_id DESC) = 1)"""

MERGED_ACCOUNTS = f"""{LATEST_CHANGE_CTES}
SELECT acct_id, 'unchanged' AS action, acct_status, credit_limit,
  coalesce(len(assets), 0) AS n_assets, {total("assets")} AS assets_total
FROM target_accounts ANTI JOIN last_changes USING (acct_id)
UNION ALL
SELECT acct_id, if(acct_id IN (SELECT acct_id FROM target_accounts), 'updated', 'inserted'),
  acct_status, credit_limit, len(expected), {total("expected")}
FROM last_changes WHERE change_type <> 'D'
"""
