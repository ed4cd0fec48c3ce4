"""DuckDB SQL reference queries for the streaming results after all input has been processed."""

from tieout.jobs.migration_sql import LATEST_CHANGE_CTES
from tieout.jobs.tables_sql import (
    ACCOUNT_CTES,
    COMMON_COLUMNS,
    POSTING_CTES,
    VALUE_COLUMNS,
    differing_columns_sql,
    total,
)

LOAD_ALERTS = f"""{ACCOUNT_CTES}
SELECT acct_id, load_id, loaded_ts,
  CASE WHEN acct_id IS NULL THEN 'null_key' WHEN l.n_rows IS NULL THEN 'extra'
    WHEN l.n_rows > 1 THEN 'ambiguous' WHEN len({differing_columns_sql(COMMON_COLUMNS)}) > 0 THEN 'content'
    WHEN l.expected IS DISTINCT FROM coalesce(t.assets, []) THEN 'rule' END AS reason
FROM target t LEFT JOIN (SELECT DISTINCT ON (acct_id) * FROM legacy) l USING (acct_id)
WHERE reason IS NOT NULL
"""

POSTING_MATCHES = """
SELECT l.acct_id, l.posting_seq,
  CASE WHEN count(loaded_ts) = 0 THEN 'overdue'
    WHEN bool_or(l.amount IS NOT DISTINCT FROM t.amount) THEN 'confirmed'
    ELSE 'wrong_amount' END AS status,
  min(loaded_ts) AS first_loaded_ts
FROM legacy_postings l LEFT JOIN target_postings t
  ON l.acct_id = t.acct_id AND l.posting_seq = t.posting_seq
  AND loaded_ts BETWEEN l.posted_ts AND l.posted_ts + INTERVAL 24 HOURS
GROUP BY l.acct_id, l.posting_seq
"""

HOURLY_MISMATCH_RATES = f"""{POSTING_CTES}
SELECT date_trunc('hour', t.posted_ts) AS hour_start, count(*) AS n_rows,
  count(*) FILTER (l.acct_id IS NULL) AS n_unknown,
  count(l.acct_id) FILTER (len({differing_columns_sql(VALUE_COLUMNS)}) > 0) AS n_different,
  (n_unknown + n_different) / n_rows AS mismatch_rate
FROM target_postings t LEFT JOIN legacy l USING (acct_id, posting_seq)
WHERE t.posted_ts IS NOT NULL GROUP BY hour_start
"""

DISTINCT_POSTING_TOTALS = f"""{POSTING_CTES}
SELECT acct_id, count(*) AS n_postings, count(DISTINCT posting_seq) AS n_keys,
  coalesce(sum(amount), 0) AS total_amount
FROM (SELECT DISTINCT * EXCLUDE (loaded_ts) FROM keyed_target) GROUP BY acct_id
"""

CURRENT_ACCOUNTS = f"""{LATEST_CHANGE_CTES}
SELECT acct_id, change_id, rule_case, len(expected) AS n_assets,
  {total("expected")} AS assets_total, {total("expected", "untaxed_income_amount")} AS untaxed_total
FROM last_changes WHERE change_type <> 'D'
"""

MIGRATION_PROGRESS = """
WITH members AS (
  SELECT portfolio_id, acct_id, bool_or(loaded_ts IS NULL) AS expected, max(loaded_ts) AS loaded_ts
  FROM (SELECT portfolio_id, acct_id, loaded_ts FROM target_accounts
    UNION ALL SELECT portfolio_id, acct_id, NULL FROM legacy_accounts)
  WHERE acct_id IS NOT NULL GROUP BY portfolio_id, acct_id)
SELECT portfolio_id, wave, count(*) FILTER (expected) AS n_expected,
  count(loaded_ts) FILTER (expected) AS n_arrived,
  count(loaded_ts) FILTER (NOT expected) AS n_unexpected,
  n_arrived / nullif(n_expected, 0) AS progress, max(loaded_ts) AS last_loaded_ts
FROM portfolios LEFT JOIN members USING (portfolio_id) GROUP BY portfolio_id, wave
"""
