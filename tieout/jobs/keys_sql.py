"""DuckDB SQL reference queries for the key checks."""

from itertools import combinations

from tieout.jobs.tables_sql import (
    ACCOUNT_CTES,
    COMMON_COLUMNS,
    POSTING_CTES,
    VALUE_COLUMNS,
    union_all_sql,
)

ACCOUNT_KEY_STATUS = f"""{ACCOUNT_CTES}
SELECT acct_id,
  CASE WHEN target_rows = 0 THEN 'missing' WHEN legacy_rows = 0 THEN 'extra' ELSE 'ok' END
    AS status,
  legacy_rows, target_rows
FROM keys WHERE complete
UNION ALL SELECT NULL, 'missing', legacy_rows, 0 FROM keys WHERE NOT complete AND legacy_rows > 0
UNION ALL SELECT NULL, 'extra', 0, target_rows FROM keys WHERE NOT complete AND target_rows > 0
"""

POSTING_KEY_MISMATCHES = """
SELECT acct_id, posting_seq, 'missing' AS status, count(*) AS n_rows
FROM legacy_postings ANTI JOIN target_postings USING (acct_id, posting_seq) GROUP BY ALL
UNION ALL
SELECT acct_id, posting_seq, 'extra', count(*)
FROM target_postings ANTI JOIN legacy_postings USING (acct_id, posting_seq) GROUP BY ALL
"""

_DUPLICATE_ACCOUNTS = f"""
SELECT '$' AS side, acct_id, count(*) AS n_rows,
  count(DISTINCT ({", ".join(COMMON_COLUMNS)})) AS n_versions
FROM $ WHERE acct_id IS NOT NULL GROUP BY acct_id HAVING count(*) > 1"""

DUPLICATE_ACCOUNT_KEYS = ACCOUNT_CTES + union_all_sql(
    _DUPLICATE_ACCOUNTS, ("legacy", "target")
)

DUPLICATE_POSTING_KEYS = f"""{POSTING_CTES}
SELECT acct_id, posting_seq, count(*) AS n_rows,
  count(DISTINCT ({", ".join(VALUE_COLUMNS)})) AS n_versions,
  min(loaded_ts) AS first_loaded_ts, max(loaded_ts) AS last_loaded_ts,
  sum(billed) - first(billed ORDER BY loaded_ts, billed) AS excess_amount
FROM (SELECT *, coalesce(amount, 0) AS billed FROM keyed_target)
GROUP BY acct_id, posting_seq HAVING count(*) > 1
"""

PAIRED_ACCOUNT_ROWS = """
SELECT acct_id, load_id, l.acct_status AS legacy_status, t.acct_status AS target_status,
  l.balance::DECIMAL(18, 2) AS legacy_balance, t.balance AS target_balance,
  len(l.assets) AS legacy_n_assets, len(t.assets) AS target_n_assets
FROM legacy_accounts l JOIN target_accounts t USING (acct_id)
"""

ORPHANED_POSTINGS = """
SELECT acct_id,
  CASE WHEN acct_id IS NULL THEN 'null_key'
    WHEN acct_id IN (SELECT acct_id FROM legacy_accounts) THEN 'account_lost'
    ELSE 'never_known' END AS cause,
  count(*) AS n_postings, coalesce(sum(amount), 0) AS total_amount
FROM target_postings ANTI JOIN target_accounts USING (acct_id)
GROUP BY acct_id
"""

_KEY_CANDIDATES = (
    "acct_id",
    "amount",
    "currency_code",
    "posted_ts",
    "posting_seq",
    "posting_type",
)
_COLUMN_SETS = [
    ",".join(s) for size in range(1, 7) for s in combinations(_KEY_CANDIDATES, size)
]
_UNIQUE_KEY_CHECK = """SELECT '$' AS key_columns
  WHERE NOT EXISTS (SELECT 1 FROM legacy GROUP BY $ HAVING count(*) > 1)"""

MINIMAL_POSTING_KEYS = f"""
WITH legacy AS MATERIALIZED (SELECT DISTINCT * FROM legacy_postings),
identifying AS MATERIALIZED (
  SELECT *, string_split(key_columns, ',') AS members
  FROM ({union_all_sql(_UNIQUE_KEY_CHECK, _COLUMN_SETS)}))
SELECT key_columns, len(members) AS n_columns FROM identifying larger
WHERE NOT EXISTS (
  FROM identifying smaller
  WHERE list_has_all(larger.members, smaller.members) AND smaller.members <> larger.members)
"""
