"""DuckDB SQL reference queries for the repair jobs."""

from tieout.jobs.tables_sql import (
    ACCOUNT_CTES,
    POSTING_CTES,
    VALUE_COLUMNS,
    differing_columns_sql,
    total,
)

POSTING_REPAIR_ACTIONS = f"""{POSTING_CTES},
held AS (
  SELECT acct_id, posting_seq, count(*) AS n_rows, sum(amount) AS total, first(p) AS t
  FROM target_postings p GROUP BY acct_id, posting_seq)
SELECT acct_id, posting_seq,
  CASE WHEN n_rows IS NULL THEN 'insert' WHEN l.acct_id IS NULL THEN 'delete'
    WHEN n_rows > 1 THEN 'collapse' WHEN len({differing_columns_sql(VALUE_COLUMNS)}) > 0 THEN 'update' END
    AS action,
  coalesce(n_rows, 0) AS target_rows, coalesce(l.amount, 0) - coalesce(total, 0) AS amount_change
FROM legacy l FULL JOIN held USING (acct_id, posting_seq)
WHERE action IS NOT NULL
"""

REPAIRED_ASSETS = f"""{ACCOUNT_CTES}
SELECT acct_id, load_id, repaired, coalesce(len(held), 0) AS n_assets,
  {total("held")} AS assets_total
FROM (
  SELECT acct_id, load_id, violation IS TRUE AS repaired, if(violation, l.expected, assets) AS held
  FROM target LEFT JOIN pairs USING (acct_id))
"""

PUBLICATION_DECISIONS = f"""{ACCOUNT_CTES}
SELECT acct_id, load_id, reason IS NULL AS published, reason
FROM (
  SELECT acct_id, load_id,
    CASE WHEN acct_id IS NULL THEN 'null_key' WHEN legacy_rows = 0 THEN 'extra'
      WHEN legacy_rows > 1 OR target_rows > 1 THEN 'repeated_key'
      WHEN len(differing) > 0 THEN 'content' WHEN violation THEN 'rule' END AS reason
  FROM target_accounts LEFT JOIN keys USING (acct_id) LEFT JOIN pairs USING (acct_id))
"""


def _totals_sql(assets_column: str, balance_column: str) -> str:
    return f"count(*), coalesce(sum(len({assets_column})), 0)::BIGINT, coalesce(sum({balance_column}), 0)"


REPAIR_RUNS = f"""{ACCOUNT_CTES},
source AS (FROM legacy WHERE acct_id IS NOT NULL AND n_rows = 1),
mended AS (
  SELECT s.balance, s.expected, if(t IS NULL, s.balance, t.balance) AS held_balance,
    if(t IS NULL, s.expected, t.assets) AS held_assets
  FROM source s LEFT JOIN pairs USING (acct_id)),
totals(run_no, n_rows, n_assets, total_balance) AS (
  SELECT 1, {_totals_sql("assets", "balance")} FROM target
  UNION ALL SELECT 2, {_totals_sql("held_assets", "held_balance")} FROM mended
  UNION ALL SELECT 3, {_totals_sql("held_assets", "balance")} FROM mended
  UNION ALL SELECT 4, {_totals_sql("expected", "balance")} FROM mended),
faults(last_run, stage, n) AS (
  SELECT 1, 'keys', count(*) FROM (
    SELECT acct_id FROM source UNION SELECT acct_id FROM target EXCEPT SELECT acct_id FROM pairs)
  UNION ALL SELECT 2, 'content', count(*) FROM pairs WHERE len(differing) > 0
  UNION ALL SELECT 3, 'rule', count(*) FROM pairs WHERE violation)
SELECT run_no, arg_min(stage, last_run) AS failed_stage,
  coalesce(arg_min(n, last_run), 0) AS n_failed, n_rows, n_assets, total_balance
FROM totals LEFT JOIN faults ON run_no <= last_run AND n > 0
GROUP BY ALL
"""
