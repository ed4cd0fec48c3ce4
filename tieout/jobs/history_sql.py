"""DuckDB SQL reference queries for latest-version, incremental and as-of reconciliation."""

from tieout.jobs.tables_sql import ACCOUNT_CTES, COMMON_COLUMNS, differing_columns_sql

LATEST_VERSION_MATCHES = f"""{ACCOUNT_CTES},
current_legacy AS (
  SELECT *, n_rows - count(*) OVER (PARTITION BY acct_id, updated_ts) AS superseded FROM legacy
  QUALIFY rank() OVER (PARTITION BY acct_id ORDER BY updated_ts DESC NULLS LAST) = 1),
current_target AS (
  SELECT *, n_rows - count(*) OVER (PARTITION BY acct_id, loaded_ts) AS superseded FROM target
  QUALIFY rank() OVER (PARTITION BY acct_id ORDER BY loaded_ts DESC) = 1)
SELECT acct_id, l.superseded AS legacy_superseded, t.superseded AS target_superseded,
  bool_and(len({differing_columns_sql(COMMON_COLUMNS)}) = 0) AS current_match
FROM current_legacy l JOIN current_target t USING (acct_id) GROUP BY ALL
"""

DAILY_FINDINGS = f"""{ACCOUNT_CTES},
loads AS (
  SELECT acct_id, t.loaded_ts, t.loaded_ts::DATE AS load_date,
    bool_or(violation OR len(differing) > 0) AS fails
  FROM row_pairs WHERE l.n_rows = 1 GROUP BY ALL),
days AS (SELECT acct_id, load_date, arg_max(fails, loaded_ts) AS fails FROM loads GROUP BY ALL),
counts AS (
  SELECT load_date, count(*) AS n_checked, count(*) FILTER (fails AND NOT failed) AS n_opened,
    count(*) FILTER (failed AND NOT fails) AS n_closed
  FROM (
    SELECT *, lag(fails, 1, false) OVER (PARTITION BY acct_id ORDER BY load_date) AS failed
    FROM days)
  GROUP BY load_date)
SELECT *, (sum(n_opened - n_closed) OVER (ORDER BY load_date))::BIGINT AS n_open FROM counts
"""

VERDICTS_AS_OF_LOAD = f"""{ACCOUNT_CTES},
judged AS (
  SELECT pairs.acct_id, change_id,
    t.acct_status IS NOT DISTINCT FROM l.acct_status
      AND t.credit_limit IS NOT DISTINCT FROM l.credit_limit AS as_extract,
    if(change_id IS NULL, as_extract, change_type <> 'D'
      AND t.acct_status IS NOT DISTINCT FROM c.acct_status
      AND t.credit_limit IS NOT DISTINCT FROM c.credit_limit) AS as_live
  FROM pairs LEFT JOIN account_changes c ON c.acct_id = pairs.acct_id AND changed_ts <= t.loaded_ts
  QUALIFY row_number() OVER (
    PARTITION BY pairs.acct_id ORDER BY changed_ts DESC, change_id DESC) = 1)
SELECT acct_id,
  CASE WHEN as_live THEN 'explained' WHEN as_extract THEN 'stale' ELSE 'unexplained' END AS verdict,
  change_id
FROM judged WHERE NOT (as_live AND as_extract)
"""
