"""DuckDB SQL reference queries for the models' training and evaluation data.

Each example's ``peer_group`` provides a simple baseline: the positive label rate among the
group's training rows.
"""

from tieout.jobs.tables_sql import ACCOUNT_CTES

TRIAGE_EXAMPLES = f"""{ACCOUNT_CTES},
labels AS (
  FROM pair_reviews WHERE is_defect IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY acct_id ORDER BY reviewed_ts DESC, review_id DESC) = 1)
SELECT acct_id, is_defect AS label,
  CASE WHEN is_defect IS NULL THEN 'unlabelled' WHEN reviewed_ts < '2025-04-16' THEN 'train'
    ELSE 'test' END AS split,
  differing::VARCHAR AS peer_group
FROM pairs LEFT JOIN labels USING (acct_id) WHERE len(differing) > 0
"""

RISK_EXAMPLES = f"""{ACCOUNT_CTES}
SELECT acct_id, len(differing) > 0 AS failed,
  CASE WHEN failed IS NULL THEN 'unlabelled' WHEN acct_id % 5 = 0 THEN 'test' ELSE 'train' END
    AS split,
  portfolio_id AS peer_group
FROM legacy LEFT JOIN pairs USING (acct_id) WHERE acct_id IS NOT NULL AND n_rows = 1
"""

_UNMATCHED_CTES = f"""{ACCOUNT_CTES},
unmatched AS (
  SELECT acct_id, legacy_rows = 1 AS missing, holder_id, open_date, address.street
  FROM (
    SELECT acct_id, holder_id, open_date, address FROM legacy
    UNION ALL SELECT acct_id, holder_id, open_date, address FROM target)
  JOIN keys USING (acct_id) WHERE legacy_rows + target_rows = 1)"""

ACCOUNTS_TO_RELINK = f"""{_UNMATCHED_CTES}
SELECT acct_id FROM unmatched WHERE missing
"""

EVIDENT_LINKS = f"""{_UNMATCHED_CTES}
SELECT min(acct_id) FILTER (missing) AS legacy_acct_id,
  min(acct_id) FILTER (NOT missing) AS target_acct_id
FROM unmatched WHERE holder_id IS NOT NULL AND open_date IS NOT NULL AND street IS NOT NULL
GROUP BY holder_id, open_date, street HAVING count(*) = 2 AND count_if(missing) = 1
"""
