"""DuckDB reference queries for the root cause analysis jobs."""

from tieout.jobs.ledger_sql import upper_case
from tieout.jobs.tables_sql import ACCOUNT_CTES, POSTING_CTES, union_all_sql

MISMATCH_PATTERNS = f"""{ACCOUNT_CTES}
SELECT array_to_string(differing, ',') AS pattern, count(*) AS n_pairs,
  count(DISTINCT l.portfolio_id) AS n_portfolios, min(acct_id) AS example_acct_id,
  count(*) / sum(count(*)) OVER () AS share
FROM pairs WHERE len(differing) > 0 GROUP BY pattern
"""

LOAD_DEFECT_RATES = f"""{ACCOUNT_CTES}
SELECT load_id, count(*) AS n_rows, count(violation) AS n_pairs,
  count(*) FILTER (len(differing) > 0) AS n_content, count(*) FILTER (violation) AS n_rule,
  avg((len(differing) > 0 OR violation)::INT) AS defect_rate
FROM target_accounts LEFT JOIN pairs USING (acct_id) GROUP BY load_id
"""

_CELL = "SELECT acct_id, '$' AS column_name, l.$ AS legacy_value, t.$ AS target_value FROM pairs"

CODE_TRANSITIONS = f"""{POSTING_CTES}
SELECT column_name, legacy_value, target_value, count(*) AS n_pairs,
  count(*) / sum(count(*)) OVER (PARTITION BY column_name, legacy_value) AS share,
  legacy_value IS DISTINCT FROM target_value AS changed
FROM ({union_all_sql(_CELL, ("posting_type", "currency_code"))})
GROUP BY column_name, legacy_value, target_value
"""

TEXT_CORRUPTION_CAUSES = f"""{ACCOUNT_CTES}
SELECT acct_id, column_name,
  CASE WHEN target_value IS NULL THEN 'lost'
    WHEN legacy_value IS NULL THEN 'filled'
    WHEN trim(legacy_value, ' ') = trim(target_value, ' ') THEN 'padding'
    WHEN {upper_case("legacy_value")} = {upper_case("target_value")} THEN 'letter_case'
    WHEN nfc_normalize(legacy_value) = nfc_normalize(target_value) THEN 'unicode_form'
    WHEN regexp_replace(legacy_value, '[[:^ascii:]]', '?', 'g') = target_value THEN 'encoding'
    WHEN starts_with(legacy_value, target_value) THEN 'truncated'
    ELSE 'other' END AS cause
FROM ({union_all_sql(_CELL, ("holder_name", "acct_status", "agent_notes"))})
WHERE legacy_value IS DISTINCT FROM target_value
"""

TIMESTAMP_SHIFTS = f"""{POSTING_CTES}
SELECT l.posted_ts::DATE AS posted_date,
  CASE WHEN shift IS NULL THEN 'lost' WHEN shift % 3600000000 = 0 THEN 'whole_hours'
    WHEN abs(shift) < 1000000 THEN 'subsecond' ELSE 'other' END AS kind,
  if(shift % 3600000000 = 0, shift // 3600000000, 0) AS shift_hours, count(*) AS n_pairs,
  count(*) FILTER (l.posted_ts::DATE <> t.posted_ts::DATE) AS n_date_changed
FROM (SELECT *, epoch_us(t.posted_ts) - epoch_us(l.posted_ts) AS shift FROM pairs)
WHERE shift IS DISTINCT FROM 0 GROUP BY ALL
"""
