"""DuckDB reference queries for the account validation jobs."""

from tieout.jobs.tables_sql import ACCOUNT_CTES, LENIENT_ACCOUNT_CTES, expand_template

_RULE_CASES = ("keep", "derive", "empty")

_PAIR_FLAGS = f"""count(*) FILTER (len(differing) > 0) = 0 AS content_ok,
    count(*) FILTER (violation) = 0 AS rule_ok,
    {expand_template("count(*) FILTER (violation AND l.rule_case = '$') = 0 AS $_ok", _RULE_CASES)}"""

_STAGED_FLAGS = f"""keys_ok AS keys_passed, CASE WHEN keys_ok THEN content_ok END AS content_passed,
  {expand_template("CASE WHEN keys_ok AND content_ok THEN $_ok END AS $_passed", ("rule", *_RULE_CASES))},
  keys_ok AND content_ok AND rule_ok AS passed"""

_PORTFOLIO_KEYS_CTE = """
portfolio_keys AS (
  SELECT portfolio_id, acct_id, count(*) FILTER (in_legacy) AS legacy_rows,
    count(*) FILTER (NOT in_legacy) AS target_rows
  FROM (SELECT portfolio_id, acct_id, true AS in_legacy FROM legacy_accounts
    UNION ALL SELECT portfolio_id, acct_id, false FROM target_accounts)
  GROUP BY ALL)"""

MIGRATION_VERDICT = f"""{LENIENT_ACCOUNT_CTES}
SELECT {_STAGED_FLAGS}
FROM (
  SELECT {_PAIR_FLAGS},
    NOT EXISTS (FROM keys WHERE NOT complete OR legacy_rows = 0 OR target_rows = 0) AS keys_ok
  FROM lenient_pairs)
"""

PORTFOLIO_VERDICTS = f"""{LENIENT_ACCOUNT_CTES}, {_PORTFOLIO_KEYS_CTE}
SELECT portfolio_id, {_STAGED_FLAGS}
FROM (
  SELECT portfolio_id,
    bool_and(acct_id IS NOT NULL AND legacy_rows > 0 AND target_rows > 0) AS keys_ok
  FROM portfolio_keys GROUP BY ALL)
LEFT JOIN (
  SELECT l.portfolio_id, {_PAIR_FLAGS}
  FROM lenient_pairs WHERE l.portfolio_id = t.portfolio_id GROUP BY 1) USING (portfolio_id)
"""

PORTFOLIO_SIGNOFF = f"""{ACCOUNT_CTES}, {_PORTFOLIO_KEYS_CTE}
SELECT portfolio_id, wave,
  CASE WHEN NOT keys_ok THEN 'failed' ELSE 'passed' END AS keys_status,
  CASE WHEN NOT keys_ok THEN 'skipped' WHEN NOT content_ok THEN 'failed' ELSE 'passed' END
    AS content_status,
  CASE WHEN content_status <> 'passed' THEN 'skipped' WHEN NOT rule_ok THEN 'failed'
    ELSE 'passed' END AS rule_status,
  rule_status = 'passed' AS signed_off
FROM portfolios
LEFT JOIN (
  SELECT portfolio_id,
    bool_and(acct_id IS NOT NULL AND legacy_rows = 1 AND target_rows = 1) AS keys_ok
  FROM portfolio_keys GROUP BY ALL) USING (portfolio_id)
LEFT JOIN (
  SELECT l.portfolio_id, {_PAIR_FLAGS}
  FROM row_pairs WHERE l.portfolio_id = t.portfolio_id GROUP BY 1) USING (portfolio_id)
"""

PROBED_SAMPLE = f"""{ACCOUNT_CTES}
SELECT acct_id, coalesce(len(t.assets), 0) = 0 AS target_empty,
  CASE WHEN l.assets IS NOT NULL AND t.assets IS NOT NULL
    THEN l.assets IS NOT DISTINCT FROM t.assets END AS assets_equal,
  len([e FOR e IN l.income IF e.assets_amount IS NOT NULL]) AS n_with_amount
FROM pairs ORDER BY acct_id LIMIT 100
"""

FIRST_FAILING_KEYS = f"""{ACCOUNT_CTES}
SELECT stage, check_name, min(acct_id) AS acct_id
FROM (
  SELECT 'keys' AS stage, if(target_rows = 0, 'missing', 'extra') AS check_name, acct_id
  FROM keys WHERE complete AND least(legacy_rows, target_rows) = 0
  UNION ALL SELECT 'content', unnest(differing), acct_id FROM pairs
  UNION ALL SELECT 'rule', l.rule_case, acct_id FROM pairs WHERE violation)
GROUP BY ALL
"""

VALIDATION_STEPS = f"""{LENIENT_ACCOUNT_CTES},
failures(step, acct_id) AS (
  SELECT 'keys', acct_id FROM keys WHERE NOT complete OR legacy_rows = 0 OR target_rows = 0
  UNION SELECT 'content', acct_id FROM lenient_pairs WHERE len(differing) > 0
  UNION SELECT 'rule', acct_id FROM lenient_pairs WHERE violation)
SELECT steps.step, if(count(failures.step) > 0, 'failed', 'passed') AS status,
  count(acct_id) AS n_failed, min(acct_id) AS failing_acct_id
FROM unnest(['probe_empty', 'probe_keep', 'probe_derive', 'keys', 'content', 'rule']) steps(step)
LEFT JOIN failures ON steps.step = failures.step
GROUP BY ALL
"""
