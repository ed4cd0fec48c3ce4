"""DuckDB SQL queries for the exact values that the estimates approximate."""

from tieout.jobs.tables_sql import (
    ACCOUNT_CTES,
    POSTING_CTES,
    VALUE_COLUMNS,
    union_all_sql,
)

EXACT_KEY_OVERLAP = f"""{POSTING_CTES}
SELECT count(*) FILTER (legacy_rows > 0) AS legacy_keys,
  count(*) FILTER (target_rows > 0) AS target_keys, count(*) AS all_keys,
  count(*) FILTER (legacy_rows > 0 AND target_rows > 0) AS shared_keys
FROM keys WHERE complete
"""

_CARDINALITY = """
SELECT 'legacy' AS side, '$' AS column_name, count($) AS n_filled, count(DISTINCT $) AS n_distinct
FROM legacy_postings
UNION ALL SELECT 'target', '$', count($), count(DISTINCT $) FROM target_postings"""

EXACT_CARDINALITIES = union_all_sql(
    _CARDINALITY, ("acct_id", "posting_seq", *VALUE_COLUMNS)
)

SORTED_ASSET_AMOUNTS = f"""{ACCOUNT_CTES}
SELECT portfolio_id, side, list_sort(list(e.assets_amount)) AS amounts
FROM (
  SELECT portfolio_id, 'expected' AS side, unnest(expected) AS e FROM legacy
  UNION ALL SELECT portfolio_id, 'target', unnest(assets) FROM target)
WHERE e.assets_amount IS NOT NULL GROUP BY ALL
"""

_MISMATCH_RATE = """
SELECT '$' AS column_name, count(*) AS n_pairs, avg(('$' IN differing)::INT) AS rate FROM pairs"""

EXACT_MISMATCH_RATES = POSTING_CTES + union_all_sql(_MISMATCH_RATE, VALUE_COLUMNS)

MISSING_POSTINGS = """
SELECT DISTINCT acct_id, posting_seq, posted_ts, amount
FROM legacy_postings ANTI JOIN target_postings USING (acct_id, posting_seq)
"""
