"""DuckDB SQL reference queries for the aggregate comparisons."""

from tieout.jobs.tables_sql import ACCOUNT_CTES, COMMON_COLUMNS, expand_template, total

_LENGTH_FUNCTIONS = {
    **dict.fromkeys(
        ("holder_name", "acct_status", "agent_notes", "tags", "housing"), "len"
    ),
    "card_token": "octet_length",
}
_SIDES = ("legacy", "target")


def _build_profile_query(column: str) -> str:
    is_empty = (
        f"{_LENGTH_FUNCTIONS[column]}({column}) = 0"
        if column in _LENGTH_FUNCTIONS
        else "false"
    )
    return f"""
SELECT '{column}' AS column_name,
  {expand_template(f"(SELECT count(*) - count({column}) FROM $) AS $_nulls", _SIDES)},
  {expand_template(f"(SELECT count(*) FILTER ({is_empty}) FROM $) AS $_empties", _SIDES)},
  {expand_template(f"(SELECT count(DISTINCT {column}) FROM $) AS $_distinct", _SIDES)}
"""


COLUMN_PROFILES = ACCOUNT_CTES + "UNION ALL".join(
    _build_profile_query(column) for column in COMMON_COLUMNS
)

ASSET_TOTALS = f"""{ACCOUNT_CTES}
SELECT CASE grouping(wave, portfolio_id) WHEN 0 THEN 'portfolio' WHEN 1 THEN 'wave' ELSE 'total'
    END AS level,
  wave, portfolio_id,
  coalesce(sum(n) FILTER (in_legacy), 0)::BIGINT AS expected_elements,
  coalesce(sum(n) FILTER (NOT in_legacy), 0)::BIGINT AS target_elements,
  coalesce(sum(amount) FILTER (in_legacy), 0) AS expected_amount,
  coalesce(sum(amount) FILTER (NOT in_legacy), 0) AS target_amount,
  target_amount - expected_amount AS amount_gap
FROM (
  SELECT portfolio_id, true AS in_legacy, len(expected) AS n, {total("expected")} AS amount
  FROM legacy
  UNION ALL SELECT portfolio_id, false, len(assets), {total("assets")} FROM target)
LEFT JOIN portfolios USING (portfolio_id)
GROUP BY ROLLUP (wave, portfolio_id)
"""

_CONTENT_COLUMN_LIST = f"acct_id, {', '.join(COMMON_COLUMNS)}"

# The expected result of the fingerprint comparison, computed by comparing rows directly.
PORTFOLIO_EQUALITY = f"""{ACCOUNT_CTES}
SELECT portfolio_id, sum(ours)::BIGINT AS legacy_rows, sum(theirs)::BIGINT AS target_rows,
  bool_and(ours = theirs) AS same
FROM (
  SELECT {_CONTENT_COLUMN_LIST}, count(*) FILTER (in_legacy) AS ours, count(*) FILTER (NOT in_legacy) AS theirs
  FROM (SELECT {_CONTENT_COLUMN_LIST}, true AS in_legacy FROM legacy
    UNION ALL SELECT {_CONTENT_COLUMN_LIST}, false FROM target)
  GROUP BY ALL)
GROUP BY portfolio_id
"""
