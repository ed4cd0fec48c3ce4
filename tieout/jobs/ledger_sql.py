"""The ledger checks, stated in DuckDB SQL."""

from tieout.jobs.tables_sql import (
    POSTING_CTES,
    VALUE_COLUMNS,
    expand_template,
    union_all_sql,
)

_VALUE_COLUMN_LIST = ", ".join(VALUE_COLUMNS)

_COMBINED_LEDGER_CTES = f"""{POSTING_CTES},
ledgers AS (
  SELECT true AS in_legacy, acct_id, posting_seq, {_VALUE_COLUMN_LIST} FROM legacy
  UNION ALL SELECT false, acct_id, posting_seq, {_VALUE_COLUMN_LIST} FROM target_postings)"""

_ROW_COUNTS = """count(*) FILTER (in_legacy) AS legacy_rows,
  count(*) FILTER (NOT in_legacy) AS target_rows"""

_DIFFERING_CELL = """
SELECT acct_id, posting_seq, '$' AS column_name,
  CASE WHEN t.$ IS NULL THEN 'lost' WHEN l.$ IS NULL THEN 'filled' ELSE 'changed' END AS kind
FROM pairs WHERE l.$ IS DISTINCT FROM t.$"""

# Without the two values, since each engine spells numbers and times in its own way.
DIFFERING_POSTING_CELLS = POSTING_CTES + union_all_sql(_DIFFERING_CELL, VALUE_COLUMNS)


def upper_case(text: str) -> str:
    """Upper-casing as Unicode defines it for the sharp s, which DuckDB keeps as one letter."""
    return f"upper(replace({text}, 'ß', 'ss'))"


_SAME_TEXT = f"""{upper_case("trim(l.$, ' ')")} = {upper_case("trim(t.$, ' ')")}"""
_TOLERANCE_PREDICATES = {
    "amount": "abs(l.$ - t.$) <= 0.01",
    "currency_code": _SAME_TEXT,
    "fx_rate": "isfinite(l.$) AND isfinite(t.$) AND abs(l.$ - t.$) <= 1e-6 * abs(l.$)",
    "memo": _SAME_TEXT,
    "posted_ts": "abs(epoch_us(l.$) - epoch_us(t.$)) < 1000000",
    "posting_type": _SAME_TEXT,
}
_BEYOND_TOLERANCE = ", ".join(
    expand_template(
        f"CASE WHEN l.$ IS DISTINCT FROM t.$ AND ({test}) IS NOT TRUE THEN '$' END",
        [column],
    )
    for column, test in _TOLERANCE_PREDICATES.items()
)

TOLERANT_POSTING_MISMATCHES = f"""{POSTING_CTES}
SELECT acct_id, posting_seq, concat_ws(',', {_BEYOND_TOLERANCE}) AS differing_columns
FROM pairs WHERE differing_columns <> ''
"""

KEYLESS_POSTING_DIFFERENCES = f"""
SELECT acct_id, {_VALUE_COLUMN_LIST}, {_ROW_COUNTS}
FROM (
  SELECT true AS in_legacy, acct_id, {_VALUE_COLUMN_LIST} FROM legacy_postings
  UNION ALL SELECT false, acct_id, {_VALUE_COLUMN_LIST} FROM target_postings)
GROUP BY ALL HAVING legacy_rows <> target_rows
"""

REKEYED_POSTINGS = f"""
WITH held AS (SELECT * EXCLUDE (loaded_ts) FROM target_postings),
departed AS (
  SELECT *, count(*) OVER (PARTITION BY {_VALUE_COLUMN_LIST}) AS n_departed
  FROM (FROM legacy_postings EXCEPT FROM held)),
arrived AS (
  SELECT *, count(*) OVER (PARTITION BY {_VALUE_COLUMN_LIST}) AS n_candidates
  FROM (FROM held EXCEPT FROM legacy_postings)
  QUALIFY row_number() OVER (
    PARTITION BY {_VALUE_COLUMN_LIST} ORDER BY acct_id NULLS FIRST, posting_seq NULLS FIRST) = 1)
SELECT l.acct_id AS legacy_acct_id, l.posting_seq AS legacy_posting_seq,
  t.acct_id AS target_acct_id, t.posting_seq AS target_posting_seq, n_departed, n_candidates
FROM departed l JOIN arrived t ON {expand_template("l.$ IS NOT DISTINCT FROM t.$", VALUE_COLUMNS, " AND ")}
"""

_DIFFERING_SLICE = f"""
SELECT '$' AS level, date_trunc('$', posted_ts)::TIMESTAMP AS slice_start, {_ROW_COUNTS}
FROM ledgers WHERE posted_ts IS NOT NULL GROUP BY slice_start
HAVING list_sort(list((acct_id, posting_seq, {_VALUE_COLUMN_LIST})) FILTER (in_legacy))
  IS DISTINCT FROM list_sort(list((acct_id, posting_seq, {_VALUE_COLUMN_LIST})) FILTER (NOT in_legacy))"""

DIFFERING_TIME_SLICES = _COMBINED_LEDGER_CTES + union_all_sql(
    _DIFFERING_SLICE, ("day", "hour", "minute")
)

DAILY_CONTROL_TOTALS = f"""{_COMBINED_LEDGER_CTES}
SELECT posted_ts::DATE AS posted_date, currency_code, {_ROW_COUNTS},
  coalesce(sum(amount) FILTER (in_legacy AND amount > 0), 0) AS legacy_debits,
  coalesce(sum(amount) FILTER (NOT in_legacy AND amount > 0), 0) AS target_debits,
  coalesce(sum(amount) FILTER (in_legacy AND amount < 0), 0) AS legacy_credits,
  coalesce(sum(amount) FILTER (NOT in_legacy AND amount < 0), 0) AS target_credits,
  legacy_rows = target_rows AND legacy_debits = target_debits AND legacy_credits = target_credits
    AS balanced
FROM ledgers GROUP BY posted_date, currency_code
"""

MISSING_POSTING_RUNS = f"""{POSTING_CTES}
SELECT acct_id, min(posting_seq) AS first_seq, max(posting_seq) AS last_seq, count(*) AS n_postings,
  min(posted_ts) AS first_posted_ts, max(posted_ts) AS last_posted_ts,
  coalesce(sum(amount), 0)::DECIMAL(38, 4) AS lost_amount
FROM (
  SELECT *, count(*) FILTER (target_rows > 0) OVER (PARTITION BY acct_id ORDER BY posting_seq)
    AS n_arrived_before
  FROM legacy JOIN keys USING (acct_id, posting_seq))
WHERE target_rows = 0 GROUP BY acct_id, n_arrived_before
"""

RUNNING_TOTAL_BREAKS = f"""{_COMBINED_LEDGER_CTES}
SELECT acct_id, min(posting_seq) FILTER (gap <> 0) AS first_break_seq,
  count(*) FILTER (gap <> 0) AS n_broken, max(abs(gap)) AS largest_gap,
  arg_max(gap, posting_seq) AS final_gap
FROM (
  SELECT DISTINCT acct_id, posting_seq,
    sum(coalesce(if(in_legacy, -amount, amount), 0))
      OVER (PARTITION BY acct_id ORDER BY posting_seq) AS gap
  FROM ledgers WHERE acct_id IS NOT NULL AND posting_seq IS NOT NULL)
GROUP BY acct_id HAVING n_broken > 0
"""
