"""DuckDB SQL reference queries for the reconciliation reports."""

from tieout.jobs.tables_sql import (
    ACCOUNT_CTES,
    APPLICATION_ASSETS,
    ASSET_FIELDS,
    COMMON_COLUMNS,
    LENIENT_ACCOUNT_CTES,
    POSTING_CTES,
    VALUE_COLUMNS,
    differing_columns_sql,
    multiset,
    struct_sql,
    union_all_sql,
)

_CASES = ("keep", "derive", "empty")

_KEY_CHECKS = """
SELECT 'keys' AS stage, 'missing' AS check_name, count(*) AS n_checked,
  count(*) FILTER (target_rows = 0) AS n_failed FROM keys WHERE complete
UNION ALL SELECT 'keys', 'extra', count(*), count(*) FILTER (legacy_rows = 0)
  FROM keys WHERE complete
UNION ALL SELECT 'keys', 'null_key', coalesce(sum(legacy_rows + target_rows), 0)::BIGINT,
  coalesce(sum(legacy_rows + target_rows) FILTER (NOT complete), 0)::BIGINT FROM keys"""

_STRICT_CHECKS = f"""{_KEY_CHECKS}
UNION ALL SELECT 'keys', 'repeated', count(*), count(*) FILTER (legacy_rows > 1 OR target_rows > 1)
  FROM keys WHERE complete
UNION ALL SELECT 'content', 'any_column', count(*), count(*) FILTER (len(differing) > 0)
  FROM pairs"""

_COLUMN_CHECK = (
    "SELECT 'content', '$', count(*), count(*) FILTER ('$' IN differing) FROM pairs"
)
_CASE_CHECK = """SELECT 'rule', '$', count(*), count(*) FILTER (violation)
  FROM pairs WHERE l.rule_case = '$'"""

ACCOUNT_SUMMARY = f"""{ACCOUNT_CTES} {_STRICT_CHECKS}
UNION ALL {union_all_sql(_COLUMN_CHECK, COMMON_COLUMNS)}
UNION ALL {union_all_sql(_CASE_CHECK, _CASES)}
"""

POSTING_SUMMARY = f"""{POSTING_CTES} {_STRICT_CHECKS}
UNION ALL {union_all_sql(_COLUMN_CHECK, VALUE_COLUMNS)}
"""

_LENIENT_COLUMN_CHECK = """SELECT 'content', '$', count(DISTINCT acct_id),
  count(DISTINCT acct_id) FILTER ('$' IN differing) FROM lenient_pairs"""
_LENIENT_CASE_CHECK = """SELECT 'rule', '$', count(DISTINCT acct_id),
  count(DISTINCT acct_id) FILTER (violation) FROM lenient_pairs WHERE rule_case = '$'"""

LENIENT_ACCOUNT_SUMMARY = f"""{LENIENT_ACCOUNT_CTES} {_KEY_CHECKS}
UNION ALL SELECT 'content', 'any_column', count(DISTINCT acct_id),
  count(DISTINCT acct_id) FILTER (len(differing) > 0) FROM lenient_pairs
UNION ALL {union_all_sql(_LENIENT_COLUMN_CHECK, COMMON_COLUMNS)}
UNION ALL {union_all_sql(_LENIENT_CASE_CHECK, _CASES)}
"""

_APPLICATION_COLUMNS = (
    "acct_id",
    "submitted_ts",
    "applicant",
    "decisions",
    "bureau_scores",
    "form_fields",
)
_CANONICAL_APPLICATION = f"""app_ref, acct_id, submitted_ts,
    CASE WHEN applicant IS NOT NULL THEN {{
      'full_name': applicant.full_name,
      'employer': {struct_sql("applicant.employer", ("employer_name", "sector"))},
      'contact_order': applicant.contact_order}} END AS applicant,
    {multiset("decisions", ("step_name", "outcome", "reason_codes"))} AS decisions,
    list_sort(bureau_scores) AS bureau_scores,
    list_sort(map_entries(form_fields)) AS form_fields"""

APPLICATION_FINDINGS = f"""
WITH legacy AS (
  SELECT {_CANONICAL_APPLICATION}, {APPLICATION_ASSETS} AS assets
  FROM legacy_applications),
target AS (
  SELECT {_CANONICAL_APPLICATION}, coalesce({multiset("assets", ASSET_FIELDS)}, []) AS assets
  FROM target_applications)
SELECT app_ref, 'keys' AS stage, 'missing' AS check_name
  FROM legacy ANTI JOIN target USING (app_ref)
UNION ALL SELECT app_ref, 'keys', 'extra' FROM target ANTI JOIN legacy USING (app_ref)
UNION ALL SELECT app_ref, 'content', unnest({differing_columns_sql(_APPLICATION_COLUMNS)})
  FROM legacy l JOIN target t USING (app_ref)
UNION ALL SELECT app_ref, 'rule', if(len(l.assets) > 0, 'derive', 'empty')
  FROM legacy l JOIN target t USING (app_ref) WHERE l.assets IS DISTINCT FROM t.assets
"""
