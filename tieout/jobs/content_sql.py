"""DuckDB reference queries for the content comparison jobs."""

from tieout.jobs.tables_sql import (
    ACCOUNT_CTES,
    ADDRESS_FIELDS,
    COMMON_COLUMNS,
    HOUSING_FIELDS,
    INCOME_FIELDS,
    LENIENT_ACCOUNT_CTES,
    SCALAR_COLUMNS,
    lenient_multiset,
    expand_template,
    multiset,
    count_occurrences_sql,
    surplus,
    union_all_sql,
)

ACCOUNT_MATCH_FLAGS = f"""{ACCOUNT_CTES}
SELECT acct_id, {expand_template("l.$ IS NOT DISTINCT FROM t.$ AS $_match", COMMON_COLUMNS)},
  len(differing) = 0 AS row_match
FROM pairs
"""

SPOT_CHECKS = f"""{LENIENT_ACCOUNT_CTES}
SELECT acct_id, column_name, column_name NOT IN lowest.differing AS strict_match,
  column_name NOT IN lenient_pairs.differing AS lenient_match
FROM (
  SELECT *, unnest([{expand_template("'$'", COMMON_COLUMNS)}]) AS column_name
  FROM (FROM pairs ORDER BY acct_id LIMIT 100)) lowest
JOIN lenient_pairs USING (acct_id)
"""

_DIFFERING_CELL = """
SELECT acct_id, '$' AS column_name,
  CASE WHEN t.$ IS NULL THEN 'lost' WHEN l.$ IS NULL THEN 'filled' ELSE 'changed' END AS kind
FROM pairs WHERE l.$ IS DISTINCT FROM t.$"""

# Omit the legacy and target values, since each engine formats numbers and timestamps differently.
DIFFERING_ACCOUNT_CELLS = ACCOUNT_CTES + union_all_sql(_DIFFERING_CELL, COMMON_COLUMNS)

CONTENT_MISMATCHES = f"""{ACCOUNT_CTES}
SELECT acct_id, array_to_string(names, ',') AS differing_columns, len(names) AS n_differing
FROM (
  SELECT acct_id, [c FOR c IN differing IF c NOT IN ('updated_ts', 'agent_notes')] AS names
  FROM pairs)
WHERE len(names) > 0
"""

LENIENT_CONTENT_MISMATCHES = f"""{LENIENT_ACCOUNT_CTES}
SELECT acct_id, count(*) AS n_row_pairs, count(*) FILTER (len(differing) > 0) AS n_failed
FROM lenient_pairs GROUP BY acct_id HAVING n_failed > 0
"""

_NULL_ON_ONE_SIDE = """
SELECT acct_id, '$' AS column_name, if(t.$ IS NULL, 'lost', 'filled') AS reason
FROM pairs WHERE (l.$ IS NULL) <> (t.$ IS NULL)"""

SILENT_CONTENT_CHANGES = f"""{ACCOUNT_CTES}
{union_all_sql(_NULL_ON_ONE_SIDE, (*SCALAR_COLUMNS, "tags", "housing"))}
UNION ALL SELECT acct_id, 'address', 'null_struct' FROM pairs
WHERE (l.address IS NULL) <> (t.address IS NULL)
  AND coalesce({expand_template("l.address.$, t.address.$", ADDRESS_FIELDS)}) IS NULL
UNION ALL SELECT acct_id, 'housing', 'nested' FROM pairs
WHERE l.housing IS DISTINCT FROM t.housing
  AND {lenient_multiset("l.housing", HOUSING_FIELDS, "reported_ts")}
  IS NOT DISTINCT FROM {lenient_multiset("t.housing", HOUSING_FIELDS, "reported_ts")}
"""

TAG_DIFFERENCES = f"""{ACCOUNT_CTES}
SELECT DISTINCT acct_id, tag, {count_occurrences_sql("l.tags", "tag")} AS legacy_count,
  {count_occurrences_sql("t.tags", "tag")} AS target_count
FROM (SELECT *, unnest(list_concat(l.tags, t.tags)) AS tag FROM pairs)
WHERE coalesce(legacy_count, 0) <> coalesce(target_count, 0)
"""

_ADDRESS_FIELD = """SELECT acct_id, '$' AS field_name, l.address.$ AS legacy_value,
    t.address.$ AS target_value FROM pairs"""

ADDRESS_FIELD_DIFFERENCES = f"""{ACCOUNT_CTES}
FROM (
  {union_all_sql(_ADDRESS_FIELD, ADDRESS_FIELDS)}
  UNION ALL SELECT acct_id, 'address', if(l.address IS NULL, NULL, 'present'),
    if(t.address IS NULL, NULL, 'present') FROM pairs)
WHERE legacy_value IS DISTINCT FROM target_value
"""

HOUSING_ELEMENT_DIFFERENCES = f"""{ACCOUNT_CTES}
SELECT DISTINCT acct_id, e IS NULL AS null_element, {expand_template("e.$", HOUSING_FIELDS)},
  coalesce({count_occurrences_sql("l.housing", "e")}, 0) AS legacy_count,
  coalesce({count_occurrences_sql("t.housing", "e")}, 0) AS target_count
FROM (SELECT *, unnest(list_concat(l.housing, t.housing)) AS e FROM pairs)
WHERE legacy_count <> target_count
"""

FORM_FIELD_DIFFERENCES = """
SELECT DISTINCT app_ref, field_key,
  CASE WHEN map_contains(theirs, field_key) IS NOT TRUE THEN 'lost'
    WHEN map_contains(ours, field_key) IS NOT TRUE THEN 'added' ELSE 'changed' END AS kind,
  ours[field_key] AS legacy_value, theirs[field_key] AS target_value
FROM (
  SELECT app_ref, l.form_fields AS ours, t.form_fields AS theirs,
    unnest(list_concat(map_keys(l.form_fields), map_keys(t.form_fields))) AS field_key
  FROM legacy_applications l JOIN target_applications t USING (app_ref))
WHERE kind <> 'changed' OR legacy_value IS DISTINCT FROM target_value
"""

_CARRIED_FIELDS = (*INCOME_FIELDS[:5], "annual_income")

INCOME_CARRYOVER = f"""{ACCOUNT_CTES}
SELECT acct_id, {surplus("ours", "theirs")} AS n_lost, {surplus("theirs", "ours")} AS n_added,
  CASE WHEN ours IS NULL THEN 'legacy' WHEN theirs IS NULL THEN 'target' END AS null_side
FROM (
  SELECT acct_id, {multiset("l.income", _CARRIED_FIELDS)} AS ours,
    {multiset("t.income", _CARRIED_FIELDS)} AS theirs
  FROM pairs)
WHERE ours IS DISTINCT FROM theirs
"""

_ACCOUNT_JSON = """
SELECT '$' AS side, acct_id,
  '{' || concat_ws(',',
    '"city":' || to_json(address.city),
    '"postcode":' || to_json(address.postcode),
    '"street":' || to_json(address.street)) || '}' AS address_json,
  '[' || array_to_string(list_sort(['{' || concat_ws(',',
    '"housing_type":' || to_json(e.housing_type),
    '"monthly_payment":' || e.monthly_payment,
    '"reported_ts":' || strftime(e.reported_ts, '"%Y-%m-%dT%H:%M:%S.%g"')) || '}'
    FOR e IN housing]), ',') || ']' AS housing_json
FROM $_accounts"""

CANONICAL_ACCOUNT_JSON = union_all_sql(_ACCOUNT_JSON, ("legacy", "target"))
