"""DuckDB SQL reference queries for the renumbering checks, recursing one hop at a time."""

_SUCCESSOR_CTES = """
WITH RECURSIVE successors AS (
  SELECT old_acct_id, new_acct_id FROM renumberings
  QUALIFY row_number() OVER (
    PARTITION BY old_acct_id ORDER BY renumbered_ts DESC, new_acct_id DESC) = 1)"""

RESOLVED_RENUMBERINGS = f"""{_SUCCESSOR_CTES},
walks AS (
  SELECT old_acct_id AS origin, new_acct_id AS id, [old_acct_id] AS visited FROM successors
  UNION ALL
  SELECT origin, new_acct_id, list_append(visited, id)
  FROM walks JOIN successors ON old_acct_id = id WHERE NOT list_contains(visited, id))
SELECT old_acct_id, id AS final_acct_id, len(visited) AS hops, id IS NULL AS loops
FROM successors
LEFT JOIN (FROM walks WHERE id NOT IN (SELECT old_acct_id FROM successors)) ON origin = old_acct_id
"""

RENUMBERED_KEY_STATUS = f"""{_SUCCESSOR_CTES},
legacy AS (SELECT DISTINCT acct_id FROM legacy_accounts WHERE acct_id IS NOT NULL),
target AS (SELECT DISTINCT acct_id FROM target_accounts WHERE acct_id IS NOT NULL),
walks AS (
  SELECT acct_id AS origin, acct_id AS id, []::BIGINT[] AS visited FROM legacy
  UNION ALL
  SELECT origin, new_acct_id, list_append(visited, id)
  FROM walks JOIN successors ON old_acct_id = id
  WHERE NOT list_contains(visited, id) AND id NOT IN (FROM target)),
found AS (FROM walks WHERE id IN (FROM target))
SELECT acct_id AS legacy_acct_id, id AS target_acct_id,
  CASE WHEN id IS NULL THEN 'missing' WHEN len(visited) = 0 THEN 'ok' ELSE 'renumbered' END
    AS status,
  len(visited) AS hops
FROM legacy LEFT JOIN found ON origin = acct_id
UNION ALL SELECT NULL, acct_id, 'extra', NULL FROM target ANTI JOIN found ON id = acct_id
"""

FAMILY_BALANCES = """
WITH RECURSIVE links AS (
  SELECT old_acct_id AS id, new_acct_id AS other FROM renumberings
  UNION SELECT new_acct_id, old_acct_id FROM renumberings),
reachable AS (
  SELECT id, id AS other FROM links
  UNION SELECT reachable.id, links.other FROM reachable JOIN links ON links.id = reachable.other),
families AS (SELECT id AS acct_id, min(other) AS family_id FROM reachable GROUP BY id)
SELECT family_id, count(DISTINCT acct_id) AS n_ids, count(*) FILTER (in_legacy) AS legacy_rows,
  count(*) FILTER (NOT in_legacy) AS target_rows,
  coalesce(sum(balance) FILTER (in_legacy), 0) AS legacy_balance,
  coalesce(sum(balance) FILTER (NOT in_legacy), 0) AS target_balance,
  legacy_balance = target_balance AS balanced
FROM families LEFT JOIN (
  SELECT acct_id, balance, true AS in_legacy FROM legacy_accounts
  UNION ALL SELECT acct_id, balance, false FROM target_accounts) USING (acct_id)
GROUP BY family_id
"""
