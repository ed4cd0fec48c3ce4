"""DuckDB SQL reference queries for the message checks."""

from tieout.jobs.tables_sql import ASSET_FIELDS, expand_template, multiset, total

_TIME_FIELD = "assets_reported_utc_timestamp"
_TIME_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"
_AMOUNT_FIELDS = ("assets_amount", "untaxed_income_amount")
_BAD_AMOUNT = """((e ->> '$') IS NOT NULL AND (json_type(e, '$') NOT IN ('BIGINT', 'UBIGINT')
        OR try_cast(e ->> '$' AS BIGINT) IS NULL))"""

_PARSED_MESSAGE_CTES = f"""
WITH documents AS (
  SELECT DISTINCT *, if(json_valid(payload), payload, NULL) AS document FROM asset_messages),
objects AS (SELECT *, json_extract(document, '$.assets[*]') AS items FROM documents),
parsed AS (
  SELECT message_id, acct_id, published_ts,
    CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
      WHEN json_type(document, '$.assets') IS DISTINCT FROM 'ARRAY'
        OR len([e FOR e IN items IF json_type(e) IS DISTINCT FROM 'OBJECT']) > 0 THEN 'no_assets'
      WHEN len([e FOR e IN items IF {expand_template(_BAD_AMOUNT, _AMOUNT_FIELDS, " OR ")}
        OR ((e ->> '{_TIME_FIELD}') IS NOT NULL AND (try_cast(e ->> '{_TIME_FIELD}' AS TIMESTAMP) IS NULL
          OR NOT regexp_full_match(e ->> '{_TIME_FIELD}', '{_TIME_PATTERN}')))]) > 0 THEN 'bad_field'
      ELSE 'accepted' END AS status,
    list_sort([{{
      {expand_template("'$': e ->> '$'", ASSET_FIELDS[:4])},
      '{_TIME_FIELD}': try_cast(e ->> '{_TIME_FIELD}' AS TIMESTAMP),
      {expand_template("'$': try_cast(e ->> '$' AS BIGINT)", _AMOUNT_FIELDS)}}} FOR e IN items]) AS assets
  FROM objects)"""

INGESTED_MESSAGES = f"""{_PARSED_MESSAGE_CTES}
SELECT message_id, acct_id, status, len(assets) AS n_assets, {total("assets")} AS assets_total,
  list_max([e.{_TIME_FIELD} FOR e IN assets]) AS latest_reported_ts
FROM parsed WHERE status = 'accepted'
UNION ALL
SELECT message_id, acct_id, status, NULL, NULL, NULL FROM parsed WHERE status <> 'accepted'
"""

LAST_MESSAGE_STATUS = f"""{_PARSED_MESSAGE_CTES},
stored AS (
  SELECT acct_id, count(*) AS n_rows,
    first(coalesce({multiset("assets", ASSET_FIELDS)}, [])) AS held
  FROM target_accounts GROUP BY acct_id)
SELECT acct_id, message_id,
  CASE WHEN status <> 'accepted' THEN 'unreadable' WHEN n_rows IS NULL THEN 'no_account'
    WHEN n_rows > 1 THEN 'ambiguous' WHEN assets IS NOT DISTINCT FROM held THEN 'match'
    ELSE 'mismatch' END AS status
FROM parsed LEFT JOIN stored USING (acct_id)
QUALIFY row_number() OVER (PARTITION BY acct_id ORDER BY published_ts DESC, message_id DESC) = 1
"""
