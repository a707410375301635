-- Generated descriptions for undocumented columns of warehouse tables that have a column answer.
WITH gen AS (
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY asset_qn ORDER BY attempt DESC, responded_at DESC, response_id DESC) rn
    FROM model_responses WHERE request_kind = 'column_descriptions'
  ) WHERE rn = 1
), ok AS (
  SELECT asset_qn,
         regexp_replace(replace(replace(coalesce(response_text, ''), '```json', ''), '```', ''), '^\s+|\s+$', '', 'g')
           AS txt
  FROM latest WHERE error IS NULL
), j AS (
  SELECT asset_qn, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS j FROM ok
), members AS (
  SELECT j.asset_qn, e.key, e.value, e.type, e.id FROM j, json_each(j.j) e WHERE j.j IS NOT NULL
), last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY asset_qn, key ORDER BY id DESC) AS rn FROM members)
  WHERE rn = 1
)
SELECT asset_qn, key AS column_name,
       CASE WHEN type = 'VARCHAR' THEN json_extract_string(value, '$') WHEN type = 'NULL' THEN NULL
            ELSE CAST(value AS VARCHAR) END AS description,
       'ok' AS status, CAST(NULL AS VARCHAR) AS error
FROM last
UNION ALL
SELECT asset_qn, NULL, NULL, 'call_error', error FROM latest WHERE error IS NOT NULL
UNION ALL
SELECT asset_qn, NULL, NULL, 'parse_error', NULL FROM j WHERE j IS NULL
), tables AS (
  SELECT DISTINCT qualified_name AS table_qn FROM catalog_assets
  WHERE status = 'ACTIVE' AND type_name = 'Table' AND connection_qn = 'default/snowflake/1736920044'
    AND qualified_name IN (SELECT asset_qn FROM model_responses WHERE request_kind = 'column_descriptions')
), undocumented AS (
  SELECT column_qn, table_qn, name FROM (SELECT DISTINCT * FROM db_columns)
  WHERE table_qn IN (SELECT qualified_name FROM catalog_assets WHERE status = 'ACTIVE' AND type_name = 'Table')
    AND coalesce(user_description, '') = '' AND coalesce(description, '') = ''
)
SELECT u.table_qn, u.column_qn, u.name AS column_name, g.description AS user_description
FROM undocumented u JOIN gen g ON g.asset_qn = u.table_qn AND g.column_name = u.name
WHERE u.table_qn IN (SELECT table_qn FROM tables) AND g.status = 'ok' AND g.description IS NOT NULL
  AND regexp_replace(g.description, '^\s+|\s+$', '', 'g') <> ''
