-- Warehouse column descriptions from the curated dictionary, or generated text for tables it does not cover.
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
  SELECT DISTINCT qualified_name AS table_qn, name AS table_name FROM catalog_assets
  WHERE status = 'ACTIVE' AND type_name = 'Table' AND connection_qn = 'default/snowflake/1736920044'
), dict AS (
  SELECT table_name, column_name, arg_max(description, (updated_at, description)) AS text
  FROM column_dictionary WHERE description IS NOT NULL AND regexp_replace(description, '^\s+|\s+$', '', 'g') <> ''
  GROUP BY table_name, column_name
), dict_rows AS (
  SELECT t.table_qn, d.column_name, d.text, 'dictionary' AS source FROM tables t JOIN dict d USING (table_name)
), gen_rows AS (
  SELECT g.asset_qn AS table_qn, g.column_name, g.description AS text, 'generated' AS source
  FROM gen g WHERE g.status = 'ok' AND g.asset_qn IN (SELECT table_qn FROM tables)
    AND g.asset_qn NOT IN (SELECT table_qn FROM dict_rows)
), entries AS (SELECT * FROM dict_rows UNION ALL SELECT * FROM gen_rows)
SELECT c.column_qn, c.table_qn, c.name, e.text AS user_description, e.source
FROM (SELECT DISTINCT * FROM db_columns) c JOIN entries e ON e.table_qn = c.table_qn AND e.column_name = c.name
