-- Source versus warehouse columns of same-named tables by lower-cased name.
WITH t AS (
  SELECT name,
         min(qualified_name) FILTER (WHERE connection_qn = 'default/postgres/1736920001') AS left_qn,
         min(qualified_name) FILTER (WHERE connection_qn = 'default/snowflake/1736920044') AS right_qn
  FROM catalog_assets
  WHERE status = 'ACTIVE' AND type_name = 'Table'
    AND connection_qn IN ('default/postgres/1736920001', 'default/snowflake/1736920044')
  GROUP BY name
), c AS (
  SELECT table_qn, lower(name) AS column_key, arg_max(name, ordinal) AS cname, arg_max(data_type, ordinal) AS ctype
  FROM (SELECT DISTINCT * FROM db_columns) GROUP BY table_qn, lower(name)
), l AS (
  SELECT t.name AS table_name, c.column_key, c.cname, c.ctype FROM t JOIN c ON c.table_qn = t.left_qn
  WHERE t.right_qn IS NOT NULL
), r AS (
  SELECT t.name AS table_name, c.column_key, c.cname, c.ctype FROM t JOIN c ON c.table_qn = t.right_qn
  WHERE t.left_qn IS NOT NULL
)
SELECT coalesce(l.table_name, r.table_name) AS table_name, coalesce(l.column_key, r.column_key) AS column_key,
       CASE WHEN l.cname IS NOT NULL AND r.cname IS NOT NULL THEN 'matching'
            WHEN l.cname IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS status,
       l.cname AS left_name, l.ctype AS left_type, r.cname AS right_name, r.ctype AS right_type
FROM l FULL OUTER JOIN r ON l.table_name = r.table_name AND l.column_key = r.column_key
UNION ALL
SELECT name, NULL, 'error', NULL, NULL, NULL, NULL FROM t WHERE left_qn IS NULL OR right_qn IS NULL
