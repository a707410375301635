-- Same-named source and warehouse table of each discovered object (smallest qualified name wins).
-- DuckDB's upper has no full case mapping; 'ß' upper-cases to 'SS' as in Spark and Python.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY bucket, key ORDER BY listed_at DESC) AS rn FROM lake_objects
  ) WHERE rn = 1 AND ends_with(key, '.csv')
), o AS (
  SELECT 'default/s3/s3-lk/' || bucket || '/' || key AS qualified_name, bucket, key,
         upper(replace(split_part(key, '.', 1), 'ß', 'SS')) AS lookup_name
  FROM cur
), src AS (
  SELECT name, min(qualified_name) AS qn FROM catalog_assets
  WHERE status = 'ACTIVE' AND type_name = 'Table' AND connection_qn = 'default/postgres/1736920001' GROUP BY name
), wh AS (
  SELECT name, min(qualified_name) AS qn FROM catalog_assets
  WHERE status = 'ACTIVE' AND type_name = 'Table' AND connection_qn = 'default/snowflake/1736920044' GROUP BY name
)
SELECT o.qualified_name, o.bucket, o.key, o.lookup_name, src.qn AS source_qn, wh.qn AS warehouse_qn,
       src.qn IS NOT NULL AND wh.qn IS NOT NULL AS matched
FROM o LEFT JOIN src ON src.name = o.lookup_name LEFT JOIN wh ON wh.name = o.lookup_name
