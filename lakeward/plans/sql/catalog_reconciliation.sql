-- Listing versus catalog: new, present and missing lake objects.
WITH cur AS (
  SELECT bucket, key FROM (
    SELECT *, row_number() OVER (PARTITION BY bucket, key ORDER BY listed_at DESC) AS rn FROM lake_objects
  ) WHERE rn = 1
), listed AS (
  SELECT 'default/s3/s3-lk/' || bucket || '/' || key AS qn, ends_with(key, '.csv') AS is_csv FROM cur
), cat AS (
  SELECT qualified_name, guid FROM catalog_assets WHERE status = 'ACTIVE' AND type_name = 'S3Object'
)
SELECT qn AS qualified_name, CAST(NULL AS VARCHAR) AS guid, 'new' AS status
FROM listed WHERE is_csv AND qn NOT IN (SELECT qualified_name FROM cat)
UNION ALL
SELECT qualified_name, guid,
       CASE WHEN qualified_name IN (SELECT qn FROM listed) THEN 'present' ELSE 'missing' END
FROM cat
