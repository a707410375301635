-- Assets to create: absent discovered objects, their missing buckets, and the connection if needed.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY bucket, key ORDER BY listed_at DESC) AS rn FROM lake_objects
  ) WHERE rn = 1 AND ends_with(key, '.csv')
), act AS (SELECT * FROM catalog_assets WHERE status = 'ACTIVE'),
absent AS (
  SELECT 'default/s3/s3-lk/' || bucket || '/' || key AS qualified_name, bucket, key FROM cur
  WHERE 'default/s3/s3-lk/' || bucket || '/' || key NOT IN (
    SELECT qualified_name FROM act WHERE type_name = 'S3Object')
), created AS (
  SELECT qualified_name, 'S3Object' AS type_name, key AS name, 'default/s3/s3-lk/' || bucket AS parent_qn,
         'default/s3/s3-lk' AS connection_qn FROM absent
  UNION ALL
  SELECT DISTINCT 'default/s3/s3-lk/' || bucket, 'S3Bucket', bucket, 'default/s3/s3-lk', 'default/s3/s3-lk'
  FROM absent WHERE 'default/s3/s3-lk/' || bucket NOT IN (SELECT qualified_name FROM act WHERE type_name = 'S3Bucket')
)
SELECT * FROM created
UNION ALL
SELECT 'default/s3/s3-lk', 'Connection', 's3-lk', NULL, 'default/s3/s3-lk'
WHERE EXISTS (SELECT 1 FROM created) AND 'default/s3/s3-lk' NOT IN (SELECT qualified_name FROM act)
