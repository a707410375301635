-- Two runs a day apart: CSV objects changed since 30 days before the first, then since the first.
WITH runs AS (
  SELECT TIMESTAMPTZ '2025-01-01 00:00:00Z' AS run_start, TIMESTAMPTZ '2025-01-01 00:00:00Z' - INTERVAL 30 DAY AS mark
  UNION ALL SELECT TIMESTAMPTZ '2025-01-02 00:00:00Z', TIMESTAMPTZ '2025-01-01 00:00:00Z'
), seen AS (
  SELECT run_start, mark, bucket, key, arg_max(size, listed_at) AS size, arg_max(last_modified, listed_at) AS last_modified
  FROM runs JOIN lake_objects ON listed_at <= run_start WHERE key LIKE '%.csv' GROUP BY ALL
), taken AS (
  SELECT *, 'default/s3/s3-lk/' || bucket || '/' || key AS qualified_name FROM seen WHERE last_modified > mark
)
SELECT run_start, qualified_name, mark, size, last_modified,
       CASE WHEN qualified_name IN (SELECT qualified_name FROM catalog_assets WHERE status = 'ACTIVE' AND type_name = 'S3Object')
              OR row_number() OVER (PARTITION BY qualified_name ORDER BY run_start) > 1 THEN 'updated' ELSE 'created' END AS action
FROM taken
