-- Catalog metadata of each discovered object.
-- DuckDB's upper has no full case mapping; 'ß' upper-cases to 'SS' as in Spark and Python.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY bucket, key ORDER BY listed_at DESC) AS rn FROM lake_objects
  ) WHERE rn = 1 AND ends_with(key, '.csv')
)
SELECT bucket, key,
       'arn:aws:s3:::' || bucket || '-lk/' || key AS arn,
       'default/s3/s3-lk/' || bucket || '/' || key AS qualified_name,
       upper(replace(substr(key, 1, length(key) - 4), 'ß', 'SS')) AS table_name,
       regexp_replace(etag, '^"+|"+$', '', 'g') AS etag,
       coalesce(storage_class, 'STANDARD') AS storage_class,
       coalesce(content_type, 'text/csv') AS content_type,
       size, last_modified
FROM cur
