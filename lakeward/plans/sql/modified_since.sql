-- Discovered objects modified strictly after the mark 2024-12-01T00:00:00Z.
SELECT bucket, key, size, last_modified, etag, storage_class, content_type
FROM (
  SELECT *, row_number() OVER (PARTITION BY bucket, key ORDER BY listed_at DESC) AS rn FROM lake_objects
) WHERE rn = 1 AND ends_with(key, '.csv') AND last_modified > TIMESTAMPTZ '2024-12-01 00:00:00+00'
