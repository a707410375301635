-- CSV objects of the current listing: latest listed row per (bucket, key), key ending '.csv'.
SELECT bucket, key, size, last_modified, etag, storage_class, content_type
FROM (
  SELECT *, row_number() OVER (PARTITION BY bucket, key ORDER BY listed_at DESC) AS rn
  FROM lake_objects
) WHERE rn = 1 AND ends_with(key, '.csv')
