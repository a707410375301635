-- Listing snapshot with the change log applied.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY bucket, key ORDER BY listed_at DESC) AS rn FROM lake_objects
  ) WHERE rn = 1
), ev AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY bucket, key ORDER BY sequencer DESC, event_id DESC) AS rn
    FROM (SELECT DISTINCT ON (event_id) * FROM object_events ORDER BY event_id, arrival_time)
  ) WHERE rn = 1
), j AS (
  SELECT coalesce(c.bucket, e.bucket) AS bucket, coalesce(c.key, e.key) AS key,
         e.event_name IS NOT NULL AND (c.key IS NULL OR e.event_time > c.last_modified) AS by_event,
         e.event_name, e.size AS e_size, e.etag AS e_etag, e.event_time,
         c.size AS l_size, c.etag AS l_etag, c.last_modified
  FROM cur c FULL OUTER JOIN ev e ON c.bucket = e.bucket AND c.key = e.key
)
SELECT bucket, key,
       CASE WHEN by_event THEN e_size ELSE l_size END AS size,
       regexp_replace(CASE WHEN by_event THEN e_etag ELSE l_etag END, '^"+|"+$', '', 'g') AS etag,
       CASE WHEN by_event THEN event_time ELSE last_modified END AS last_modified,
       CASE WHEN by_event THEN 'event' ELSE 'listing' END AS source
FROM j WHERE NOT by_event OR event_name <> 'ObjectRemoved:Delete'
