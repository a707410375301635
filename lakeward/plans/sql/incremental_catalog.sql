-- CSV keys whose latest event (by sequencer, then event_id) is not a delete, created or updated.
WITH ev AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY bucket, key ORDER BY sequencer DESC, event_id DESC) AS rn
    FROM (SELECT DISTINCT ON (event_id) * FROM object_events ORDER BY event_id, arrival_time)
  ) WHERE rn = 1
)
SELECT 'default/s3/s3-lk/' || bucket || '/' || key AS qualified_name, bucket, key, size, etag,
       event_time AS last_event_time,
       CASE WHEN 'default/s3/s3-lk/' || bucket || '/' || key IN (
         SELECT qualified_name FROM catalog_assets WHERE status = 'ACTIVE' AND type_name = 'S3Object')
         THEN 'updated' ELSE 'created' END AS action
FROM ev WHERE ends_with(key, '.csv') AND event_name <> 'ObjectRemoved:Delete'
