-- Assets downstream of deleted objects along active table lineage, least hops, depth at most 10.
WITH RECURSIVE ev AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY bucket, key ORDER BY sequencer DESC, event_id DESC) AS rn
    FROM (SELECT DISTINCT ON (event_id) * FROM object_events ORDER BY event_id, arrival_time)
  ) WHERE rn = 1
), seeds AS (
  SELECT 'default/s3/s3-lk/' || bucket || '/' || key AS node FROM ev WHERE event_name = 'ObjectRemoved:Delete'
), e AS (
  SELECT DISTINCT i AS src, o AS dst
  FROM (SELECT unnest(inputs) AS i, outputs FROM lineage_edges WHERE status = 'ACTIVE' AND type_name = 'Process')
       , unnest(outputs) AS u(o)
  WHERE i IS NOT NULL AND o IS NOT NULL
), r(node, hops) AS (
  SELECT node, 0 FROM seeds
  UNION
  SELECT e.dst, r.hops + 1 FROM r JOIN e ON e.src = r.node WHERE r.hops < 10
)
SELECT node AS asset_qn, CAST(min(hops) AS INTEGER) AS hops FROM r
WHERE node NOT IN (SELECT node FROM seeds) GROUP BY node
