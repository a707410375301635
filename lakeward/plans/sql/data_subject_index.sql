-- Each e-mail address with each file, document, page and conversation that holds it.
WITH newest AS (
  SELECT bucket, key, arg_max(coalesce(head, ''), fetched_at) AS head FROM object_heads GROUP BY bucket, key
), texts AS (
  SELECT 'object' AS place_kind, 'default/s3/s3-lk/' || bucket || '/' || key AS place_id,
         regexp_extract(head, '(?s)^(.*\n)', 1) AS text FROM newest
  UNION ALL SELECT 'document', doc_id::VARCHAR, text FROM documents
  UNION ALL SELECT 'page', page_id::VARCHAR, html FROM pages
  UNION ALL SELECT 'conversation', conv_id::VARCHAR, text FROM conversations
)
SELECT DISTINCT lower(unnest(regexp_extract_all(text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'))) AS address,
       place_kind, place_id
FROM texts
