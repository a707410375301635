-- Per text column and pattern: non-null rows, rows with a match anywhere, share, and the flag at 0.001.
WITH c AS (
  SELECT 'documents' AS table_name, 'text' AS column_name, 'email' AS pattern, count(text) AS rows, count(*) FILTER (WHERE regexp_matches(text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')) AS hits FROM documents
  UNION ALL
  SELECT 'documents' AS table_name, 'text' AS column_name, 'phone' AS pattern, count(text) AS rows, count(*) FILTER (WHERE regexp_matches(text, '\+\d{1,3} ?\(\d{3}\) ?\d{3}-\d{4}')) AS hits FROM documents
  UNION ALL
  SELECT 'documents' AS table_name, 'text' AS column_name, 'card' AS pattern, count(text) AS rows, count(*) FILTER (WHERE regexp_matches(text, '\b\d{16}\b')) AS hits FROM documents
  UNION ALL
  SELECT 'documents' AS table_name, 'text' AS column_name, 'ipv4' AS pattern, count(text) AS rows, count(*) FILTER (WHERE regexp_matches(text, '\b\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\b')) AS hits FROM documents
  UNION ALL
  SELECT 'pages' AS table_name, 'url' AS column_name, 'email' AS pattern, count(url) AS rows, count(*) FILTER (WHERE regexp_matches(url, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')) AS hits FROM pages
  UNION ALL
  SELECT 'pages' AS table_name, 'url' AS column_name, 'phone' AS pattern, count(url) AS rows, count(*) FILTER (WHERE regexp_matches(url, '\+\d{1,3} ?\(\d{3}\) ?\d{3}-\d{4}')) AS hits FROM pages
  UNION ALL
  SELECT 'pages' AS table_name, 'url' AS column_name, 'card' AS pattern, count(url) AS rows, count(*) FILTER (WHERE regexp_matches(url, '\b\d{16}\b')) AS hits FROM pages
  UNION ALL
  SELECT 'pages' AS table_name, 'url' AS column_name, 'ipv4' AS pattern, count(url) AS rows, count(*) FILTER (WHERE regexp_matches(url, '\b\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\b')) AS hits FROM pages
  UNION ALL
  SELECT 'pages' AS table_name, 'html' AS column_name, 'email' AS pattern, count(html) AS rows, count(*) FILTER (WHERE regexp_matches(html, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')) AS hits FROM pages
  UNION ALL
  SELECT 'pages' AS table_name, 'html' AS column_name, 'phone' AS pattern, count(html) AS rows, count(*) FILTER (WHERE regexp_matches(html, '\+\d{1,3} ?\(\d{3}\) ?\d{3}-\d{4}')) AS hits FROM pages
  UNION ALL
  SELECT 'pages' AS table_name, 'html' AS column_name, 'card' AS pattern, count(html) AS rows, count(*) FILTER (WHERE regexp_matches(html, '\b\d{16}\b')) AS hits FROM pages
  UNION ALL
  SELECT 'pages' AS table_name, 'html' AS column_name, 'ipv4' AS pattern, count(html) AS rows, count(*) FILTER (WHERE regexp_matches(html, '\b\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\b')) AS hits FROM pages
  UNION ALL
  SELECT 'conversations' AS table_name, 'text' AS column_name, 'email' AS pattern, count(text) AS rows, count(*) FILTER (WHERE regexp_matches(text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')) AS hits FROM conversations
  UNION ALL
  SELECT 'conversations' AS table_name, 'text' AS column_name, 'phone' AS pattern, count(text) AS rows, count(*) FILTER (WHERE regexp_matches(text, '\+\d{1,3} ?\(\d{3}\) ?\d{3}-\d{4}')) AS hits FROM conversations
  UNION ALL
  SELECT 'conversations' AS table_name, 'text' AS column_name, 'card' AS pattern, count(text) AS rows, count(*) FILTER (WHERE regexp_matches(text, '\b\d{16}\b')) AS hits FROM conversations
  UNION ALL
  SELECT 'conversations' AS table_name, 'text' AS column_name, 'ipv4' AS pattern, count(text) AS rows, count(*) FILTER (WHERE regexp_matches(text, '\b\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\b')) AS hits FROM conversations
  UNION ALL
  SELECT 'events' AS table_name, 'props' AS column_name, 'email' AS pattern, count(props) AS rows, count(*) FILTER (WHERE regexp_matches(props, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')) AS hits FROM events
  UNION ALL
  SELECT 'events' AS table_name, 'props' AS column_name, 'phone' AS pattern, count(props) AS rows, count(*) FILTER (WHERE regexp_matches(props, '\+\d{1,3} ?\(\d{3}\) ?\d{3}-\d{4}')) AS hits FROM events
  UNION ALL
  SELECT 'events' AS table_name, 'props' AS column_name, 'card' AS pattern, count(props) AS rows, count(*) FILTER (WHERE regexp_matches(props, '\b\d{16}\b')) AS hits FROM events
  UNION ALL
  SELECT 'events' AS table_name, 'props' AS column_name, 'ipv4' AS pattern, count(props) AS rows, count(*) FILTER (WHERE regexp_matches(props, '\b\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\b')) AS hits FROM events
  UNION ALL
  SELECT 'benchmark' AS table_name, 'text' AS column_name, 'email' AS pattern, count(text) AS rows, count(*) FILTER (WHERE regexp_matches(text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')) AS hits FROM benchmark
  UNION ALL
  SELECT 'benchmark' AS table_name, 'text' AS column_name, 'phone' AS pattern, count(text) AS rows, count(*) FILTER (WHERE regexp_matches(text, '\+\d{1,3} ?\(\d{3}\) ?\d{3}-\d{4}')) AS hits FROM benchmark
  UNION ALL
  SELECT 'benchmark' AS table_name, 'text' AS column_name, 'card' AS pattern, count(text) AS rows, count(*) FILTER (WHERE regexp_matches(text, '\b\d{16}\b')) AS hits FROM benchmark
  UNION ALL
  SELECT 'benchmark' AS table_name, 'text' AS column_name, 'ipv4' AS pattern, count(text) AS rows, count(*) FILTER (WHERE regexp_matches(text, '\b\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\b')) AS hits FROM benchmark
  UNION ALL
  SELECT 'object_heads' AS table_name, 'head' AS column_name, 'email' AS pattern, count(head) AS rows, count(*) FILTER (WHERE regexp_matches(head, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')) AS hits FROM object_heads
  UNION ALL
  SELECT 'object_heads' AS table_name, 'head' AS column_name, 'phone' AS pattern, count(head) AS rows, count(*) FILTER (WHERE regexp_matches(head, '\+\d{1,3} ?\(\d{3}\) ?\d{3}-\d{4}')) AS hits FROM object_heads
  UNION ALL
  SELECT 'object_heads' AS table_name, 'head' AS column_name, 'card' AS pattern, count(head) AS rows, count(*) FILTER (WHERE regexp_matches(head, '\b\d{16}\b')) AS hits FROM object_heads
  UNION ALL
  SELECT 'object_heads' AS table_name, 'head' AS column_name, 'ipv4' AS pattern, count(head) AS rows, count(*) FILTER (WHERE regexp_matches(head, '\b\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\b')) AS hits FROM object_heads
)
SELECT table_name, column_name, pattern, rows, hits,
       CASE WHEN rows > 0 THEN hits / rows END AS share,
       coalesce(CASE WHEN rows > 0 THEN hits / rows END >= 0.001, false) AS is_pii
FROM c
