-- Column description edits: exact name, non-blank text, latest edit wins.
WITH e AS (SELECT DISTINCT ON (edit_id) * FROM curation_edits),
ok AS (
  SELECT c.column_qn, c.table_qn, c.name, e.new_value, e.edit_id, e.edited_at, e.received_at
  FROM e JOIN (SELECT DISTINCT * FROM db_columns) c ON c.table_qn = e.asset_qn AND c.name = e.column_name
  WHERE e.field = 'column_description' AND e.new_value IS NOT NULL
    AND regexp_replace(e.new_value, '^\s+|\s+$', '', 'g') <> ''
)
SELECT column_qn, table_qn, name, new_value AS user_description, edit_id FROM (
  SELECT *, row_number() OVER (PARTITION BY column_qn ORDER BY edited_at DESC, received_at DESC, edit_id DESC) rn
  FROM ok) WHERE rn = 1
