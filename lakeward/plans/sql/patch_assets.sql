-- Asset description and readme edits applied to ACTIVE catalog rows; latest valid edit per field wins.
WITH e AS (SELECT DISTINCT ON (edit_id) * FROM curation_edits),
w AS (
  SELECT asset_qn, field, new_value FROM (
    SELECT *, row_number() OVER (PARTITION BY asset_qn, field
                                 ORDER BY edited_at DESC, received_at DESC, edit_id DESC) AS rn
    FROM e WHERE column_name IS NULL AND field IN ('description', 'readme') AND coalesce(new_value, '') <> ''
  ) WHERE rn = 1
), p AS (
  SELECT asset_qn, max(new_value) FILTER (WHERE field = 'description') AS d,
         max(new_value) FILTER (WHERE field = 'readme') AS r
  FROM w GROUP BY asset_qn
)
SELECT a.guid, a.qualified_name, coalesce(p.d, a.description) AS description,
       coalesce(p.d, a.user_description) AS user_description, coalesce(p.r, a.readme) AS readme
FROM catalog_assets a JOIN p ON p.asset_qn = a.qualified_name WHERE a.status = 'ACTIVE'
