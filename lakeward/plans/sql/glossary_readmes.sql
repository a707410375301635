-- Glossary readmes from the settled answer, or a placeholder page naming the error.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY asset_qn, request_kind
                                 ORDER BY attempt DESC, responded_at DESC, response_id DESC) AS rn
    FROM model_responses WHERE request_kind = 'glossary_readme'
  ) WHERE rn = 1
), items AS (
  SELECT qualified_name, name,
         CASE WHEN contains(lower(type_name), 'category') THEN 'category' ELSE 'term' END AS kind,
         CASE WHEN coalesce(description, '') <> '' THEN description
              WHEN coalesce(user_description, '') <> '' THEN user_description ELSE '' END AS description
  FROM catalog_assets
  WHERE status = 'ACTIVE' AND (contains(lower(type_name), 'glossary') OR contains(lower(type_name), 'term'))
)
SELECT i.qualified_name, i.kind,
       CASE WHEN l.error IS NULL THEN regexp_replace(l.response_text, '^\s+|\s+$', '', 'g')
            ELSE '# ' || i.name || chr(10) || chr(10) || '## Overview' || chr(10) || 'This is a business glossary '
                 || i.kind || ' that requires documentation.' || chr(10) || chr(10)
                 || CASE WHEN i.description <> '' THEN '**Current Description:** ' || i.description ELSE '' END || chr(10) || chr(10) || '## Status' || chr(10)
                 || 'README generation failed. Please manually update this content.' || chr(10) || chr(10)
                 || '**Error:** ' || l.error || chr(10) END AS readme,
       CASE WHEN l.error IS NULL THEN 'generated' ELSE 'placeholder' END AS status
FROM items i JOIN latest l ON l.asset_qn = i.qualified_name
