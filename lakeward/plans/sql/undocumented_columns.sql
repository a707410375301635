-- Columns of ACTIVE tables with an empty effective description.
WITH c AS (SELECT DISTINCT * FROM db_columns)
SELECT column_qn, table_qn, name, ordinal FROM c
WHERE table_qn IN (SELECT qualified_name FROM catalog_assets WHERE status = 'ACTIVE' AND type_name = 'Table')
  AND coalesce(user_description, '') = '' AND coalesce(description, '') = ''
