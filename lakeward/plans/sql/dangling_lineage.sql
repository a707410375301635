-- Active edges pointing at unknown assets or columns, and column edges without a live parent.
WITH e AS (SELECT * FROM lineage_edges WHERE status = 'ACTIVE'),
assets AS (SELECT DISTINCT qualified_name AS ref FROM catalog_assets WHERE status = 'ACTIVE'),
cols AS (SELECT DISTINCT column_qn AS ref FROM db_columns WHERE table_qn IN (SELECT ref FROM assets)),
ends AS (
  SELECT edge_guid, type_name, unnest(inputs) AS ref, 'missing_input' AS problem FROM e
  UNION ALL
  SELECT edge_guid, type_name, unnest(outputs), 'missing_output' FROM e
)
SELECT DISTINCT edge_guid, type_name, problem, ref FROM ends
WHERE ref IS NOT NULL AND (
  (type_name = 'Process' AND ref NOT IN (SELECT ref FROM assets))
  OR (type_name = 'ColumnProcess' AND ref NOT IN (SELECT ref FROM cols)))
UNION
SELECT edge_guid, type_name, 'missing_parent', parent_guid FROM e
WHERE type_name = 'ColumnProcess'
  AND (parent_guid IS NULL OR parent_guid NOT IN (SELECT edge_guid FROM e WHERE type_name = 'Process'))
