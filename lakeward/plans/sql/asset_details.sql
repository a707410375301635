-- Full record of each curated asset with its column count and names by position and by name.
WITH req AS (SELECT DISTINCT asset_qn AS qualified_name FROM curation_edits),
a AS (
  SELECT * FROM (
    SELECT c.*, row_number() OVER (PARTITION BY c.qualified_name ORDER BY c.guid) AS rn
    FROM catalog_assets c JOIN req USING (qualified_name) WHERE c.status = 'ACTIVE'
  ) WHERE rn = 1
), cols AS (
  SELECT table_qn, count(*) AS n, list(name ORDER BY ordinal, name) AS by_pos, list(name ORDER BY name) AS by_name
  FROM (SELECT DISTINCT * FROM db_columns) GROUP BY table_qn
)
SELECT a.guid, a.qualified_name, a.name, a.type_name, a.description, a.user_description, a.readme,
       coalesce(a.owner_users, CAST([] AS VARCHAR[])) AS owner_users,
       coalesce(a.owner_groups, CAST([] AS VARCHAR[])) AS owner_groups,
       coalesce(cols.n, 0) AS column_count,
       coalesce(cols.by_pos, CAST([] AS VARCHAR[])) AS columns_by_position,
       coalesce(cols.by_name, CAST([] AS VARCHAR[])) AS columns_by_name
FROM a LEFT JOIN cols ON cols.table_qn = a.qualified_name
