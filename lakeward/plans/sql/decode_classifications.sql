-- Stored classification text decoded into typed rows, one per asset and system group.
WITH g AS (
  SELECT a.*, 's3' AS grp FROM catalog_assets a WHERE a.status = 'ACTIVE' AND a.type_name = 'S3Object'
  UNION ALL
  SELECT a.*, w.grp FROM catalog_assets a JOIN connections c ON a.connection_qn = c.connection_qn,
         (VALUES ('postgres'), ('snowflake')) w(grp)
  WHERE a.status = 'ACTIVE' AND a.type_name = 'Table' AND contains(c.name, w.grp)
)
SELECT guid, qualified_name, name, type_name, grp,
       coalesce(pii_classification.has_pii = 'Yes', false) AS has_pii,
       list_filter(list_transform(string_split(coalesce(pii_classification.pii_types, ''), ','),
                                  lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS pii_types,
       list_filter(list_transform(string_split(coalesce(pii_classification.sensitive_columns, ''), ','),
                                  lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS sensitive_columns,
       coalesce(pii_classification.sensitivity_level, 'Low') AS sensitivity_level,
       CASE WHEN cia_rating IS NOT NULL THEN coalesce(cia_rating.confidentiality, 'Low') END AS confidentiality,
       CASE WHEN cia_rating IS NOT NULL THEN coalesce(cia_rating.integrity, 'Low') END AS integrity,
       CASE WHEN cia_rating IS NOT NULL THEN coalesce(cia_rating.availability, 'Low') END AS availability,
       coalesce(tags, CAST([] AS VARCHAR[])) AS tags
FROM g
