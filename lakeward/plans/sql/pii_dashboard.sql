-- The inventory in long form: summary, per-source, per-type and sensitivity-bucket counts.
WITH s AS (
WITH d AS (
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
)
SELECT count(*) AS total_assets_scanned,
       count(*) FILTER (WHERE has_pii) AS assets_with_pii,
       count(*) FILTER (WHERE sensitivity_level IN ('High', 'Restricted')) AS high_sensitivity_assets,
       count(*) FILTER (WHERE sensitivity_level = 'Medium') AS medium_sensitivity_assets,
       count(*) FILTER (WHERE sensitivity_level = 'Low') AS low_sensitivity_assets
FROM d
), b AS (
WITH d AS (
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
)
SELECT s.source, count(d.guid) AS total, count(d.guid) FILTER (WHERE d.has_pii) AS with_pii
FROM (VALUES ('s3'), ('postgres'), ('snowflake')) s(source) LEFT JOIN d ON d.grp = s.source
GROUP BY s.source
), t AS (
WITH d AS (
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
), t AS (SELECT lower(unnest(pii_types)) AS pii_type FROM d WHERE has_pii)
SELECT r.pii_type, count(t.pii_type) AS count
FROM (VALUES ('email'), ('phone'), ('name'), ('address'), ('id'), ('financial'), ('health'), ('biometric')) r(pii_type)
LEFT JOIN t ON t.pii_type = r.pii_type
GROUP BY r.pii_type
)
SELECT 'summary' AS section, k AS name, 'count' AS metric, v AS value FROM (
  SELECT 'total_assets_scanned' AS k, total_assets_scanned AS v FROM s
  UNION ALL SELECT 'assets_with_pii', assets_with_pii FROM s
  UNION ALL SELECT 'high_sensitivity_assets', high_sensitivity_assets FROM s
  UNION ALL SELECT 'medium_sensitivity_assets', medium_sensitivity_assets FROM s
  UNION ALL SELECT 'low_sensitivity_assets', low_sensitivity_assets FROM s)
UNION ALL SELECT 'by_source', source, 'total', total FROM b
UNION ALL SELECT 'by_source', source, 'with_pii', with_pii FROM b
UNION ALL SELECT 'by_pii_type', pii_type, 'count', count FROM t
UNION ALL SELECT 'by_sensitivity', 'High/Restricted', 'count', high_sensitivity_assets FROM s
UNION ALL SELECT 'by_sensitivity', 'Medium', 'count', medium_sensitivity_assets FROM s
UNION ALL SELECT 'by_sensitivity', 'Low', 'count', low_sensitivity_assets FROM s
