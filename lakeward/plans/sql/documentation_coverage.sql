-- Documentation coverage per connection and asset type.
WITH ds AS (
WITH rc AS (
WITH o AS (
  SELECT guid, qualified_name, description AS d FROM catalog_assets
  WHERE status = 'ACTIVE' AND type_name = 'S3Object' AND description IS NOT NULL
), s AS (
  SELECT guid, qualified_name, d,
         regexp_replace(string_split(d, 'Schema:')[2], '^\s+|\s+$', '', 'g') AS schema_part
  FROM o
), long_text AS (
  SELECT guid, qualified_name,
         CASE WHEN contains(schema_part, 'columns -')
              THEN regexp_replace(string_split(schema_part, 'columns -')[2], '^\s+|\s+$', '', 'g')
              ELSE schema_part END AS body
  FROM s WHERE contains(d, 'Schema:')
), long_pieces AS (
  SELECT guid, qualified_name,
         list_filter(list_transform(string_split(body, ';'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                     lambda x: x <> '' AND contains(x, '(')) AS pieces
  FROM long_text
), short_pieces AS (
  SELECT guid, qualified_name,
         list_filter(list_transform(string_split(string_split(d, 'Columns:')[2], ','),
                                    lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS pieces
  FROM o WHERE NOT contains(d, 'Schema:') AND contains(d, 'Columns:')
)
SELECT guid, qualified_name, CAST(ordinal AS INTEGER) AS ordinal,
       regexp_replace(split_part(piece, '(', 1), '^\s+|\s+$', '', 'g') AS name,
       regexp_replace(split_part(substr(piece, instr(piece, '(') + 1), ')', 1), '^\s+|\s+$', '', 'g') AS type
FROM (SELECT guid, qualified_name, unnest(pieces) AS piece, unnest(range(1, len(pieces) + 1)) AS ordinal
      FROM long_pieces)
UNION ALL
SELECT guid, qualified_name, CAST(ordinal AS INTEGER), piece, 'unknown'
FROM (SELECT guid, qualified_name, unnest(pieces) AS piece, unnest(range(1, len(pieces) + 1)) AS ordinal
      FROM short_pieces)
)
SELECT guid, qualified_name, name, type_name, connection_qn,
       CASE WHEN coalesce(user_description, '') <> '' THEN user_description
            WHEN coalesce(description, '') <> '' THEN description ELSE '' END AS effective_description,
       coalesce(user_description, '') <> '' OR coalesce(description, '') <> '' AS has_description,
       len(coalesce(owner_users, [])) > 0 OR len(coalesce(owner_groups, [])) > 0 AS has_owners,
       coalesce(readme, '') <> '' AS has_readme,
       CASE WHEN type_name = 'Table' THEN qualified_name IN (SELECT table_qn FROM db_columns)
            ELSE guid IN (SELECT guid FROM rc) END AS has_columns
FROM catalog_assets
WHERE status = 'ACTIVE' AND type_name IN ('Table', 'S3Object')
)
SELECT connection_qn, type_name, count(*) AS assets,
       count(*) FILTER (WHERE has_description) AS described, count(*) FILTER (WHERE has_owners) AS owned,
       count(*) FILTER (WHERE has_readme) AS with_readme, count(*) FILTER (WHERE has_columns) AS with_columns,
       count(*) FILTER (WHERE has_description) / count(*) AS described_share,
       count(*) FILTER (WHERE has_owners) / count(*) AS owned_share
FROM ds GROUP BY connection_qn, type_name
