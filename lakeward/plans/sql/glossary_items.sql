-- Active glossary terms and categories with description (system text first) and readme.
SELECT guid, qualified_name, name,
       CASE WHEN contains(lower(type_name), 'category') THEN 'category' ELSE 'term' END AS kind,
       CASE WHEN coalesce(description, '') <> '' THEN description
            WHEN coalesce(user_description, '') <> '' THEN user_description ELSE '' END AS description,
       coalesce(readme, '') AS readme
FROM catalog_assets
WHERE status = 'ACTIVE' AND (contains(lower(type_name), 'glossary') OR contains(lower(type_name), 'term'))
