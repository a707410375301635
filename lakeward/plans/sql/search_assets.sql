-- ACTIVE assets whose lower-cased name contains a lower-cased search word.
SELECT n.needle, a.guid, a.qualified_name, a.name, a.type_name
FROM catalog_assets a, (VALUES ('customer'), ('Payment'), ('patients_1'), ('straße')) n(needle)
WHERE a.status = 'ACTIVE' AND contains(lower(a.name), lower(n.needle))
