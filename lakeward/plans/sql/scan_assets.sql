-- ACTIVE tables on connections whose name contains 'snowflake'.
SELECT a.guid, a.qualified_name, a.name, a.connection_qn, c.name AS connection_name
FROM catalog_assets a JOIN connections c ON a.connection_qn = c.connection_qn
WHERE a.status = 'ACTIVE' AND a.type_name = 'Table' AND contains(c.name, 'snowflake')
