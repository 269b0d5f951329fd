-- needs: inventory, directory_names
SELECT i.principal_id, d.principal_name
FROM (SELECT DISTINCT principal_id FROM inventory WHERE principal_id IS NOT NULL) i
LEFT JOIN directory_names d ON i.principal_id = d.id
