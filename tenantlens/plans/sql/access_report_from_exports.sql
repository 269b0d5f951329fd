-- needs: inventory, principals
SELECT i.connection_id, i.connection_name, i.gateway_id, i.connectivity_type, i.connection_path,
       i.connection_type, i.principal_id, i.principal_type, p.principal_name, i.role
FROM inventory i LEFT JOIN principals p ON i.principal_id = p.principal_id
