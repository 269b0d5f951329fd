-- needs: inventory
SELECT i.connection_id, i.connection_name, i.gateway_id, i.connectivity_type, i.connection_path,
       i.connection_type, c.principal_id, i.principal_type, c.principal_name, i.role
FROM inventory i LEFT JOIN principal_cache c ON i.principal_id = c.principal_id
