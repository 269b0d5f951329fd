-- needs: connections, assignments
SELECT connection_id, connection_name, connection_type, connectivity_type
FROM connections c
WHERE NOT EXISTS (SELECT 1 FROM assignments a WHERE a.connection_id = c.connection_id)
