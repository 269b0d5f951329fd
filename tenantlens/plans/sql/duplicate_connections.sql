-- needs: inventory
SELECT connection_type, connection_path, connectivity_type, gateway_id,
       count(DISTINCT connection_id) AS n_connections
FROM inventory
WHERE connection_path IS NOT NULL
GROUP BY connection_type, connection_path, connectivity_type, gateway_id
HAVING count(DISTINCT connection_id) >= 2
