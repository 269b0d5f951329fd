-- needs: inventory
SELECT principal_id, count(DISTINCT connection_id) AS n_connections, count(*) AS n_assignments,
       count(DISTINCT connection_id) FILTER (WHERE role = 'Owner') AS n_owned
FROM inventory WHERE principal_id IS NOT NULL GROUP BY principal_id
