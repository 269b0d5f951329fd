-- needs: inventory
SELECT principal_type, role, count(*) AS n_assignments, count(DISTINCT connection_id) AS n_connections,
       count(DISTINCT principal_id) AS n_principals
FROM inventory WHERE assigned
GROUP BY principal_type, role
