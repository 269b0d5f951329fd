-- needs: inventory
SELECT gateway_id, count(DISTINCT connection_id) AS n_connections,
       CAST(count(*) FILTER (WHERE assigned) AS BIGINT) AS n_assignments,
       count(DISTINCT principal_id) AS n_principals
FROM inventory WHERE gateway_id IS NOT NULL
GROUP BY gateway_id
