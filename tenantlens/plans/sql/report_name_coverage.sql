-- needs: inventory, principals
SELECT i.connection_type, count(*) AS n_rows, count(i.principal_id) AS n_with_principal,
       count(p.principal_name) AS n_named,
       CASE WHEN count(i.principal_id) > 0
            THEN count(p.principal_name)::DOUBLE / count(i.principal_id) END AS named_share
FROM inventory i LEFT JOIN principals p ON i.principal_id = p.principal_id
GROUP BY i.connection_type
