-- needs: inventory
SELECT connection_id, CAST(count(*) FILTER (WHERE assigned) AS BIGINT) AS n_assignments
FROM inventory GROUP BY connection_id
HAVING NOT bool_or(coalesce(role = 'Owner', false))
