-- needs: inventory, directory_names
WITH counts AS (
  SELECT principal_id, count(DISTINCT connection_id) AS n_connections
  FROM inventory WHERE principal_id IS NOT NULL GROUP BY principal_id
)
SELECT CAST(row_number() OVER (ORDER BY c.n_connections DESC, c.principal_id) AS INTEGER) AS rank,
       c.principal_id, d.principal_name, c.n_connections
FROM counts c LEFT JOIN directory_names d ON c.principal_id = d.id
QUALIFY rank <= 100
