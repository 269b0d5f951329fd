-- needs: inventory
WITH groups AS (
  SELECT connection_type, connection_path, connectivity_type, gateway_id FROM inventory WHERE connection_path IS NOT NULL
  GROUP BY ALL HAVING count(DISTINCT connection_id) >= 2
),
grants AS (
  SELECT DISTINCT connection_id, principal_id, principal_type, role FROM inventory
  WHERE principal_id IS NOT NULL AND role IS NOT NULL
),
members AS (
  SELECT DISTINCT i.connection_id, g.*, (SELECT count(*) FROM grants x WHERE x.connection_id = i.connection_id) AS n
  FROM inventory i JOIN groups g
    ON i.connection_type IS NOT DISTINCT FROM g.connection_type
   AND i.connection_path IS NOT DISTINCT FROM g.connection_path
   AND i.connectivity_type IS NOT DISTINCT FROM g.connectivity_type
   AND i.gateway_id IS NOT DISTINCT FROM g.gateway_id
),
kept AS (
  SELECT *, first_value(connection_id) OVER (PARTITION BY connection_type, connection_path, connectivity_type, gateway_id ORDER BY n DESC, connection_id) AS kept_connection_id FROM members
)
SELECT DISTINCT k.connection_type, k.connection_path, k.connectivity_type, k.gateway_id, k.kept_connection_id, r.principal_id, r.principal_type, r.role
FROM kept k JOIN grants r ON r.connection_id = k.connection_id
WHERE NOT EXISTS (SELECT 1 FROM grants o WHERE o.connection_id = k.kept_connection_id AND o.principal_id = r.principal_id
                  AND o.principal_type IS NOT DISTINCT FROM r.principal_type AND o.role = r.role)
