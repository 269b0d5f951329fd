-- needs: inventory
WITH groups AS (
  SELECT connection_type, connection_path, connectivity_type, gateway_id,
         count(DISTINCT connection_id) AS n_connections
  FROM inventory WHERE connection_path IS NOT NULL
  GROUP BY ALL HAVING count(DISTINCT connection_id) >= 2
),
members AS (
  SELECT DISTINCT i.connection_id, g.connection_type, g.connection_path, g.connectivity_type,
         g.gateway_id, g.n_connections
  FROM inventory i JOIN groups g
    ON i.connection_type IS NOT DISTINCT FROM g.connection_type
   AND i.connection_path IS NOT DISTINCT FROM g.connection_path
   AND i.connectivity_type IS NOT DISTINCT FROM g.connectivity_type
   AND i.gateway_id IS NOT DISTINCT FROM g.gateway_id
),
role_sets AS (
  SELECT connection_id, principal_id,
         list_sort(list(DISTINCT role) FILTER (WHERE role IS NOT NULL)) AS roles,
         bool_or(role IS NULL) AS has_null
  FROM inventory WHERE principal_id IS NOT NULL
  GROUP BY connection_id, principal_id
),
per_principal AS (
  SELECT m.connection_type, m.connection_path, m.connectivity_type, m.gateway_id, r.principal_id,
         m.n_connections, count(DISTINCT m.connection_id) AS n_with_access,
         count(DISTINCT (coalesce(r.roles, []), r.has_null)) AS n_sets
  FROM role_sets r JOIN members m ON r.connection_id = m.connection_id
  GROUP BY ALL
)
SELECT connection_type, connection_path, connectivity_type, gateway_id, principal_id,
       n_connections, n_with_access,
       CASE WHEN n_with_access < n_connections THEN 'partial_access' ELSE 'role_mismatch' END AS finding
FROM per_principal
WHERE n_with_access < n_connections OR n_sets > 1
