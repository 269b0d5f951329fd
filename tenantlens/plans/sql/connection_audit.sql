-- needs: inventory, principals
WITH groups AS (
  SELECT connection_type, connection_path, connectivity_type, gateway_id, count(DISTINCT connection_id) AS n
  FROM inventory WHERE connection_path IS NOT NULL GROUP BY ALL HAVING count(DISTINCT connection_id) >= 2
),
members AS (
  SELECT DISTINCT i.connection_id, md5(concat_ws('|', g.connection_type, g.connection_path, g.connectivity_type, coalesce('=' || g.gateway_id, '-'))) AS g, n
  FROM inventory i JOIN groups g
    ON i.connection_type IS NOT DISTINCT FROM g.connection_type
   AND i.connection_path IS NOT DISTINCT FROM g.connection_path
   AND i.connectivity_type IS NOT DISTINCT FROM g.connectivity_type
   AND i.gateway_id IS NOT DISTINCT FROM g.gateway_id
),
role_sets AS (
  SELECT connection_id, principal_id, coalesce(list_sort(list(DISTINCT coalesce('=' || role, '-'))), []) AS roles
  FROM inventory WHERE principal_id IS NOT NULL GROUP BY ALL
),
findings AS (
  SELECT m.g, r.principal_id,
         CASE WHEN count(DISTINCT m.connection_id) < any_value(m.n) THEN 'partial_access'
              WHEN count(DISTINCT r.roles) > 1 THEN 'role_mismatch' END AS finding
  FROM role_sets r JOIN members m ON r.connection_id = m.connection_id GROUP BY m.g, r.principal_id
),
owners AS (
  SELECT i.connection_id, bool_or(i.assigned) AS assigned,
         count(DISTINCT i.principal_id) FILTER (WHERE i.role = 'Owner') AS n_owners,
         count(p.principal_name) FILTER (WHERE i.role = 'Owner') AS n_names
  FROM inventory i LEFT JOIN principals p ON i.principal_id = p.principal_id GROUP BY i.connection_id
)
SELECT DISTINCT connection_id, 'duplicate' AS issue, CAST(0 AS BIGINT) AS n_principals FROM members
UNION ALL
SELECT m.connection_id, f.finding, count(DISTINCT f.principal_id)
FROM members m JOIN findings f ON m.g = f.g WHERE f.finding IS NOT NULL GROUP BY m.connection_id, f.finding
UNION ALL
SELECT connection_id, CASE WHEN NOT assigned THEN 'unassigned' WHEN n_owners = 0 THEN 'no_owner' ELSE 'unnamed_owner' END,
       CASE WHEN assigned AND n_owners > 0 THEN n_owners ELSE 0 END
FROM owners WHERE NOT assigned OR n_owners = 0 OR n_names = 0
