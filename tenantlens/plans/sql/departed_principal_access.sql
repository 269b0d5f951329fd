-- needs: inventory
WITH held AS (
  SELECT DISTINCT connection_id, principal_id, role FROM inventory WHERE principal_id IS NOT NULL
),
departed AS (
  SELECT p.principal_id, min(c.principal_name) AS last_name
  FROM (SELECT DISTINCT principal_id FROM held) p JOIN principal_cache c ON lower(p.principal_id) = lower(c.principal_id)
  WHERE lower(p.principal_id) NOT IN (SELECT lower(id) FROM directory_objects)
  GROUP BY p.principal_id
),
owned AS (
  SELECT h.connection_id, bool_or(d.principal_id IS NOT NULL) AND NOT bool_or(d.principal_id IS NULL) AS only_departed
  FROM held h LEFT JOIN departed d ON h.principal_id = d.principal_id WHERE h.role = 'Owner' GROUP BY h.connection_id
)
SELECT h.connection_id, h.principal_id, any_value(d.last_name) AS last_name,
       coalesce(list_sort(list(DISTINCT h.role) FILTER (WHERE h.role IS NOT NULL)), []) AS roles,
       coalesce(any_value(o.only_departed), false) AS leaves_no_owner
FROM held h JOIN departed d ON h.principal_id = d.principal_id LEFT JOIN owned o ON h.connection_id = o.connection_id
GROUP BY h.connection_id, h.principal_id
