-- needs: inventory
WITH chosen AS (
  SELECT principal_id FROM inventory WHERE principal_id IS NOT NULL
  GROUP BY principal_id ORDER BY count(*) DESC, principal_id ASC LIMIT 1
)
SELECT connection_id, min(connection_name) AS connection_name, min(connection_type) AS connection_type,
       coalesce(list_sort(list(DISTINCT role) FILTER (WHERE role IS NOT NULL)), []::VARCHAR[]) AS roles
FROM inventory WHERE principal_id = (SELECT principal_id FROM chosen)
GROUP BY connection_id
