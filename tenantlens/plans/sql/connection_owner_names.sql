-- needs: inventory, principals
WITH owners AS (
  SELECT DISTINCT i.connection_id, i.principal_id, p.principal_name
  FROM inventory i LEFT JOIN principals p ON i.principal_id = p.principal_id
  WHERE i.role = 'Owner' AND i.principal_id IS NOT NULL
),
per_conn AS (
  SELECT connection_id, list_sort(list(DISTINCT principal_id)) AS owner_ids,
         list_sort(list(DISTINCT principal_name) FILTER (WHERE principal_name IS NOT NULL)) AS owner_names
  FROM owners GROUP BY connection_id
)
SELECT c.connection_id, coalesce(o.owner_ids, []::VARCHAR[]) AS owner_ids,
       coalesce(o.owner_names, []::VARCHAR[]) AS owner_names,
       CAST(len(coalesce(o.owner_ids, []::VARCHAR[])) AS INTEGER) AS n_owners
FROM (SELECT DISTINCT connection_id FROM inventory) c LEFT JOIN per_conn o ON c.connection_id = o.connection_id
