-- needs: inventory
WITH unresolved AS (
  SELECT DISTINCT principal_id FROM inventory i
  WHERE principal_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM directory_objects d
                    WHERE d.id = i.principal_id AND d.display_name IS NOT NULL)
),
dir AS (SELECT id, min(display_name) AS directory_name FROM directory_objects GROUP BY id)
SELECT u.principal_id, d.id AS directory_id, d.directory_name
FROM unresolved u JOIN dir d ON lower(u.principal_id) = lower(d.id) AND u.principal_id <> d.id
