-- needs: inventory
SELECT principal_id,
       EXISTS (SELECT 1 FROM directory_objects d WHERE d.id = i.principal_id) AS in_directory,
       count(DISTINCT connection_id) AS n_connections
FROM inventory i
WHERE principal_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM directory_objects d
                  WHERE d.id = i.principal_id AND d.display_name IS NOT NULL)
GROUP BY principal_id
