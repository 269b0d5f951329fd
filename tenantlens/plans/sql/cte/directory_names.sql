SELECT id, min(display_name) AS principal_name
FROM directory_objects
WHERE display_name IS NOT NULL
GROUP BY id
