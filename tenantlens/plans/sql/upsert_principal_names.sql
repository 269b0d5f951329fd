-- needs: principals
WITH cached AS (
  SELECT principal_id, min(principal_name) AS cached_name FROM principal_cache GROUP BY principal_id
)
SELECT p.principal_id, coalesce(p.principal_name, c.cached_name) AS principal_name,
       CASE WHEN p.principal_name IS NOT NULL THEN 'directory'
            WHEN c.cached_name IS NOT NULL THEN 'cache' ELSE 'none' END AS source
FROM principals p LEFT JOIN cached c ON p.principal_id = c.principal_id
