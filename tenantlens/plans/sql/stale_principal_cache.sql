-- needs: principals
WITH cached AS (
  SELECT principal_id, min(principal_name) AS cached_name, count(*) AS n_cached
  FROM principal_cache GROUP BY principal_id
)
SELECT coalesce(p.principal_id, c.principal_id) AS principal_id, p.principal_name AS fresh_name,
       c.cached_name, coalesce(c.n_cached, 0) AS n_cached,
       CASE WHEN p.principal_id IS NOT NULL AND c.principal_id IS NULL THEN 'not_cached'
            WHEN p.principal_id IS NULL THEN 'unused'
            WHEN c.cached_name IS DISTINCT FROM p.principal_name THEN 'renamed'
            ELSE 'current' END AS status
FROM principals p FULL JOIN cached c ON p.principal_id = c.principal_id
