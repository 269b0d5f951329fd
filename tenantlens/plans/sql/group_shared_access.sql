-- needs: inventory
WITH held AS (
  SELECT principal_id, list_sort(list(DISTINCT (connection_id, coalesce('=' || role, '-')))) AS access
  FROM inventory WHERE principal_id IS NOT NULL GROUP BY principal_id
)
SELECT principal_id, min(principal_id) OVER (PARTITION BY access) AS profile_id,
       count(*) OVER (PARTITION BY access) AS n_principals, len(access) AS n_grants
FROM held QUALIFY count(*) OVER (PARTITION BY access) >= 2
