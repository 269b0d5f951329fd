-- needs: checked_grants, created
WITH grants AS (
  SELECT DISTINCT pipeline_id, principal_id, principal_type
  FROM checked_grants WHERE is_valid AND pipeline_id IS NOT NULL
),
pipelines AS (
  SELECT json_extract_string(response, '$.id') AS pipeline_id,
         min(json_extract_string(response, '$.displayName')) AS pipeline_name
  FROM created WHERE json_extract_string(response, '$.id') IS NOT NULL GROUP BY 1
)
SELECT p.pipeline_id, p.pipeline_name,
       count(g.pipeline_id) AS n_admins,
       count(g.pipeline_id) FILTER (WHERE g.principal_type = 'User') AS n_users,
       count(g.pipeline_id) FILTER (WHERE g.principal_type = 'Group') AS n_groups,
       count(g.pipeline_id) FILTER (WHERE g.principal_type = 'ServicePrincipal') AS n_service_principals,
       count(g.pipeline_id) > 0
         AND count(g.pipeline_id) FILTER (WHERE g.principal_type = 'User') = count(g.pipeline_id) AS only_users
FROM pipelines p LEFT JOIN grants g ON p.pipeline_id = g.pipeline_id
GROUP BY p.pipeline_id, p.pipeline_name
