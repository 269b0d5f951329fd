-- needs: checked_grants, created, bound
WITH firsts AS (
  SELECT pipeline_id, min(grant_id) AS grant_id FROM checked_grants
  WHERE is_valid AND pipeline_id IN (SELECT json_extract_string(response, '$.id') FROM created)
  GROUP BY pipeline_id, principal_id, principal_type
),
stages AS (
  SELECT pipeline_id, stage_order, min(stage_id) AS stage_id, min(workspace_id) AS workspace_id
  FROM bound WHERE status = 'bound'
  GROUP BY pipeline_id, stage_order
  HAVING count(*) = count(stage_id) AND count(DISTINCT stage_id) = 1 AND count(DISTINCT workspace_id) = 1
),
requests AS (
  SELECT f.pipeline_id, 0 AS kind, f.grant_id AS place, 'grant_role' AS action,
         'deploymentPipelines/' || f.pipeline_id || '/roleAssignments' AS target, g.payload AS body
  FROM firsts f JOIN grant_requests g ON f.grant_id = g.grant_id
  UNION ALL
  SELECT pipeline_id, 1, stage_order, 'bind_workspace',
         'deploymentPipelines/' || pipeline_id || '/stages/' || stage_id || '/assignWorkspace',
         '{"workspaceId":' || to_json(workspace_id) || '}'
  FROM stages
)
SELECT pipeline_id, CAST(row_number() OVER (PARTITION BY pipeline_id ORDER BY kind, place) AS INTEGER) AS step, action, target, body
FROM requests
