-- needs: checked_grants
SELECT grant_id, 'grant_role' AS action, 'deploymentPipelines/' || pipeline_id || '/roleAssignments' AS target,
       payload AS body
FROM checked_grants WHERE is_valid AND pipeline_id IS NOT NULL
