-- needs: bound
SELECT pipeline_id, stage_order, stage_id, workspace_id, 'bind_workspace' AS action,
       'deploymentPipelines/' || pipeline_id || '/stages/' || stage_id || '/assignWorkspace' AS target,
       '{"workspaceId":' || to_json(workspace_id) || '}' AS body
FROM bound WHERE status = 'bound'
