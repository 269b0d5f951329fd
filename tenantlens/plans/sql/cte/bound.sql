-- needs: created_stages
SELECT coalesce(s.pipeline_id, b.pipeline_id) AS pipeline_id,
       coalesce(s.stage_order, b.stage_order) AS stage_order,
       s.stage_id, b.workspace_id,
       CASE WHEN s.has_stage AND b.has_binding THEN 'bound'
            WHEN s.has_stage THEN 'no_workspace' ELSE 'no_stage' END AS status
FROM (SELECT pipeline_id, stage_order, stage_id, true AS has_stage FROM created_stages) s
FULL JOIN (SELECT DISTINCT pipeline_id, stage_order, workspace_id, true AS has_binding
           FROM workspace_bindings WHERE workspace_id IS NOT NULL) b
  ON s.pipeline_id = b.pipeline_id AND s.stage_order = b.stage_order
