SELECT pipeline_id, stage_order,
       list_sort(list(DISTINCT workspace_id) FILTER (WHERE workspace_id IS NOT NULL)) AS workspace_ids,
       count(*) AS n_requests
FROM workspace_bindings
GROUP BY pipeline_id, stage_order
HAVING count(DISTINCT workspace_id) >= 2
