-- needs: bound
WITH per_stage AS (
  SELECT pipeline_id, stage_order, bool_or(stage_id IS NOT NULL) AS has_stage,
         count(*) FILTER (WHERE status = 'bound') AS n_bound,
         count(*) FILTER (WHERE status = 'no_stage') AS n_no_stage
  FROM bound GROUP BY pipeline_id, stage_order
)
SELECT pipeline_id,
       CAST(count(*) FILTER (WHERE has_stage) AS BIGINT) AS n_stages,
       CAST(count(*) FILTER (WHERE n_bound >= 1) AS BIGINT) AS n_bound_stages,
       CAST(sum(n_no_stage) AS BIGINT) AS n_no_stage,
       CAST(count(*) FILTER (WHERE n_bound >= 2) AS BIGINT) AS n_conflicts,
       count(*) FILTER (WHERE has_stage) = count(*) FILTER (WHERE n_bound >= 1)
         AND sum(n_no_stage) = 0 AND count(*) FILTER (WHERE n_bound >= 2) = 0 AS complete
FROM per_stage GROUP BY pipeline_id
