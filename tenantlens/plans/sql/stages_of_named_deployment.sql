-- needs: created_stages
SELECT * FROM created_stages
WHERE pipeline_name = (SELECT arg_min(pipeline_name, (pipeline_id, pipeline_name))
                       FROM created_stages WHERE pipeline_id IS NOT NULL)
