-- needs: checked_specs
SELECT spec_id, 'create_pipeline' AS action, 'deploymentPipelines' AS target, payload AS body
FROM checked_specs WHERE is_valid
