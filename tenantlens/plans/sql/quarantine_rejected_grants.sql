-- needs: checked_grants
SELECT grant_id, pipeline_id, payload, error_rule, 400 AS status_code
FROM checked_grants WHERE NOT is_valid
