-- needs: checked_specs
SELECT spec_id, submitted_by, payload, error_rule, error_stage, 400 AS status_code
FROM checked_specs WHERE NOT is_valid
