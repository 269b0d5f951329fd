-- needs: checked_specs
SELECT spec_id, is_valid, error_rule, error_stage FROM checked_specs
