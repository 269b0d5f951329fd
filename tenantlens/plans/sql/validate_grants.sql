-- needs: checked_grants
SELECT grant_id, is_valid, error_rule FROM checked_grants
