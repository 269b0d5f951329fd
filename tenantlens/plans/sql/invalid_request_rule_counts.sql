-- needs: checked_grants, checked_specs
SELECT 'grant' AS kind, error_rule, count(*) AS n_requests FROM checked_grants GROUP BY error_rule
UNION ALL
SELECT 'spec', error_rule, count(*) FROM checked_specs GROUP BY error_rule
