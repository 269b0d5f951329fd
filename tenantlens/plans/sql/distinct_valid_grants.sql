-- needs: checked_grants
SELECT pipeline_id, principal_id, principal_type, min(grant_id) AS first_grant_id, count(*) AS n_requests
FROM checked_grants WHERE is_valid AND pipeline_id IS NOT NULL
GROUP BY pipeline_id, principal_id, principal_type
