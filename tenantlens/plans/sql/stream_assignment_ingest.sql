SELECT connection_id, connection_role_assignment_id, principal_id, principal_type, role,
       count(*) AS n_rows, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM assignment_rows
GROUP BY connection_id, connection_role_assignment_id, principal_id, principal_type, role
