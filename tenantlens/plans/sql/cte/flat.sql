SELECT connection_role_assignment_id, principal_id, principal_type, role, connection_id, fetch_seq, fetched_at
FROM assignment_rows
