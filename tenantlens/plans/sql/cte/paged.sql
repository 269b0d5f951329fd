SELECT connection_id, a.connection_role_assignment_id AS connection_role_assignment_id,
       a.principal_id AS principal_id, a.principal_type AS principal_type, a.role AS role,
       page_seq, fetched_at
FROM (SELECT connection_id, page_seq, fetched_at, unnest(assignments) AS a FROM assignment_pages) t
WHERE a IS NOT NULL
