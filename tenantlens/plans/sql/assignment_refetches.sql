SELECT connection_id, connection_role_assignment_id, count(*) AS n_rows,
       count(DISTINCT fetch_seq) AS n_fetches, min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at,
       count(DISTINCT (principal_id, principal_type, role)) > 1 AS values_differ
FROM assignment_rows
GROUP BY connection_id, connection_role_assignment_id HAVING count(*) >= 2
