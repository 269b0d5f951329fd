SELECT principal_id, min(fetch_seq) AS first_seq, count(*) AS n_rows
FROM assignment_rows GROUP BY principal_id
