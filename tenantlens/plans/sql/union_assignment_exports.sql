-- needs: flat, paged
SELECT connection_id, connection_role_assignment_id, principal_id, principal_type, role,
       fetch_seq, CAST(NULL AS BIGINT) AS page_seq, fetched_at FROM flat
UNION ALL
SELECT connection_id, connection_role_assignment_id, principal_id, principal_type, role,
       CAST(NULL AS BIGINT), page_seq, fetched_at FROM paged
