-- needs: flat, paged
WITH u AS (
  SELECT connection_id, connection_role_assignment_id, principal_id, principal_type, role,
         fetch_seq, CAST(NULL AS BIGINT) AS page_seq, fetched_at FROM flat
  UNION ALL
  SELECT connection_id, connection_role_assignment_id, principal_id, principal_type, role,
         CAST(NULL AS BIGINT), page_seq, fetched_at FROM paged
)
SELECT l.connection_id, l.connection_name, l.gateway_id, l.connectivity_type, l.connection_path,
       l.connection_type, l.privacy_level, l.credential_type, l.single_sign_on_type,
       l.connection_encryption, l.skip_test_connection, l.listed_at,
       u.connection_role_assignment_id, u.principal_id, u.principal_type, u.role,
       u.fetch_seq, u.page_seq, u.fetched_at
FROM connection_listing l LEFT JOIN u ON l.connection_id = u.connection_id
